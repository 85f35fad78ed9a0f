"""The live job, run over small made-up deliveries of vendor quotes and rule submissions."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from builders import EPOCH_T0, at, rule_json, rule_store
from quoteflow.functions.rules import RULE_COLUMNS, parse_rules
from quoteflow.plans import pipeline as P
from quoteflow.plans.rules import rule_submit
from quoteflow.plans.vendor import as_topic_records, ingest
from quoteflow.schemas import ORDER_COLUMNS, ORDER_KEY, RULE_REQUESTS, VENDOR_QUOTES, WATCHLIST
from quoteflow.sources import tables
from quoteflow.streaming.live import LiveTrading, live_trading, read_sent_orders
from quoteflow.streaming.sources import stream_files

B = EPOCH_T0 // 5


class Shop:
    """A landing folder for each source, and runs of the job that read what has landed."""

    def __init__(self, spark, folder, **options):
        self.spark, self.folder = spark, folder
        self.options = {"max_delay": None} | options
        self.watchlist = spark.createDataFrame([(1, "A"), (2, "A")], WATCHLIST)
        self.store = rule_store(spark, [rule_json("R1", "A", 0, 16, 0)])
        for name in ("vendor", "requests"):
            os.makedirs(f"{folder}/{name}")

    def land(self, quotes=(), requests=()):
        names = [f.name for f in VENDOR_QUOTES.fields]
        vendor = [{"fetch_id": i, "fetched_at": at(t), "symbol": s, "bid": b, "ask": b + 1} for i, t, s, b in quotes]
        for name, rows, schema in (("vendor", [tuple(v.get(n) for n in names) for v in vendor], VENDOR_QUOTES),
                                   ("requests", [(i, at(t), "web", r) for i, t, r in requests], RULE_REQUESTS)):
            if rows:
                self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{self.folder}/{name}")

    def run(self, kind=LiveTrading):
        job = kind(f"{self.folder}/out", self.watchlist, self.store, **self.options)
        query = job.start(stream_files(self.spark, f"{self.folder}/vendor", VENDOR_QUOTES),
                          stream_files(self.spark, f"{self.folder}/requests", RULE_REQUESTS),
                          f"{self.folder}/checkpoint", {"availableNow": True})
        query.awaitTermination()
        return job

    def sent(self):
        rows = read_sent_orders(self.spark, f"{self.folder}/out").collect()
        return sorted((r.batch_id - B, r.rule_number, r.orderType, r.quantity, r.price) for r in rows)

    def read(self, name, *columns):
        return sorted(tuple(r) for r in self.spark.read.parquet(f"{self.folder}/out/{name}").select(*columns).collect())


class FailsToSend(LiveTrading):
    def send(self, quotes, epoch_id):
        super().send(quotes, epoch_id)
        raise RuntimeError("simulated crash after sending")


def test_orders_are_sent_once_when_both_sources_passed_the_batch(spark, scratch):
    shop = Shop(spark, scratch)
    sell = ("R2", "A", 15.0, 0.0, 3, 4, 1)
    shop.land(quotes=[(1, 1, "A", 10.0), (9, 1, "OTHER", 1.0)])
    shop.run()
    shop.land(quotes=[(2, 3, "A", 20.0), (3, 7, "A", 10.0)], requests=[(1, 4, sell)])
    shop.run()
    assert shop.sent() == []
    # Request 1 lands again; request 2 moves the submissions past the end of the first batch.
    shop.land(requests=[(1, 4, sell), (3, 5, None), (2, 6, ("R3", "A", 0.0, 100.0, 5, 6, 0))])
    with pytest.raises(Exception, match="simulated crash"):
        shop.run(FailsToSend)
    job = shop.run()
    first = [(0, 1, "BUY", 5, 16.0), (0, 2, "SELL", 3, 15.0)]
    assert shop.sent() == first
    job.end_input(spark)
    assert shop.sent() == first + [(1, 1, "BUY", 5, 16.0), (1, 3, "BUY", 6, 100.0)]
    assert shop.read("replies", "request_id", "reply") == [(1, "2"), (2, "3")]
    assert shop.read("rejects", "request_id", "reason") == [(3, "no_rule")]
    assert shop.read("quotes", "msg_offset", "msg_key") == [(1, None), (2, None), (3, None)]
    assert shop.read("orders", "msg_key", "msg_value")[0][0] is None
    assert sorted(json.loads(m)["accountNumber"] for m, in shop.read("orders", "msg_value")) == ["R1", "R1", "R2", "R3"]
    with pytest.raises(ValueError, match="has ended"):
        shop.run()


def test_a_quiet_source_holds_orders_back_no_longer_than_the_delay(spark, scratch):
    shop = Shop(spark, scratch, max_delay=dt.timedelta(seconds=10))
    shop.land(quotes=[(1, 1, "A", 10.0), (2, 14, "A", 10.0)])
    shop.run()
    assert shop.sent() == []
    shop.land(quotes=[(3, 15, "A", 10.0)])
    shop.run()
    assert shop.sent() == [(0, 1, "BUY", 5, 16.0)]
    # Too late for the first batch: published and counted, but its orders stay as they are.
    shop.land(quotes=[(4, 2, "A", 99.0)])
    job = shop.run()
    assert shop.sent() == [(0, 1, "BUY", 5, 16.0)]
    assert len(shop.read("quotes", "msg_offset")) == 4
    assert max(shop.read("state/slot=*/progress", "epoch_id", "late_quotes"))[1] == 1
    job.end_input(spark)
    assert [r[0] for r in shop.sent()] == [0, 2, 3]


def test_live_orders_equal_one_pass_over_the_landed_tables(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    quotes = P.quote_events(as_topic_records(ingest(tables.vendor_quotes(spark, data_dir), tables.watchlist(spark, data_dir))))
    received = tables.rule_requests(spark, data_dir).select("request_id", F.col("received_at").alias("stored_at")).distinct()
    submitted = rule_submit(spark, data_dir).join(received, "request_id").withColumnsRenamed(
        {"ruleNumber": "rule_number", "ruleType": "tradeType"})
    rules = parse_rules(tables.rule_store(spark, data_dir)).unionByName(submitted.select(*RULE_COLUMNS))
    want = P.orders(quotes, rules, by_stored_at=True).select(*ORDER_COLUMNS).orderBy(*ORDER_KEY).collect()
    got = live_trading(spark, data_dir).orderBy(*ORDER_KEY).collect()
    assert got == want and len(want) > 100
    assert {r.rule_number for r in want} & {r.ruleNumber for r in rule_submit(spark, data_dir).collect()}
