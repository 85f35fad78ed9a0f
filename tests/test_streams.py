import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from builders import EPOCH_T0, g1_quotes, quote_json, records, rule_json, rule_store
from quoteflow.plans import pipeline as P
from quoteflow.plans.quotes import archive_records, read_archive
from quoteflow.schemas import QUOTE_MESSAGES, RULE_STORE
from quoteflow.streaming.averages import read_windows, start_watermarked_windows
from quoteflow.streaming.ingest import start_archive_stream
from quoteflow.streaming.orders import read_order_output, start_order_stream
from quoteflow.streaming.sources import stream_files


def _land(df, folder, i):
    """Write one delivery as its own file in ``folder`` with an increasing file time."""
    staging = f"{folder}_staging/d{i:04d}"
    df.coalesce(1).write.parquet(staging)
    for j, f in enumerate(sorted(n for n in os.listdir(staging) if n.endswith(".parquet"))):
        dst = f"{folder}/d{i:04d}-{j}.parquet"
        os.link(os.path.join(staging, f), dst)
        t = 1_700_000_000 + 10 * i
        os.utime(dst, (t, t))


def _stream(spark, folder):
    return stream_files(spark, folder, QUOTE_MESSAGES, max_files_per_trigger=1)


def _run(q):
    try:
        q.awaitTermination()
    finally:
        q.stop()


def _orders_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_order_stream_equals_replay_with_split_batches_and_restart(spark, scratch):
    # Arrival batch 0 is split across two deliveries; a copy of a record comes later.
    deliveries = [
        [(0, quote_json("AAPL", 10, 11, 0), 0.5), (1, quote_json("AAPL", 20, 21, 0), 1.0)],
        [(2, quote_json("AAPL", 30, 31, 1), 2.0), (3, quote_json("AAPL", 100, 101, 4), 4.9),
         (4, quote_json("IBM", 50, 52, 2), 5.5), (5, "not json", 5.6)],
        [(0, quote_json("AAPL", 10, 11, 0), 0.5), (6, quote_json("IBM", 40, 41, 12), 12.0)],
    ]
    rules_dir = f"{scratch}/rules"
    rule_store(spark, [rule_json("R1", "AAPL", 0, 60, 0), rule_json("R4", "IBM", 1, 0, 40),
                       rule_json("R9", "X:IBM", 1, 0, 49)]).write.parquet(rules_dir)
    landing = f"{scratch}/land"
    os.makedirs(landing)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    _land(records(spark, deliveries[0]), landing, 0)
    _run(start_order_stream(_stream(spark, landing), [rules_dir], out, ck, trigger={"availableNow": True}))
    for i in (1, 2):
        _land(records(spark, deliveries[i]), landing, i)
    crashed = []

    def crash(epoch):
        if not crashed:
            crashed.append(epoch)
            raise RuntimeError("simulated crash")
    with pytest.raises(Exception):
        q = start_order_stream(_stream(spark, landing), [rules_dir], out, ck,
                               trigger={"availableNow": True}, on_staged=crash)
        try:
            q.awaitTermination()
        finally:
            q.stop()
    _run(start_order_stream(_stream(spark, landing), [rules_dir], out, ck, trigger={"availableNow": True}))
    got = _orders_rows(read_order_output(spark, out))
    everything = records(spark, [r for d in deliveries for r in d])
    want = _orders_rows(P.replay_orders(everything, spark.read.parquet(rules_dir)))
    assert got == want
    assert {r[0] for r in got} == {EPOCH_T0 // 5, EPOCH_T0 // 5 + 1, EPOCH_T0 // 5 + 2}
    rejects = spark.read.parquet(f"{out}/quote_rejects").collect()
    assert [(r.msg_offset, r.reason) for r in rejects] == [(5, "not_json")]


def test_rule_added_between_batches_applies_to_next(spark, scratch):
    rules_dir = f"{scratch}/rules"
    landing = f"{scratch}/land"
    os.makedirs(landing)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    _land(records(spark, [(0, quote_json("AAPL", 10, 11, 0), 0.5)]), landing, 0)
    _run(start_order_stream(_stream(spark, landing), [rules_dir], out, ck, trigger={"availableNow": True}))
    # No rule table yet: nothing fired. Now a rule is stored at second 6.
    rule_store(spark, [rule_json("R1", "AAPL", 0, 60, 0)], stored_second=6).write.parquet(rules_dir)
    _land(records(spark, [(1, quote_json("AAPL", 10, 11, 10), 10.5)]), landing, 1)
    _run(start_order_stream(_stream(spark, landing), [rules_dir], out, ck, trigger={"availableNow": True}))
    got = [r.batch_id for r in read_order_output(spark, out).collect()]
    assert got == [EPOCH_T0 // 5 + 2]


def test_watermarked_windows_example(spark, scratch):
    batches = [[(0, 10), (1, 30)], [(20, 40)], [(20, 60)], [(1, 999), (14, 70)], [(59, 1)]]
    landing = f"{scratch}/land"
    os.makedirs(landing)
    off = 0
    for i, b in enumerate(batches):
        rows = []
        for second, bid in b:
            rows.append((off, quote_json("AAPL", bid, bid + 1, second), 5 * i + 0.5))
            off += 1
        if i == 1:
            rows.append(rows[0])
        _land(records(spark, rows), landing, i)
    _run(start_watermarked_windows(_stream(spark, landing), f"{scratch}/w", f"{scratch}/ck",
                                   trigger={"availableNow": True}))
    got = sorted((int(r.start.timestamp()) - EPOCH_T0, r.avgBid, r.bidCount) for r in read_windows(spark, f"{scratch}/w").collect())
    assert got == [(-2, 10, 1), (-1, 20, 2), (0, 20, 2), (1, 30, 1), (13, 70, 1), (14, 70, 1),
                   (18, 50, 2), (19, 50, 2), (20, 50, 2)]


def test_archive_is_idempotent(spark, scratch):
    rows = [(0, quote_json("A", 1, 2, 0), 0.5), (1, "junk", 1.0), (0, quote_json("A", 1, 2, 0), 0.5)]
    recs = records(spark, rows).unionByName(records(spark, [(7, "x", 2.0)], topic="quotes.delayed"))
    path = f"{scratch}/archive"
    archive_records(recs, path)
    archive_records(recs, path)
    got = sorted((r.msg_offset, str(r.arrival_date)) for r in read_archive(spark, path).collect())
    assert got == [(0, "2024-01-01"), (1, "2024-01-01")]
    landing = f"{scratch}/land"
    os.makedirs(landing)
    _land(recs, landing, 0)
    _land(recs, landing, 1)
    _run(start_archive_stream(_stream(spark, landing), f"{scratch}/a2", f"{scratch}/ck",
                              trigger={"availableNow": True}))
    assert read_archive(spark, f"{scratch}/a2").count() == 2


def test_rule_submit_stream_restart_stores_each_request_once(spark, scratch):
    from builders import at
    from quoteflow.plans.rules import read_rule_table, stored_rules_of
    from quoteflow.schemas import RULE_REQUESTS
    from quoteflow.streaming.ingest import start_rule_submit_stream

    def req(i):
        return (i, at(i), "web", (f"A{i}", "AAPL", 0.0, 1.0, 1, 1, 0))
    landing = f"{scratch}/requests"
    os.makedirs(landing)
    existing = rule_store(spark, [rule_json("X", "X", 0, 1, 1)] * 3)
    out, ck = f"{scratch}/rules", f"{scratch}/ck"

    def run():
        stream = stream_files(spark, landing, RULE_REQUESTS, max_files_per_trigger=1)
        _run(start_rule_submit_stream(stream, existing, out, ck, trigger={"availableNow": True}))
    _land(spark.createDataFrame([req(1), req(2)], RULE_REQUESTS), landing, 0)
    run()
    # After a restart, request 2 lands again together with a new one.
    _land(spark.createDataFrame([req(2), req(3)], RULE_REQUESTS), landing, 1)
    run()
    got = sorted((r.ruleNumber, r.request_id) for r in stored_rules_of(read_rule_table(spark, out)).collect())
    assert got == [(4, 1), (5, 2), (6, 3)]


def test_ingest_stream_restart_publishes_each_fetch_once(spark, scratch):
    import datetime as dt

    from quoteflow.schemas import VENDOR_QUOTES, WATCHLIST
    from quoteflow.streaming.ingest import PUBLISHED_SCHEMA, start_ingest_stream

    names = [f.name for f in VENDOR_QUOTES.fields]

    def vendor(rows):
        # Vendor records made up for the test: (fetch_id, symbol, bid).
        t = dt.datetime(2026, 3, 2, 14, 30, 0)
        data = [{"fetch_id": i, "fetched_at": t + dt.timedelta(seconds=i), "symbol": s, "bid": b} for i, s, b in rows]
        return spark.createDataFrame([tuple(d.get(n) for n in names) for d in data], VENDOR_QUOTES)
    wl = spark.createDataFrame([(1, "AAPL")], WATCHLIST)
    landing = f"{scratch}/vendor"
    os.makedirs(landing)
    topic, ck = f"{scratch}/topic", f"{scratch}/ck"

    def run():
        stream = stream_files(spark, landing, VENDOR_QUOTES, max_files_per_trigger=1)
        _run(start_ingest_stream(stream, wl, topic, ck, trigger={"availableNow": True}))
    _land(vendor([(1, "AAPL", 1.0), (2, "IBM", 2.0)]), landing, 0)
    run()
    run()
    _land(vendor([(3, "AAPL", 3.0)]), landing, 1)
    run()
    got = sorted(r.msg_offset for r in spark.read.schema(PUBLISHED_SCHEMA).parquet(topic).collect())
    assert got == [1, 3]


def test_watermarked_windows_do_not_depend_on_how_batches_are_delivered(spark, scratch):
    # The batches of the example above, delivered in two pieces instead of five.
    batches = [[(0, 10), (1, 30)], [(20, 40)], [(20, 60)], [(1, 999), (14, 70)], [(59, 1)]]
    rows = [(10 * i + j, quote_json("AAPL", bid, bid + 1, second), 5 * i + 0.5)
            for i, b in enumerate(batches) for j, (second, bid) in enumerate(b)]
    landing = f"{scratch}/land"
    os.makedirs(landing)
    _land(records(spark, rows[:3]), landing, 0)
    _land(records(spark, rows[3:]), landing, 1)
    _run(start_watermarked_windows(_stream(spark, landing), f"{scratch}/w", f"{scratch}/ck", trigger={"availableNow": True}))
    got = sorted((int(r.start.timestamp()) - EPOCH_T0, r.avgBid, r.bidCount) for r in read_windows(spark, f"{scratch}/w").collect())
    assert got == [(-2, 10, 1), (-1, 20, 2), (0, 20, 2), (1, 30, 1), (13, 70, 1), (14, 70, 1),
                   (18, 50, 2), (19, 50, 2), (20, 50, 2)]
