"""The messages that reach the topics, compared with hand-computed ones. All quotes and accounts are made up."""

import json

from builders import at
from quoteflow.plans.vendor import ingest, publish_quotes
from quoteflow.schemas import VENDOR_QUOTES, WATCHLIST

ORDERS = [(7, 1, "A", "acc-1", "X:A", 5, 9.5, "BUY"), (7, 2, "A", "acc-2", "A", 3, 12.0, "SELL"), (8, 1, "A", "acc-1", "X:A", 5, 9.5, "BUY")]
BUY = {"accountNumber": "acc-1", "symbol": "X:A", "quantity": 5, "price": 9.5, "orderType": "BUY"}
SELL = {"accountNumber": "acc-2", "symbol": "A", "quantity": 3, "price": 12.0, "orderType": "SELL"}


def _orders(spark):
    return spark.createDataFrame(ORDERS, "batch_id BIGINT, rule_number BIGINT, quote_symbol STRING, accountNumber STRING, "
                                         "symbol STRING, quantity BIGINT, price DOUBLE, orderType STRING")


def _messages(spark, path):
    return sorted(((r.key, json.loads(r.value)) for r in spark.read.parquet(path).collect()), key=repr)


def test_quotes_of_the_watchlist(spark, scratch):
    fetched = [{"fetch_id": 4, "fetched_at": at(61.9), "symbol": "A", "bid": 10.25, "ask": 11.0, "bidSize": 3, "regularMarketTime": 5, "marketState": "OPEN"},
               {"fetch_id": 5, "fetched_at": at(62), "symbol": "a", "bid": 1.0, "ask": 2.0}]
    vendor = spark.createDataFrame([tuple(f.get(n) for n in VENDOR_QUOTES.names) for f in fetched], VENDOR_QUOTES)
    publish_quotes(ingest(vendor, spark.createDataFrame([(1, "A"), (2, "A")], WATCHLIST)), f"{scratch}/topic")
    [record] = spark.read.parquet(f"{scratch}/topic").collect()
    assert (record.topic, record.topic_partition, record.msg_offset, record.msg_key) == ("quotes.live", 0, 4, None)
    message = {k: v for k, v in json.loads(record.msg_value).items() if v is not None}
    assert message == {"symbol": "A", "bid": 10.25, "ask": 11.0, "bidSize": 3, "regularMarketTime": 5, "quoteTimeStamp": "2024-01-01T00:01:01"}
