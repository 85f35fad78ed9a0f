"""Small hand-built inputs for the tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from quoteflow.schemas import QUOTE_MESSAGES, RULE_STORE

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)
EPOCH_T0 = 1704067200


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def quote_json(symbol, bid, ask, second, **extra) -> str:
    doc = {"symbol": symbol, "bid": bid, "ask": ask,
           "quoteTimeStamp": at(second).strftime("%Y-%m-%dT%H:%M:%S")}
    doc.update(extra)
    return json.dumps(doc)


def records(spark, rows, topic="quotes.live"):
    """rows: (offset, msg_value, arrival_second)."""
    data = [(topic, 0, off, None, value, at(arr)) for off, value, arr in rows]
    return spark.createDataFrame(data, QUOTE_MESSAGES)


def g1_quotes(batch_arrival=0.5):
    """One batch of quotes: (AAPL 10/11 @0, 20/21 @0, 30/31 @1, 100/101 @4, IBM 50/52 @2)."""
    qs = [("AAPL", 10, 11, 0), ("AAPL", 20, 21, 0), ("AAPL", 30, 31, 1), ("AAPL", 100, 101, 4),
          ("IBM", 50, 52, 2)]
    return [(i, quote_json(s, b, a, t), batch_arrival) for i, (s, b, a, t) in enumerate(qs)]


def rule_json(account, symbol, rule_type, buy, sell, buy_qty=5, sell_qty=7, key="ruleType") -> str:
    return json.dumps({"accountNumber": account, "symbol": symbol, "sellPrice": sell, "buyPrice": buy,
                       "sellQuantity": sell_qty, "buyQuantity": buy_qty, key: rule_type})


def g2_rules():
    """(account, symbol, ruleType, buyPrice, sellPrice)."""
    return [
        ("R1", "AAPL", 0, 60, 0), ("R2", "AAPL", 0, 55, 0), ("R3", "AAPL", 0, 55.5, 0),
        ("R4", "IBM", 1, 0, 51), ("R5", "IBM", 1, 0, 52), ("R6", "IBM", 1, 60, 51),
        ("R7", "X:AAPL", 0, 60, 0), ("R8", "aapl", 0, 60, 0), ("R9", "PL", 0, 60, 0),
        ("R10", "MSFT", 0, 999, 0),
    ]


def rule_store(spark, payloads, stored_second=-3600):
    data = [(i + 1, at(stored_second), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(data, RULE_STORE)
