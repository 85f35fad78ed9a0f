import random

import pytest
from pyspark.sql import functions as F

from builders import EPOCH_T0, g1_quotes, g2_rules, quote_json, records, rule_json, rule_store
from quoteflow.functions.rules import parse_rules
from quoteflow.operators.rule_join import EXACT, fire_orders, match_rules
from quoteflow.operators.windows import average_preview, window_stats
from quoteflow.plans import pipeline as P


def _starts(rows):
    return sorted((r.symbol, int(r.start.timestamp()) - EPOCH_T0) for r in rows)


def test_g1_window_stats(spark):
    ev = P.quote_events(records(spark, g1_quotes()))
    rows = window_stats(ev).collect()
    assert len(rows) == 10
    by = {(r.symbol, int(r.start.timestamp()) - EPOCH_T0): r for r in rows}
    assert by[("AAPL", -2)].avgBid == 15 and by[("AAPL", -2)].bidCount == 2 and by[("AAPL", -2)].avgAsk == 16
    for s in (-1, 0):
        r = by[("AAPL", s)]
        assert (r.avgBid, r.minBid, r.maxBid, r.bidCount, r.avgAsk) == (20, 10, 30, 3, 21)
    assert by[("AAPL", 1)].avgBid == 30
    for s in (2, 3, 4):
        assert by[("AAPL", s)].avgBid == 100 and by[("AAPL", s)].maxAsk == 101
    for s in (0, 1, 2):
        assert by[("IBM", s)].avgBid == 50 and by[("IBM", s)].avgAsk == 52
    # Law: every quote lies in exactly three windows.
    assert sum(r.bidCount for r in rows) == 3 * 5
    assert all((r.end - r.start).total_seconds() == 3 for r in rows)


def test_g1_moving_average_default_and_compat(spark):
    recs = records(spark, g1_quotes())
    avg = {r.symbol: (r.avgBidPrice, r.avgAskPrice) for r in P.moving_averages(P.quote_events(recs)).collect()}
    assert avg == {"AAPL": (55, 56), "IBM": (50, 52)}
    comp = {r.symbol: (r.avgBidPrice, r.avgAskPrice)
            for r in P.moving_averages(P.quote_events(recs, compat=True), compat=True).collect()}
    assert comp == {"AAPL": (56, 56), "IBM": (52, 52)}


def test_window_nan_and_null(spark):
    rows = [(0, quote_json("X", 1, None, 0), 0), (1, quote_json("X", 3, 5, 0), 0),
            (2, '{"symbol":"X","bid":2,"ask":NaN,"quoteTimeStamp":"2024-01-01T00:00:00"}', 0),
            (3, '{"symbol":"Y","quoteTimeStamp":"2024-01-01T00:00:00"}', 0)]
    ev = P.quote_events(records(spark, rows))
    st = {(r.symbol, int(r.start.timestamp()) - EPOCH_T0): r for r in window_stats(ev).collect()}
    x = st[("X", 0)]
    assert x.bidCount == 3 and x.avgBid == 2 and x.askCount == 2
    assert x.maxAsk != x.maxAsk and x.minAsk == 5 and x.avgAsk != x.avgAsk
    y = st[("Y", 0)]
    assert y.bidCount == 0 and y.avgBid is None
    avgs = {r.symbol: r for r in P.moving_averages(ev).collect()}
    assert avgs["Y"].avgBidPrice is None
    assert avgs["X"].avgAskPrice != avgs["X"].avgAskPrice


def _g2(spark, key="ruleType"):
    return rule_store(spark, [rule_json(a, s, t, b, sp, key=key) for a, s, t, b, sp in g2_rules()])


def _orders(df):
    return sorted((r.accountNumber, r.orderType, r.quantity, r.price, r.symbol, r.quote_symbol) for r in df.collect())


def test_g2_default(spark):
    ev = P.quote_events(records(spark, g1_quotes()))
    got = _orders(P.orders(ev, parse_rules(_g2(spark))))
    assert got == sorted([
        ("R1", "BUY", 5, 60.0, "AAPL", "AAPL"), ("R3", "BUY", 5, 55.5, "AAPL", "AAPL"),
        ("R4", "SELL", 7, 51.0, "IBM", "IBM"), ("R6", "SELL", 7, 51.0, "IBM", "IBM"),
        ("R7", "BUY", 5, 60.0, "X:AAPL", "AAPL")])


def test_g2_compat(spark):
    ev = P.quote_events(records(spark, g1_quotes()), compat=True)
    got = _orders(P.orders(ev, parse_rules(_g2(spark), compat=True), compat=True))
    assert got == sorted([
        ("R1", "BUY", 5, 60.0, "AAPL", "AAPL"), ("R6", "BUY", 5, 60.0, "IBM", "IBM"),
        ("R7", "BUY", 5, 60.0, "X:AAPL", "AAPL")])


def test_order_payload(spark):
    ev = P.quote_events(records(spark, g1_quotes()))
    o = P.with_order_message(P.orders(ev, parse_rules(_g2(spark)))).filter(F.col("accountNumber") == "R1")
    assert o.first().order_json == ('{"accountNumber":"R1","symbol":"AAPL","quantity":5,'
                                    '"price":60.0,"orderType":"BUY"}')


def test_g3_batch_boundaries(spark):
    q = g1_quotes()
    rows = [(i, v, 0.5 if i < 3 else 5.5) for i, (_, v, _) in enumerate(q) if i < 4]
    ev = P.quote_events(records(spark, rows))
    avgs = {r.batch_id: r.avgBidPrice for r in P.moving_averages(ev).filter("symbol = 'AAPL'").collect()}
    b0 = (EPOCH_T0) // 5
    assert avgs == {b0: 21.25, b0 + 1: 100.0}
    rules = parse_rules(_g2(spark)).filter(F.col("accountNumber") == "R1")
    fired = P.orders(ev, rules).collect()
    assert [r.batch_id for r in fired] == [b0]
    # The same quotes in two batches fire R1 twice; an empty batch between emits nothing.
    twice = [(i, v, 0.5) for i, v, _ in g1_quotes()] + [(10 + i, v, 10.5) for i, v, _ in g1_quotes()]
    ev2 = P.quote_events(records(spark, twice))
    assert sorted(r.batch_id for r in P.orders(ev2, rules).collect()) == [b0, b0 + 2]


def test_rules_by_stored_at(spark):
    ev = P.quote_events(records(spark, g1_quotes()))
    early = rule_store(spark, [rule_json("E", "AAPL", 0, 60, 0)], stored_second=-10)
    late = rule_store(spark, [rule_json("L", "AAPL", 0, 60, 0)], stored_second=5)
    rules = parse_rules(early.unionByName(late.withColumn("rule_number", F.lit(2).cast("bigint"))))
    got = [r.accountNumber for r in P.orders(ev, rules, by_stored_at=True).collect()]
    assert got == ["E"]


def test_exact_match(spark):
    ev = P.quote_events(records(spark, g1_quotes()))
    got = _orders(P.orders(ev, parse_rules(_g2(spark)), match=EXACT))
    assert ("R7", "BUY", 5, 60.0, "X:AAPL", "AAPL") not in got
    assert all(r[4] == r[5] for r in got)


def test_suffix_join_equals_brute_force(spark):
    rnd = random.Random(7)
    alphabet = ["A", "B", "C", "a", "", ":", " "]
    quote_syms = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 3))) for _ in range(25)})
    rule_syms = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 5))) for _ in range(60)]
    avgs = spark.createDataFrame([(1, s, 1.0, 2.0) for s in quote_syms],
                                 "batch_id BIGINT, symbol STRING, avgBidPrice DOUBLE, avgAskPrice DOUBLE")
    rules = spark.createDataFrame([(i, s, 0) for i, s in enumerate(rule_syms)],
                                  "rule_number BIGINT, symbol STRING, tradeType INT")
    got = sorted((r.rule_number, r.quote_symbol) for r in match_rules(avgs, rules).collect())
    want = sorted((i, q) for i, s in enumerate(rule_syms) for q in quote_syms if s.endswith(q))
    assert got == want


def test_nan_prices_and_averages_fire_nothing(spark):
    avgs = spark.createDataFrame([(1, "A", float("nan"), float("nan")), (1, "B", 5.0, 5.0), (1, "C", None, None)],
                                 "batch_id BIGINT, symbol STRING, avgBidPrice DOUBLE, avgAskPrice DOUBLE")
    rules = spark.createDataFrame(
        [(1, "acc", "A", 1.0, 100.0, 1, 1, 0), (2, "acc", "A", 1.0, 100.0, 1, 1, 1),
         (3, "acc", "B", float("nan"), float("nan"), 1, 1, 0), (4, "acc", "B", float("nan"), float("nan"), 1, 1, 1),
         (5, "acc", "C", 1.0, 100.0, 1, 1, 0), (6, "acc", "B", 4.0, 6.0, 1, 1, 1)],
        "rule_number BIGINT, accountNumber STRING, symbol STRING, sellPrice DOUBLE, buyPrice DOUBLE, "
        "sellQuantity BIGINT, buyQuantity BIGINT, tradeType INT")
    got = [r.rule_number for r in fire_orders(avgs, rules).collect()]
    assert got == [6]


def test_average_preview_limits_and_orders(spark):
    syms = ["b", "B", "a", "A"] + [f"S{i:02d}" for i in range(30)]
    avgs = spark.createDataFrame([(1, s, 1.0, 1.0) for s in syms] + [(2, "Z", 1.0, 1.0)],
                                 "batch_id BIGINT, symbol STRING, avgBidPrice DOUBLE, avgAskPrice DOUBLE")
    rows = average_preview(avgs, rows=20).collect()
    b1 = [r.symbol for r in sorted(rows, key=lambda r: (r.batch_id, r.rank)) if r.batch_id == 1]
    assert b1 == sorted(syms)[:20] and b1[:2] == ["A", "B"]
    assert [r.rank for r in rows if r.batch_id == 2] == [1]


@pytest.mark.parametrize("dup", [True, False])
def test_landed_copies_count_once(spark, dup):
    q = g1_quotes()
    if dup:
        q = q + [q[0]]
    avg = {r.symbol: r.avgBidPrice for r in P.moving_averages(P.quote_events(records(spark, q))).collect()}
    assert avg["AAPL"] == 55


def test_every_quote_lies_in_three_windows_on_landed_data(spark, data_root):
    from quoteflow.sources import tables
    ev = P.quote_events(tables.quote_messages(spark, f"{data_root}/sf0.001"))
    bids = ev.filter(F.col("bid").isNotNull()).count()
    asks = ev.filter(F.col("ask").isNotNull()).count()
    sums = window_stats(ev).agg(F.sum("bidCount"), F.sum("askCount")).first()
    assert (sums[0], sums[1]) == (3 * bids, 3 * asks)
