"""Reports on small hand-computed rows, all made up for the tests."""

import datetime as dt
import random

import pytest

from builders import EPOCH_T0, at, quote_json, records, rule_json, rule_store
from quoteflow.functions.rules import parse_rules
from quoteflow.plans import pipeline as P
from quoteflow.plans import reports as R
from quoteflow.schemas import ORDER_LOG, RULE_REQUESTS, STREAM_LOG
from quoteflow.streaming.ingest import read_answers, start_rule_reply_stream
from quoteflow.streaming.sources import stream_files

B = EPOCH_T0 // 5
AVERAGES = "batch_id BIGINT, symbol STRING, avgBidPrice DOUBLE, avgAskPrice DOUBLE"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_price_bars(spark):
    quotes = [("A", 10, 11, 5, 3.0, 6), ("A", 0, 11, 5, 2.0, 5.5), ("A", 10, 12, 59, 4.0, 59), ("A", 1, 2, 60, 9.0, 61), ("A", 1, 2, 3, 0, 4)]
    rows = [(i, quote_json(s, b, a, t, regularMarketPrice=p), arrival) for i, (s, b, a, t, p, arrival) in enumerate(quotes)]
    assert _rows(R.price_bars(records(spark, rows + rows[:1]))) == [
        ("A", at(0), 2.0, 4.0, 2.0, 4.0, 3, 1.5), ("A", at(60), 9.0, 9.0, 9.0, 9.0, 1, 1.0)]


def test_outages(spark):
    events = spark.createDataFrame([("A", 2), ("A", 2), ("A", 5), ("B", 1), ("B", 7), ("C", 3)], "symbol STRING, batch_id BIGINT")
    watched = spark.createDataFrame([("A",), ("A",), ("never",)], "symbol STRING")
    assert _rows(R.outages(events, watched)) == [
        ("A", 1, 1, 1, 0), ("A", 3, 4, 2, 1), ("A", 6, 7, 2, 1), ("never", 1, 7, 7, 2)]
    assert R.outages(events.limit(0), watched).count() == 0


def test_commit_latency(spark):
    def log(i, second, batch, writer, event):
        return (i, at(second), "r", batch, writer, event, None)
    rows = [log(1, 6, B, 0, "started"), log(2, 7, B, 0, "committed"), log(3, 9, B, 1, "committed"), log(4, 30, B + 1, 0, "committed"),
            log(5, 12, B + 2, 0, "committed"), log(6, 12, B + 2, 1, "failed"), log(7, 9, B + 9, 1, "committed")]
    events = spark.createDataFrame([(B + i,) for i in (0, 0, 1, 2, 3)], "batch_id BIGINT")
    got = R.commit_latency(events, spark.createDataFrame(rows + rows[:2], STREAM_LOG)).select("batch_id", "latency_seconds", "status")
    assert _rows(got) == [(B, 4.0, "in_time"), (B + 1, 20.0, "late"), (B + 2, None, "open"), (B + 3, None, "open")]


def test_churn(spark):
    day = 17280
    store = rule_store(spark, ["x", "x"], stored_second=-86400)
    log = spark.createDataFrame([(i, at(0), B + day * d, rule) for i, (d, rule) in enumerate([(0, 1), (0, 1), (2, 1), (0, 9), (3, 5)])], ORDER_LOG)
    first = dt.date(2023, 12, 31)
    assert _rows(R.churn(store, log)) == [(first + dt.timedelta(i), *own) for i, own in enumerate(
        [(2, 2, 0, 0), (0, 2, 2, 1), (0, 2, 0, 0), (0, 2, 0, 1), (0, 2, 1, 0)])]


def test_audit(spark):
    store = rule_store(spark, [rule_json("R", "A", 0, 1, 1), "broken"], stored_second=7)
    log = spark.createDataFrame([(1, at(6), B, 1), (2, at(11), B + 1, 1), (3, at(12), B + 1, 1), (4, at(16), B + 2, 2), (5, at(16), B + 2, 3),
                                 (6, at(40), B + 3, 1)], ORDER_LOG)
    assert _rows(R.audit_orders(log, store).select("order_id", "delay_seconds", "fault")) == [
        (1, 1.0, "not_yet_stored"), (3, 2.0, "repeat"), (4, 1.0, "invalid_rule"), (5, 1.0, "unknown_rule"), (6, 20.0, "late")]


def test_backtest(spark):
    averages = spark.createDataFrame([(1, "A", 10.0, 11.0), (2, "A", 8.0, 20.0), (2, "XA", 7.0, float("nan")), (3, "A", None, None)], AVERAGES)
    rules = [("r", "XA", 0.0, 9.0, 0, 5, 0), ("r", "A", 12.0, 0.0, 3, 0, 1), ("r", "none", 1.0, 1.0, 1, 1, 0), ("r", "A", 1.0, 1.0, 1, 1, 2), None,
             ("r", "A", 0.0, float("nan"), 1, 1, 0)]
    requests = spark.createDataFrame([(i, at(i), "web", rule) for i, rule in enumerate(rules)], RULE_REQUESTS)
    assert _rows(R.backtest(requests.union(requests), averages)) == [
        (0, "BUY", 4, 2, 1, 2, 2, 10, 90.0, 7.0), (1, "SELL", 3, 1, 1, 2, 2, 3, 36.0, 20.0), (2, "BUY", 0, 0, 0, None, None, 0, 0.0, None)]


def test_backtest_equals_testing_every_pair(spark):
    """Made-up averages with many ties, nulls and several matching symbols, against all pairs."""
    draw = random.Random(5)
    prices = [None, float("nan"), 0.0, 0.5, 1.0, 7.25, 7.5, 8.0, 100.0, 103.0, 9e9]
    averages = [(b, s, draw.choice(prices), draw.choice(prices)) for b in range(40) for s in ("A", "XA", "B") if draw.random() < 0.8]
    rules = [(i, draw.choice(["A", "XA", "YXA", "B", "C"]), i % 2, draw.choice(prices[2:] + [-1.0]), draw.randint(-2, 5)) for i in range(80)]
    want = []
    for i, symbol, side, price, quantity in rules:
        met = [(b, (bid, ask)[side]) for b, s, bid, ask in averages if symbol.endswith(s)]
        real = [(b, v) for b, v in met if v is not None and v == v]
        fired = [b for b, v in real if (v > price if side else v < price)]
        best = (max if side else min)((v for _, v in real), default=None)
        want.append((i, ("BUY", "SELL")[side], len(met), len(fired), len(set(fired)), min(fired, default=None), max(fired, default=None),
                     len(fired) * quantity, len(fired) * quantity * price, best))
    requests = [(i, at(i), "web", ("r", s, p, p, q, q, side)) for i, s, side, p, q in rules]
    got = R.backtest(spark.createDataFrame(requests, RULE_REQUESTS), spark.createDataFrame(averages, AVERAGES))
    assert _rows(got) == sorted(want, key=repr)


def test_backtest_reads_averages_once_for_all_rule_symbols_with_the_same_matches(spark):
    averages = spark.createDataFrame([(b, s, 1.0 + b, 2.0) for b in range(50) for s in ("A", "XA", "B", "unmatched")], AVERAGES)
    symbols = spark.createDataFrame([(f"{i}:{s}",) for i in range(30) for s in ("A", "XA", "B", "C")], "symbol STRING")
    matches = R.longest_matches(symbols, averages)
    assert {tuple(r) for r in matches.select("longest", "matched", "least_bid", "greatest_ask").collect()} == {
        ("A", 50, 1.0, 2.0), ("XA", 100, 1.0, 2.0), ("B", 50, 1.0, 2.0)}
    assert _rows(R.matched_averages(matches, averages).groupBy("longest").count()) == [("A", 50), ("B", 50), ("XA", 100)]


def test_unsound_quotes(spark):
    rows = [(0, quote_json("A", 10, 11, 1), 2), (1, quote_json("A", 0, 11, 1), 2), (2, quote_json("C", 3, 4, 0), 8), (3, quote_json("D", 5, 6, 1), 2)]
    rules = rule_store(spark, [rule_json("R", "A", 0, 9, 0), rule_json("R", "C", 1, 0, 3), rule_json("R", "D", 0, 9, 0), rule_json("R", "A", 0, 4, 0)])
    got = R.unsound_quote_effects(P.quote_events(records(spark, rows)), parse_rules(rules))
    assert _rows(got) == [(B, 1, "A", "false_order", "BUY", 5, 9.0, 5.0, 10.0), (B + 1, 2, "C", "false_order", "SELL", 7, 3.0, 4.0, None)]


def test_washed(spark):
    rows = [(1, "a", "A", "BUY", 5), (1, "a", "A", "BUY", 2), (1, "a", "A", "SELL", 4), (1, "b", "A", "SELL", 4), (2, "a", "A", "SELL", -4), (2, "a", "A", "BUY", 1),
            (1, "", "A", "BUY", 1), (1, "", "A", "SELL", 1), (1, None, "A", "BUY", 1), (1, None, "A", "SELL", 1)]
    table = spark.createDataFrame(rows, "batch_id BIGINT, accountNumber STRING, quote_symbol STRING, orderType STRING, quantity BIGINT")
    assert _rows(R.washed(table)) == [(1, "a", "A", 7, 4, 4)]


@pytest.fixture()
def priced(spark):
    bids = {0: 5.0, 1: 4.0, 2: None, 3: 3.0, 4: 20.0, 6: 6.0, 13: float("nan"), 70: 2.0}
    rules = rule_store(spark, [rule_json("R", "X:A", 0, 10, 0)])
    return spark.createDataFrame([(B + b, "A", bid, 1.0) for b, bid in bids.items()], AVERAGES), parse_rules(rules)


def test_spells(priced):
    assert _rows(R.spells(*priced)) == [(1, "A", B, B + 3, "BUY", 3, 10), (1, "A", B + 6, B + 70, "BUY", 2, 5)]


def test_markout(priced):
    got = {r[0] - B: tuple(r)[4:] for r in R.markout(*priced).collect()}
    assert got == {0: (5.0, 6.0, 6.0, 2.0), 1: (4.0, 6.0, 6.0, 2.0), 3: (3.0, 6.0, 6.0, 2.0), 6: (6.0, None, None, 2.0), 70: (2.0, None, None, None)}


def test_every_submission_has_one_answer(spark, scratch):
    rule = ("r", "A", 1.0, 1.0, 1, 1, 0)
    bad = ("r", "A", float("inf"), 1.0, 1, 1, 0)
    deliveries = [[(3, at(3), "web", rule), (1, at(1), "web", None), (2, at(2), "web", rule)],
                  [(3, at(3), "web", rule), (1, at(1), "web", None), (5, at(5), "web", bad), (4, at(6), "web", rule), (4, at(6), "web", rule)]]
    store = rule_store(spark, ["x"] * 7)
    for delivery in deliveries:
        spark.createDataFrame(delivery, RULE_REQUESTS).coalesce(1).write.mode("append").parquet(f"{scratch}/land")
        start_rule_reply_stream(stream_files(spark, f"{scratch}/land", RULE_REQUESTS), store, f"{scratch}/out", f"{scratch}/checkpoint",
                                trigger={"availableNow": True}).awaitTermination()
    assert _rows(read_answers(spark, f"{scratch}/out")) == [
        (1, None, "no_rule"), (2, "8", None), (3, "9", None), (4, "10", None), (5, None, "bad_price")]


def test_only_accounts_with_both_sides_of_a_ticker_can_wash(spark):
    # A has both sides of ABC under two spellings, B one side, C two tickers, D sells nothing.
    rules = [("A", "Q:ABC", 0, 5), ("A", "ABC", 1, 5), ("B", "ABC", 0, 5), ("C", "ABC", 0, 5), ("C", "XYZ", 1, 5), ("D", "ABC", 0, 5), ("D", "ABC", 1, 0)]
    store = rule_store(spark, [rule_json(a, s, t, 9, 1, buy_qty=q, sell_qty=q) for a, s, t, q in rules])
    averages = spark.createDataFrame([(B, "ABC", 5.0, 5.0), (B, "XYZ", 5.0, 5.0)], AVERAGES)
    assert sorted(r.rule_number for r in R.two_sided(parse_rules(store), averages).collect()) == [1, 2]
