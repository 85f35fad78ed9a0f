import json

from pyspark.sql import functions as F

from builders import at, rule_json, rule_store
from quoteflow.functions.rules import (classify_rules, encode_rule, list_rules, parse_rules, rule_rejects,
                                       side_code, side_label)
from quoteflow.plans.rules import stored_rules_of, submit_rules, read_rule_table
from quoteflow.operators.numbering import number_consecutively
from quoteflow.schemas import RULE_REQUESTS

# Stored rule texts made up for the test, with their expected reasons.
PAYLOADS = [
    (rule_json("A", "AAPL", 0, 60, 0), None),
    (rule_json("A", "AAPL", 1, 0, 50, key="tradeType"), None),
    ('{"accountNumber":"A","symbol":"AAPL","tradeType":1,"ruleType":0}', None),
    ('{"symbol":"AAPL"}', None),
    ('{"accountNumber":"A","symbol":"AAPL","ruleType":2}', "bad_type"),
    ('{"accountNumber":"A","symbol":"AAPL","tradeType":2,"ruleType":0}', "bad_type"),
    ('{"accountNumber":"A","sellPrice":1}', "no_symbol"),
    ('{"accountNumber":"A","symbol":null}', "no_symbol"),
    ('{"accountNumber":"A","symbol":"AAPL","sellPrice":"25.36"}', "bad_field"),
    ('{"accountNumber":"A","symbol":"AAPL","buyQuantity":1.5}', "bad_field"),
    ('{"accountNumber":7,"symbol":"AAPL"}', "bad_field"),
    ('{"accountNumber":"A","symbol":"AAP', "not_json"),
    ('[1,2]', "not_json"),
]


def test_rule_reasons_and_values(spark):
    store = rule_store(spark, [p for p, _ in PAYLOADS])
    got = {r.rule_number: r for r in classify_rules(store).collect()}
    for i, (p, want) in enumerate(PAYLOADS):
        assert got[i + 1].reason == want, (p, got[i + 1].reason)
    assert got[2].tradeType == 1 and got[3].tradeType == 1
    assert got[4].tradeType == 0 and got[4].sellPrice == 0.0 and got[4].buyQuantity == 0
    assert got[4].accountNumber is None
    assert parse_rules(store).count() + rule_rejects(store).count() == len(PAYLOADS)


def test_rule_compat_reads_only_trade_type(spark):
    store = rule_store(spark, [p for p, _ in PAYLOADS])
    got = {r.rule_number: r for r in classify_rules(store, compat=True).collect()}
    assert got[1].tradeType == 0
    assert got[2].tradeType == 1
    assert got[5].reason is None and got[5].tradeType == 0
    assert got[6].reason == "bad_type"


def test_rule_list_and_compat(spark):
    store = rule_store(spark, [p for p, _ in PAYLOADS])
    rows = list_rules(store).collect()
    assert [r.rule_number for r in rows] == list(range(len(PAYLOADS), 0, -1))
    by = {r.rule_number: r for r in rows}
    assert by[12].symbol is None and by[12].tradeType is None and by[12].sellPrice is None
    assert by[9].sellPrice is None and by[9].symbol == "AAPL"
    assert by[5].tradeType == 2 and by[4].sellPrice == 0.0
    assert by[11].accountNumber is None
    compat = list_rules(store, compat=True).collect()
    assert all(r.accountNumber == "" and r.tradeType == 0 for r in compat)


def test_rule_encode_round_trip(spark):
    store = rule_store(spark, [p for p, _ in PAYLOADS])
    rules = parse_rules(store)
    encoded = rules.select("rule_number", "stored_at", encode_rule().alias("payload"))
    keys = [list(json.loads(r.payload).keys()) for r in encoded.collect()]
    assert all(k == ["accountNumber", "symbol", "sellPrice", "buyPrice", "sellQuantity", "buyQuantity",
                     "ruleType"] for k in keys)
    back = {r.rule_number: r for r in parse_rules(encoded).collect()}
    for r in rules.collect():
        b = back[r.rule_number]
        assert (b.accountNumber or "") == (r.accountNumber or "") and b.symbol == r.symbol
        assert (b.sellPrice, b.buyPrice, b.sellQuantity, b.buyQuantity, b.tradeType) == \
               (r.sellPrice, r.buyPrice, r.sellQuantity, r.buyQuantity, r.tradeType)


def test_side_labels_reversible(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (None,)], "t INT")
    rows = df.select("t", side_label(F.col("t")).alias("s")).select("t", "s", side_code(F.col("s")).alias("back")).collect()
    assert [(r.s, r.back) for r in rows] == [("BUY", 0), ("SELL", 1), ("2", 2), (None, None)]


def _requests(spark, rows):
    return spark.createDataFrame(rows, RULE_REQUESTS)


def test_submit_numbers_after_store_in_order(spark, scratch):
    def r(acct, sym, t, buy=1.0):
        return (acct, sym, 0.0, buy, 1, 2, t)

    reqs = _requests(spark, [
        (3, at(30), "web", r("C", "CCC", 0)),
        (1, at(10), "web", r("A", "AAA", 1)),
        (2, at(10), "web", r(None, None, None)),
        (2, at(10), "web", r(None, None, None)),
        (4, at(40), "web", None),
        (5, at(50), "web", r("N", "NNN", 0, buy=float("nan"))),
        (6, at(60), "web", r("T", "TTT", 2)),
    ])
    existing = rule_store(spark, [rule_json("X", "X", 0, 1, 1)] * 4)
    stored = submit_rules(reqs, existing, f"{scratch}/rules", f"{scratch}/rejects", f"{scratch}/replies")
    got = sorted((r.ruleNumber, r.request_id, r.accountNumber, r.symbol, r.ruleType) for r in stored.collect())
    assert got == [(5, 1, "A", "AAA", 1), (6, 2, "", "", 0), (7, 3, "C", "CCC", 0), (8, 6, "T", "TTT", 2)]
    back = sorted((r.ruleNumber, r.request_id) for r in stored_rules_of(read_rule_table(spark, f"{scratch}/rules")).collect())
    assert back == [(5, 1), (6, 2), (7, 3), (8, 6)]
    replies = {r.request_id: r.ruleNumber for r in spark.read.parquet(f"{scratch}/replies").collect()}
    assert replies[1] == "5"
    rejects = sorted((r.request_id, r.reason) for r in spark.read.parquet(f"{scratch}/rejects").collect())
    assert rejects == [(4, "no_rule"), (5, "bad_price")]


def test_numbering_is_consecutive_in_order(spark):
    import random
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 20), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "t INT, id INT").repartition(13)
    got = number_consecutively(df, ["t", "id"], start=101).collect()
    want = {k: n for n, k in enumerate(sorted(rows), start=101)}
    assert len(got) == len(rows)
    assert all(want[(r.t, r.id)] == r.number for r in got)


def test_rule_table_append_list_and_fire(spark, scratch):
    from builders import g1_quotes, records
    from quoteflow.plans import pipeline as P
    from quoteflow.plans.rules import read_rule_table
    from quoteflow.schemas import RULE_STORE

    def req(i, acct, buy):
        return (i, at(i), "web", (acct, "AAPL", 0.0, buy, 7, 5, 0))
    reqs = _requests(spark, [req(1, "R1", 60.0), req(2, "R2", 55.0), req(3, "R1", 60.0)])
    empty = spark.createDataFrame([], RULE_STORE)
    stored = submit_rules(reqs, empty, f"{scratch}/rules", replies_path=f"{scratch}/replies")
    assert sorted((r.request_id, r.ruleNumber) for r in stored.collect()) == [(1, 1), (2, 2), (3, 3)]
    replies = sorted((r.request_id, r.ruleNumber) for r in spark.read.parquet(f"{scratch}/replies").collect())
    assert replies == [(1, "1"), (2, "2"), (3, "3")]
    table = read_rule_table(spark, f"{scratch}/rules").select("rule_number", "stored_at", "payload")
    assert [r.rule_number for r in list_rules(table).collect()] == [3, 2, 1]
    assert {(r.accountNumber, r.tradeType) for r in list_rules(table, compat=True).collect()} == {("", 0)}
    fired = P.orders(P.quote_events(records(spark, g1_quotes())), parse_rules(table)).collect()
    assert sorted((r.rule_number, r.accountNumber) for r in fired) == [(1, "R1"), (3, "R1")]
