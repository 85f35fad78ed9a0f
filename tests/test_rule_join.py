"""The rule join against plain string matching, with one symbol holding most rules. The symbols are made up."""

from pyspark.sql import functions as F

from quoteflow.operators.rule_join import EXACT, match_rules

QUOTED = ["ABC", "BC", "C", "", "abc", "ZZ"]
RULES = ["ABC"] * 40 + ["X:ABC", "C", "C", "", "abc ", "Q", None]


def _inputs(spark):
    averages = spark.createDataFrame([(b, s, 1.0, 2.0) for b in range(3) for s in QUOTED],
                                     "batch_id BIGINT, symbol STRING, avgBidPrice DOUBLE, avgAskPrice DOUBLE")
    return averages, spark.createDataFrame(list(enumerate(RULES)), "rule_number BIGINT, symbol STRING")


def test_every_pair_is_found_once_however_rules_are_split(spark):
    averages, rules = _inputs(spark)
    for match, fits in ((None, str.endswith), (EXACT, str.__eq__)):
        want = sorted((b, s, n) for b in range(3) for s in QUOTED for n, r in enumerate(RULES) if r is not None and fits(r, s))
        for rules_per_part in (1, 7, 2_000):
            pairs = match_rules(averages, rules, **({"match": match} if match else {}), rules_per_part=rules_per_part)
            assert pairs.columns == ["batch_id", "quote_symbol", "avgBidPrice", "avgAskPrice", "rule_number", "symbol"]
            assert sorted((r.batch_id, r.quote_symbol, r.rule_number) for r in pairs.collect()) == want


def test_a_dominant_symbol_is_shared_by_several_tasks(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        averages, rules = _inputs(spark)
        def tasks(rules_per_part):
            pairs = match_rules(averages, rules, rules_per_part=rules_per_part).where("symbol = 'ABC'")
            return pairs.select(F.spark_partition_id().alias("task")).distinct().count()
        assert tasks(2_000) == 1 and tasks(4) > 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
