"""Physical plan checks of the order pipeline."""

from builders import g1_quotes, g2_rules, records, rule_json, rule_store
from quoteflow.functions.rules import parse_rules
from quoteflow.plans import pipeline as P


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_plan_has_no_python_or_nested_loop(spark, scratch):
    records(spark, g1_quotes()).write.parquet(f"{scratch}/q")
    rule_store(spark, [rule_json(*r) for r in g2_rules()]).write.parquet(f"{scratch}/r")
    quotes = spark.read.parquet(f"{scratch}/q")
    rules = parse_rules(spark.read.parquet(f"{scratch}/r"))
    df = P.orders(P.quote_events(quotes), rules, by_stored_at=True)
    df.collect()
    plan = _plan(df)
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_topic_filter_and_pruning_reach_the_scan(spark, scratch):
    records(spark, g1_quotes()).write.parquet(f"{scratch}/q")
    df = P.quote_events(spark.read.parquet(f"{scratch}/q"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: ")[1].split("]")[0]
    assert "EqualTo(topic,quotes.live)" in pushed
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "msg_key" not in read_schema
