"""Rule queries: parsing, rejects, listing, encoding, submissions and rule reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions.rules import (BUY, SELL, encode_rule, list_rules, parse_rules,
                                       rule_from_request as unwrap)
from quoteflow.functions.rules import rule_rejects as rejects
from quoteflow.functions.rules import side_label
from quoteflow.operators.numbering import number_consecutively
from quoteflow.sources import tables
from quoteflow.storage import run_dir

STORED_RULE_COLUMNS = ["ruleNumber", "request_id", "accountNumber", "symbol", "sellPrice", "buyPrice",
                       "sellQuantity", "buyQuantity", "ruleType"]
# Rows appended to a rule table: the stored-list shape plus the request they came from.
RULE_TABLE_SCHEMA = "rule_number BIGINT, stored_at TIMESTAMP, payload STRING, request_id BIGINT"


def rule_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid stored rules, the type read under either key."""
    return parse_rules(tables.rule_store(spark, data_dir))


def rule_parse_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid stored rules read as the legacy engine did (type only under tradeType)."""
    return parse_rules(tables.rule_store(spark, data_dir), compat=True)


def rule_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rules that cannot be evaluated, with the reason."""
    return rejects(tables.rule_store(spark, data_dir))


def rule_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored rule, newest first, with all its fields."""
    return list_rules(tables.rule_store(spark, data_dir))


def rule_list_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rules newest first as the legacy service listed them (account and type lost)."""
    return list_rules(tables.rule_store(spark, data_dir), compat=True)


def rule_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rules exported as the seven-key stored rule texts."""
    r = parse_rules(tables.rule_store(spark, data_dir))
    return r.select("rule_number", encode_rule().alias("payload_json"))


def _submissions(requests: DataFrame) -> DataFrame:
    """One row per request id (a request landed twice is the same request)."""
    return requests.dropDuplicates(["request_id"])


def rule_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rule submission's trade type code labelled BUY, SELL or its code as text."""
    s = _submissions(tables.rule_requests(spark, data_dir)).filter(F.col("tradeRule").isNotNull())
    t = F.col("tradeRule.tradeType")
    return s.select("request_id", t.alias("tradeType"), side_label(t).alias("side"))


def rule_from_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule submissions unwrapped into the stored rule shape."""
    return unwrap(_submissions(tables.rule_requests(spark, data_dir)))


def _finite(c) -> F.Column:
    return c.isNull() | (~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))))


def classify_submissions(requests: DataFrame) -> DataFrame:
    """Distinct submissions with ``reason`` null when they can be stored:
    a submission without a rule, or with a NaN or infinite price, is rejected."""
    s = _submissions(requests)
    r = F.col("tradeRule")
    reason = (F.when(r.isNull(), F.lit("no_rule"))
              .when(~(_finite(r.getField("sellPrice")) & _finite(r.getField("buyPrice"))),
                    F.lit("bad_price")))
    return s.withColumn("reason", reason)


def filled_rules(accepted: DataFrame) -> DataFrame:
    """Accepted submissions with nulls filled as the request format does ("" for text, 0 for numbers)."""
    rules = accepted.select("request_id", "received_at", "tradeRule.*").withColumnsRenamed(
        {"acctNumber": "accountNumber", "tradeType": "ruleType"})
    return rules.select(
        "request_id", "received_at",
        F.coalesce("accountNumber", F.lit("")).alias("accountNumber"),
        F.coalesce("symbol", F.lit("")).alias("symbol"),
        F.coalesce("sellPrice", F.lit(0.0)).alias("sellPrice"),
        F.coalesce("buyPrice", F.lit(0.0)).alias("buyPrice"),
        F.coalesce("sellQuantity", F.lit(0).cast("bigint")).alias("sellQuantity"),
        F.coalesce("buyQuantity", F.lit(0).cast("bigint")).alias("buyQuantity"),
        F.coalesce("ruleType", F.lit(0)).alias("ruleType"))


def stored_rules(accepted: DataFrame, after: DataFrame | int, carry: Sequence[str] = ()) -> DataFrame:
    """Number accepted submissions after the current largest rule number, in
    (received_at, request_id) order, and fill their nulls. ``carry`` names columns to keep."""
    rules = filled_rules(accepted)
    if isinstance(after, DataFrame):
        top = after.agg(F.coalesce(F.max("rule_number"), F.lit(0)).alias("m")).first()["m"]
    else:
        top = after
    numbered = number_consecutively(rules, ["received_at", "request_id"], start=int(top) + 1,
                                    name="ruleNumber")
    return numbered.select(*STORED_RULE_COLUMNS, *carry)


def rule_table_rows(stored: DataFrame, stored_at=None) -> DataFrame:
    """Stored rules as rule table rows: number, store time and the JSON text."""
    at = stored_at if stored_at is not None else F.current_timestamp()
    return stored.select(
        F.col("ruleNumber").alias("rule_number"), at.alias("stored_at"),
        encode_rule(F.col("ruleType")).alias("payload"), "request_id")


def submit_rules(requests: DataFrame, existing: DataFrame, append_path: str,
                 rejects_path: str | None = None, replies_path: str | None = None) -> DataFrame:
    """Accept rule submissions: number them after ``existing`` rules, append them
    to the rule table at ``append_path`` as stored JSON texts, and write the
    replies (request_id, ruleNumber as text) and rejected requests with their
    reason. Returns the stored rules as written."""
    classified = classify_submissions(requests)
    accepted = classified.filter(F.col("reason").isNull())
    stored = stored_rules(accepted, existing)
    rule_table_rows(stored).write.mode("append").parquet(append_path)
    if replies_path:
        stored.select("request_id", F.col("ruleNumber").cast("string").alias("ruleNumber")) \
              .write.mode("append").parquet(replies_path)
    if rejects_path:
        classified.filter(F.col("reason").isNotNull()).select("request_id", "received_at", "reason") \
                  .write.mode("append").parquet(rejects_path)
    return stored


def read_rule_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RULE_TABLE_SCHEMA).parquet(path)


def stored_rules_of(table: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Appended rule table rows read back in the submission shape. ``carry`` names columns to keep."""
    p = F.from_json("payload", "accountNumber STRING, symbol STRING, sellPrice DOUBLE, buyPrice DOUBLE, "
                               "sellQuantity BIGINT, buyQuantity BIGINT, ruleType INT")
    t = table.select(F.col("rule_number").alias("ruleNumber"), "request_id", p.alias("r"), *carry)
    return t.select("ruleNumber", "request_id", "r.*", *carry).select(*STORED_RULE_COLUMNS, *carry)


def rule_submit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit the landed rule requests after the stored list and read back what was appended."""
    out = run_dir(spark, "rule-submit")
    submit_rules(tables.rule_requests(spark, data_dir), tables.rule_store(spark, data_dir),
                 f"{out}/rules", f"{out}/rejects", f"{out}/replies")
    return stored_rules_of(read_rule_table(spark, f"{out}/rules"))


def duplicate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rules stored more than once with identical fields."""
    r = parse_rules(tables.rule_store(spark, data_dir))
    keys = ["accountNumber", "symbol", "sellPrice", "buyPrice", "sellQuantity", "buyQuantity", "tradeType"]
    g = r.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"),
                             F.min("rule_number").alias("first_rule"),
                             F.max("rule_number").alias("last_rule"))
    return g.filter(F.col("copies") >= 2)


def rules_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rules per account: total, by side and distinct symbols."""
    r = parse_rules(tables.rule_store(spark, data_dir))
    return r.groupBy("accountNumber").agg(
        F.count(F.lit(1)).alias("rules"),
        F.count(F.when(F.col("tradeType") == BUY, 1)).alias("buy_rules"),
        F.count(F.when(F.col("tradeType") == SELL, 1)).alias("sell_rules"),
        F.countDistinct("symbol").alias("symbols"))


REPLY_SCHEMA = "request_id BIGINT, ruleNumber STRING"


def rule_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed submissions to the rule table and return the reply to
    each stored request: its new rule number as text."""
    out = run_dir(spark, "rule-append")
    submit_rules(tables.rule_requests(spark, data_dir), tables.rule_store(spark, data_dir),
                 f"{out}/rules", replies_path=f"{out}/replies")
    return spark.read.schema(REPLY_SCHEMA).parquet(f"{out}/replies")
