"""Texts that are not exactly one JSON object, texts written in any session zone, and batches that stop firing.

All quotes and rules here are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quoteflow import storage
from quoteflow.functions import json_fields
from quoteflow.functions.rules import list_rules
from quoteflow.functions.timefmt import format_quote_time
from quoteflow.schemas import QUOTE_MESSAGES, RULE_STORE
from quoteflow.streaming.orders import read_rules

GOOD = '{"symbol":"A","bid":1}'


@pytest.mark.parametrize("text, good", [
    (GOOD, True), ("{}", True), (f" {GOOD} ", True), ('{"bid":NaN}', True), ('{"symbol":"]} x"}', True),
    (GOOD + " junk", False), (GOOD + '{"a":1}', False), (GOOD + "," + GOOD, False), ("{'symbol':'A'}", False), (GOOD + "] x", False),
    (GOOD + ',{"_end_of_text":true}] x', False), (GOOD + ',{"_end_of_text":1}] x', False), (f"{GOOD},{GOOD}] x", False), (GOOD[:-1], False), ("[]", False), ("null", False), ("", False), ("3", False), (None, False)])
def test_only_complete_objects_are_read(spark, text, good):
    row = spark.createDataFrame([(text,)], "text string").select(
        json_fields.is_json_object(json_fields.read_object(F.col("text"), ["symbol", "bid"]))).first()
    assert row[0] is good


def test_non_finite_numbers_are_written_bare(spark):
    row = spark.range(1).select(json_fields.bare_non_finite(F.to_json(F.struct(
        F.lit(float("nan")).alias("bid"), F.lit(float("-inf")).alias("ask"), F.lit("NaN").alias("name"))), ["bid", "ask"])).first()
    assert row[0] == '{"bid":NaN,"ask":-Infinity,"name":"NaN"}'


def test_quote_time_ignores_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # 02:30 doesn't exist there on that day
    try:
        at = int(dt.datetime(2026, 3, 8, 2, 30, 5, tzinfo=dt.timezone.utc).timestamp())
        row = spark.range(1).select(format_quote_time(F.timestamp_seconds(F.lit(at))), format_quote_time(F.lit(None).cast("timestamp"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == ("2026-03-08T02:30:05", None)


def _rule(number=1, **fields):
    rule = {"accountNumber": "x1", "symbol": "ABC", "sellPrice": 0.0, "buyPrice": 50.0, "sellQuantity": 0, "buyQuantity": 5, "ruleType": 0}
    return (number, dt.datetime(2026, 3, 1), json.dumps(rule | fields))


def test_a_large_type_code_does_not_fail_the_list(spark):
    assert list_rules(spark.createDataFrame([_rule(), _rule(2, tradeType=3_000_000_000)], RULE_STORE)).count() == 2


def _record(offset, bid, second=0):
    at = dt.datetime(2026, 3, 2, 15, 0, second)
    quote = {"symbol": "ABC", "bid": bid, "ask": bid, "quoteTimeStamp": at.strftime("%Y-%m-%dT%H:%M:%S")}
    return ("quotes.live", 0, offset, None, json.dumps(quote), at)


def _records(spark, *rows):
    return spark.createDataFrame(rows, QUOTE_MESSAGES)


def test_missing_tables_are_empty_and_unreadable_ones_fail(spark, scratch):
    assert read_rules(spark, [f"{scratch}/none"]).count() == 0
    with open(f"{scratch}/broken.parquet", "w") as file:
        file.write("not a table")
    with pytest.raises(Exception):
        read_rules(spark, [f"{scratch}/broken.parquet"]).count()
    assert storage.read_if_present(spark, f"{scratch}/none", RULE_STORE) is None
