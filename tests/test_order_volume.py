"""Orders outnumber quotes and rules by far: what they take on disk, and how single batches of them are replaced.
Quotes and rules are made up for the tests."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from builders import quote_json, records, rule_json, rule_store
from quoteflow.operators.rule_join import match_rules

BATCHES, RULES = 40, 100


@pytest.fixture(scope="module")
def market(spark):
    quotes = records(spark, [(i, quote_json("ABC", 10, 11, 5 * i), 5 * i + 0.5) for i in range(BATCHES)])
    return quotes, rule_store(spark, [rule_json(f"account-{i}", "ABC", 0, 20 + i, 0) for i in range(RULES)])


def _bytes(folder):
    return sum(os.path.getsize(f) for f in glob.glob(f"{folder}/**/*.parquet", recursive=True))


def test_matched_pairs_take_little_room(spark, scratch):
    # Made-up averages that all differ, so that only their repetition can be stored in little room.
    averages = spark.range(2_000).selectExpr("id batch_id", "'ABC' symbol", "rand(1) avgBidPrice", "rand(2) avgAskPrice")
    rules = spark.range(300).selectExpr("id rule_number", "'ABC' symbol")
    match_rules(averages, rules).write.parquet(f"{scratch}/pairs")
    assert spark.read.parquet(f"{scratch}/pairs").count() == 2_000 * 300
    assert _bytes(f"{scratch}/pairs") < 2 * 2_000 * 300


def test_pairs_of_a_rule_follow_the_price(spark):
    averages = spark.range(200).selectExpr("id batch_id", "'ABC' symbol", "double(id * 37 % 200) avgBidPrice", "1D avgAskPrice")
    rules = spark.range(3).selectExpr("id rule_number", "'ABC' symbol")
    found = match_rules(averages, rules).where("rule_number = 1").collect()
    assert [r.avgBidPrice for r in found] == [float(i) for i in range(200)]


def test_tasks_grow_with_the_rules(spark):
    averages = spark.createDataFrame([(1, "ABC", 1.0, 2.0)], "batch_id BIGINT, symbol STRING, avgBidPrice DOUBLE, avgAskPrice DOUBLE")
    rules = spark.range(600).selectExpr("id rule_number", "concat(id, 'ABC') symbol")
    pairs = match_rules(averages, rules, rules_per_part=2)
    assert pairs.select("rule_number", F.spark_partition_id().alias("task")).groupBy("task").count().agg(F.max("count")).first()[0] < 15
