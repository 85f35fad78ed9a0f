"""Quote-topic queries: the source, parsing, rejects, batches and
data-quality reports over landed quote records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions.quotes import classify_quote_messages, parse_quotes
from quoteflow.functions.quotes import quote_rejects as rejects
from quoteflow.functions.timefmt import MICROS_PER_SECOND, utc_date
from quoteflow.operators.batches import assign_batches
from quoteflow.schemas import RECORD_KEY
from quoteflow.sources import tables
from quoteflow.sources.topics import DEFAULT_TOPICS, distinct_records, select_topics
from quoteflow.sources.topics import quote_source as source
from quoteflow.storage import read_if_present, run_dir


def _records(spark: SparkSession, data_dir: str, topics: str = DEFAULT_TOPICS) -> DataFrame:
    return select_topics(tables.quote_messages(spark, data_dir), topics)


def quote_source(spark: SparkSession, data_dir: str, topics: str = DEFAULT_TOPICS) -> DataFrame:
    """Distinct records of the listed quote topics, values unchanged."""
    return source(tables.quote_messages(spark, data_dir), topics)


def _valid(spark: SparkSession, data_dir: str, compat: bool = False,
           keep: list[str] | None = None) -> DataFrame:
    q = parse_quotes(_records(spark, data_dir), compat=compat, keep=keep)
    return q.distinct()


def quote_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid quotes as typed 45-field rows."""
    return _valid(spark, data_dir)


def quote_parse_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid quotes read as the legacy engine did: absent numbers are 0."""
    return _valid(spark, data_dir, compat=True)


def quote_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot be read as quotes, with the reason."""
    return distinct_records(rejects(_records(spark, data_dir)))


def micro_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid quote with its 5-second arrival batch."""
    q = _valid(spark, data_dir, keep=["symbol", "quoteTimeStamp"])
    return assign_batches(q).select(*RECORD_KEY, "symbol", "quoteTimeStamp", "arrival_ts", "batch_id")


def quote_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message texts a producer sent more than once under different offsets.

    Grouping by the full text would shuffle every message. Instead, records
    are first counted per (topic, 64-bit hash of the text), which shuffles
    only hashes and keys; only texts whose hash repeats are then grouped by
    their exact text, so hash collisions cannot merge different texts.
    """
    recs = distinct_records(_records(spark, data_dir)).filter(F.col("msg_value").isNotNull())
    hashed = recs.select("topic", F.xxhash64("msg_value").alias("_h"), *RECORD_KEY[1:])
    repeated = (hashed.groupBy("topic", "_h").agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") >= 2).select("topic", "_h"))
    candidates = recs.withColumn("_h", F.xxhash64("msg_value")).join(repeated, ["topic", "_h"], "left_semi")
    g = candidates.groupBy("topic", "msg_value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"))
    return g.filter(F.col("copies") >= 2)


def quote_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records landed more than once, over all topics."""
    g = tables.quote_messages(spark, data_dir).groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("copies"))
    return g.filter(F.col("copies") > 1)


def late_quotes(spark: SparkSession, data_dir: str, lateness_seconds: int = 5,
                stale_seconds: int = 3600) -> DataFrame:
    """Valid quotes stamped ahead of their arrival, late beyond the allowed
    lateness, or stale by more than an hour."""
    q = _valid(spark, data_dir, keep=["symbol", "quoteTimeStamp"])
    delay = (F.unix_micros("arrival_ts") - F.unix_micros("quoteTimeStamp")) / F.lit(float(MICROS_PER_SECOND))
    q = q.withColumn("delay_seconds", delay)
    d = F.col("delay_seconds")
    cat = (F.when(d < 0, F.lit("ahead"))
           .when((d > lateness_seconds) & (d <= stale_seconds), F.lit("late"))
           .when(d > stale_seconds, F.lit("stale")))
    return (q.withColumn("category", cat).filter(F.col("category").isNotNull())
            .select(*RECORD_KEY, "symbol", "quoteTimeStamp", "arrival_ts", "delay_seconds", "category"))


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watchlist ticker: valid quotes, first and last quote time, batches."""
    wl = tables.watchlist(spark, data_dir).select("symbol").distinct()
    q = assign_batches(_valid(spark, data_dir, keep=["symbol", "quoteTimeStamp"]))
    per = q.join(wl, "symbol", "left_semi").groupBy("symbol").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.min("quoteTimeStamp").alias("first_quote"),
        F.max("quoteTimeStamp").alias("last_quote"),
        F.countDistinct("batch_id").alias("batches"))
    out = wl.join(per, "symbol", "left")
    return out.select("symbol", F.coalesce("quotes", F.lit(0)).cast("bigint").alias("quotes"),
                      "first_quote", "last_quote",
                      F.coalesce("batches", F.lit(0)).cast("bigint").alias("batches"))


def quote_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top-level JSON key of valid quote messages: how many carry it and
    how many hold JSON null there. Exposes drift such as misspelled keys."""
    c = classify_quote_messages(_records(spark, data_dir), keep=[])
    valid = c.filter(F.col("reason").isNull()).select(*RECORD_KEY, "msg_value").distinct()
    kv = valid.select(F.from_json(F.col("msg_value"), "MAP<STRING, STRING>").alias("m"))
    pairs = kv.select(F.explode("m").alias("key_name", "v"))
    return pairs.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("present"),
        F.count(F.when(F.col("v").isNull(), 1)).alias("null_values"))


def archive_records(records: DataFrame, path: str, topics: str = DEFAULT_TOPICS) -> None:
    """Land records of the listed topics into the date-partitioned archive.

    Each (topic, topic_partition, msg_offset) is archived once: copies
    within the input are removed, and records already in the archive for
    the same arrival dates are skipped, so reruns and overlapping inputs
    add nothing.
    """
    spark = records.sparkSession
    new = distinct_records(select_topics(records, topics)).select(
        *RECORD_KEY, "msg_key", "msg_value", "arrival_ts", utc_date(F.col("arrival_ts")).alias("arrival_date"))
    existing = read_if_present(spark, path, ARCHIVE_SCHEMA)
    if existing is not None:
        # Only the archive partitions of the incoming arrival dates are read.
        dates = [r[0] for r in new.select("arrival_date").distinct().collect()]
        if not dates:
            return
        seen = existing.filter(F.col("arrival_date").isin(dates)).select(*RECORD_KEY, "arrival_date")
        new = new.join(seen, [*RECORD_KEY, "arrival_date"], "left_anti")
    new.write.mode("append").partitionBy("arrival_date").parquet(path)


ARCHIVE_SCHEMA = ("topic STRING, topic_partition INT, msg_offset BIGINT, msg_key STRING, "
                  "msg_value STRING, arrival_ts TIMESTAMP, arrival_date DATE")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive back; partition pruning applies to arrival_date filters."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def quote_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the quote topic by arrival date and read it back."""
    path = run_dir(spark, "quote-archive")
    records = tables.quote_messages(spark, data_dir)
    archive_records(records, path)
    return read_archive(spark, path)
