"""Streams that land data: the quote archive, vendor quote ingestion and
rule submission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteflow.plans.quotes import archive_records, read_archive
from quoteflow.plans.rules import (RULE_TABLE_SCHEMA, classify_submissions, read_rule_table,
                                   rule_table_rows, stored_rules, stored_rules_of)
from quoteflow.plans.vendor import INGEST_COLUMNS, QUOTE_TOPIC, as_topic_records, ingest
from quoteflow.sources.topics import DEFAULT_TOPICS
from quoteflow.storage import read_if_present, run_dir
from quoteflow.streaming.sources import stream_table


def _overwrite_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch's rows under ``path/epoch_id=<id>``, replacing
    what an earlier attempt of the same micro-batch wrote."""
    (df.withColumn("epoch_id", F.lit(epoch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("epoch_id").parquet(path))


# ---------------------------------------------------------------------------
# Quote archive.

def start_archive_stream(records: DataFrame, path: str, checkpoint: str, topics: str = DEFAULT_TOPICS,
                         trigger: dict | None = None) -> StreamingQuery:
    """Land quote topic records into the date-partitioned archive as they
    arrive. Records already archived (a redelivery, or a replayed
    micro-batch) are skipped, so each key is archived once."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        archive_records(batch, path, topics)
    return (records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def quote_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "quote-archive-stream")
    q = start_archive_stream(stream_table(spark, data_dir, "quote_messages"), f"{out}/archive",
                             f"{out}/_checkpoint", trigger={"availableNow": True})
    q.awaitTermination()
    return read_archive(spark, f"{out}/archive")


# ---------------------------------------------------------------------------
# Vendor quote ingestion.

PUBLISHED_SCHEMA = ("topic STRING, topic_partition INT, msg_offset BIGINT, msg_key STRING, "
                    "msg_value STRING, arrival_ts TIMESTAMP, epoch_id BIGINT")


def start_ingest_stream(vendor: DataFrame, watchlist: DataFrame, topic_path: str, checkpoint: str,
                        archive_path: str | None = None, topic: str = QUOTE_TOPIC,
                        trigger: dict | None = None) -> StreamingQuery:
    """Conform, filter, stamp and publish vendor records as they are fetched.
    The watchlist is a static table joined to every micro-batch."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        records = as_topic_records(ingest(batch, watchlist), topic)
        _overwrite_epoch(records, topic_path, epoch_id)
        if archive_path:
            archive_records(records, archive_path, topics=topic)
    return (vendor.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def quote_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from quoteflow.sources import tables
    out = run_dir(spark, "quote-ingest-stream")
    q = start_ingest_stream(stream_table(spark, data_dir, "vendor_quotes"), tables.watchlist(spark, data_dir),
                            f"{out}/topic", f"{out}/_checkpoint", archive_path=f"{out}/archive",
                            trigger={"availableNow": True})
    q.awaitTermination()
    landed = spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{out}/topic")
    from quoteflow.functions.quotes import parse_quotes
    parsed = parse_quotes(landed.drop("epoch_id"), keep=["symbol", "quoteTimeStamp"])
    return (landed.select("msg_offset", "msg_value")
            .join(parsed.select("msg_offset", "symbol", "quoteTimeStamp"), "msg_offset")
            .select(F.col("msg_offset").alias("fetch_id"), "symbol", "quoteTimeStamp", "msg_value")
            .select(*INGEST_COLUMNS))


# ---------------------------------------------------------------------------
# Rule submission.

def start_rule_submit_stream(requests: DataFrame, existing: DataFrame, append_path: str,
                             checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append rule submissions to the rule table as they land, numbered after
    every rule stored so far. A request already stored (landed twice, or a
    replayed micro-batch) is not stored again."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        earlier = read_if_present(spark, append_path, RULE_TABLE_SCHEMA + ", epoch_id BIGINT")
        if earlier is not None:
            earlier = earlier.filter(F.col("epoch_id") < epoch_id)
        classified = classify_submissions(batch)
        accepted = classified.filter(F.col("reason").isNull())
        if earlier is not None:
            accepted = accepted.join(earlier.select("request_id"), "request_id", "left_anti")
        current = existing.select("rule_number")
        if earlier is not None:
            current = current.unionByName(earlier.select("rule_number"))
        top = current.agg(F.coalesce(F.max("rule_number"), F.lit(0))).first()[0]
        stored = stored_rules(accepted, int(top))
        _overwrite_epoch(rule_table_rows(stored), append_path, epoch_id)
    return (requests.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def rule_submit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from quoteflow.sources import tables
    out = run_dir(spark, "rule-submit-stream")
    q = start_rule_submit_stream(stream_table(spark, data_dir, "rule_requests"),
                                 tables.rule_store(spark, data_dir), f"{out}/rules",
                                 f"{out}/_checkpoint", trigger={"availableNow": True})
    q.awaitTermination()
    return stored_rules_of(read_rule_table(spark, f"{out}/rules"))


# ---------------------------------------------------------------------------
# Replies to rule submissions.

ANSWER_SCHEMA = "request_id BIGINT, reply STRING, reason STRING, epoch_id BIGINT"


def start_rule_reply_stream(requests: DataFrame, existing: DataFrame, out_dir: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Answer every rule submission as it lands: with its new rule number, or with the reason for rejecting it.

    Accepted rules are appended under ``out_dir/rules``, answers under
    ``out_dir/answers``. A request is answered once, however often it lands: the query's
    state holds the ids seen so far. Rules are written before their answers, so no number
    is given out for a rule that isn't stored. Each micro-batch notes the last number it
    gave out in one of two folders in turn; one that is run again finds its predecessor's
    note, numbers its requests as before and replaces what it wrote.
    """
    first = int(existing.agg(F.coalesce(F.max("rule_number"), F.lit(0))).first()[0])

    def note(epoch_id: int) -> str:
        return f"{out_dir}/last_number/slot={epoch_id % 2}"

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        top = spark.read.schema("last BIGINT").parquet(note(epoch_id - 1)).first().last if epoch_id else first
        requests = classify_submissions(batch.persist())
        try:
            stored = stored_rules(requests.where("reason is null"), top)
            _overwrite_epoch(rule_table_rows(stored), f"{out_dir}/rules", epoch_id)
            replies = stored.select("request_id", F.col("ruleNumber").cast("string").alias("reply"), F.lit(None).cast("string").alias("reason"))
            rejects = requests.where("reason is not null").select("request_id", F.lit(None).cast("string").alias("reply"), "reason")
            _overwrite_epoch(replies.unionByName(rejects), f"{out_dir}/answers", epoch_id)
            last = stored.agg(F.coalesce(F.max("ruleNumber"), F.lit(top)).alias("last"))
            last.write.mode("overwrite").parquet(note(epoch_id))
        finally:
            batch.unpersist()
    return (requests.dropDuplicates(["request_id"]).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def read_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    """The answers given so far; none if no request has landed."""
    found = read_if_present(spark, f"{out_dir}/answers", ANSWER_SCHEMA)
    return (spark.createDataFrame([], ANSWER_SCHEMA) if found is None else found).drop("epoch_id")


def rule_reply_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the landed rule submissions and return the answers."""
    from quoteflow.sources import tables
    out = run_dir(spark, "rule-reply-stream")
    q = start_rule_reply_stream(stream_table(spark, data_dir, "rule_requests"), tables.rule_store(spark, data_dir), out,
                                f"{out}/_checkpoint", trigger={"availableNow": True})
    q.awaitTermination()
    return read_answers(spark, out)
