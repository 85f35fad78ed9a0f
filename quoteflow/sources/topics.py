"""Quote topics: topic lists, record de-duplication and stream readers.

Landed topic records carry (topic, topic_partition, msg_offset) as their
key. A record landed twice is the same record; a producer retry carries a
new offset and is a different record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.schemas import QUOTE_MESSAGES, RECORD_KEY

DEFAULT_TOPICS = "quotes.live"


def parse_topic_list(topics: str) -> list[str]:
    """Split a comma-separated topic list; items are trimmed, empty items and
    repeats dropped, and the first occurrence order kept."""
    names: list[str] = []
    for item in topics.split(","):
        name = item.strip()
        if name and name not in names:
            names.append(name)
    return names


def select_topics(records: DataFrame, topics: str = DEFAULT_TOPICS) -> DataFrame:
    """Records of the listed topics (exact, case-sensitive names). The filter
    is pushed down to the Parquet scan."""
    return records.filter(F.col("topic").isin(parse_topic_list(topics)))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record key. Copies of a record are identical in every
    column, so a distinct over the row removes them (a hash aggregation)."""
    return records.distinct()


def quote_source(records: DataFrame, topics: str = DEFAULT_TOPICS) -> DataFrame:
    """Distinct records of the listed topics, values unchanged."""
    return distinct_records(select_topics(records, topics)).select(
        *RECORD_KEY, "arrival_ts", "msg_value")


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: str = DEFAULT_TOPICS,
                      starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to quote topics on Kafka and shape records like landed ones.

    Requires the spark-sql-kafka connector on the classpath. The record's
    broker timestamp serves as ``arrival_ts``.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", ",".join(parse_topic_list(topics)))
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("arrival_ts"),
    )


def read_landed_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                       glob: str | None = None) -> DataFrame:
    """Read landed quote records as a stream from a folder of Parquet files."""
    reader = spark.readStream.schema(QUOTE_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)
