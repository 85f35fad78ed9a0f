"""The order stream: quotes in, BUY and SELL order messages out."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteflow.functions.orders import encode_order
from quoteflow.functions.rules import parse_rules
from quoteflow.plans import pipeline as P
from quoteflow.plans.orders import read_orders, write_by_batch
from quoteflow.schemas import RULE_STORE
from quoteflow.sources.topics import DEFAULT_TOPICS
from quoteflow.storage import read_if_present, run_dir
from quoteflow.streaming.arrival_batches import ArrivalBatchWriter
from quoteflow.streaming.sources import stream_table

BATCH_INTERVAL = "5 seconds"


def read_rules(spark: SparkSession, rule_paths: list[str]) -> DataFrame:
    """Read the rule table afresh (a new file listing every call), so rules
    stored since the last batch apply. A missing table means no rules."""
    frames = [f for p in rule_paths if (f := read_if_present(spark, p, RULE_STORE)) is not None]
    if not frames:
        return spark.createDataFrame([], RULE_STORE)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def order_batches(rule_paths: list[str]) -> Callable[[SparkSession, DataFrame], DataFrame]:
    """Orders of the given arrival batches' quotes against the rules stored by
    each batch's end, with each order's JSON message."""
    def compute(spark: SparkSession, quotes: DataFrame) -> DataFrame:
        rules = parse_rules(read_rules(spark, rule_paths))
        fired = P.orders(quotes, rules, by_stored_at=True)
        return fired.withColumn("order_json", encode_order())
    return compute


def start_order_stream(records: DataFrame, rule_paths: list[str], out_dir: str, checkpoint: str,
                       topics: str = DEFAULT_TOPICS, trigger: dict | None = None,
                       on_staged: Callable[[int], None] | None = None) -> StreamingQuery:
    """Start the order stream over a stream of quote topic records.

    Orders land under ``out_dir/output`` (see :func:`read_order_output`), rejected
    records under ``out_dir/quote_rejects``. ``trigger`` defaults to a
    5-second processing-time trigger.
    """
    writer = ArrivalBatchWriter(out_dir, order_batches(rule_paths), topics, on_staged)
    return (records.writeStream.foreachBatch(writer)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": BATCH_INTERVAL}))
            .start())


def read_order_output(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_orders(spark, f"{out_dir}/output")


def order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order stream over the landed quote topic until it is drained
    and read back the orders it published."""
    out = run_dir(spark, "order-stream")
    q = start_order_stream(stream_table(spark, data_dir, "quote_messages"),
                           [f"{data_dir.rstrip('/')}/rule_store.parquet"], out, f"{out}/_checkpoint",
                           trigger={"availableNow": True})
    q.awaitTermination()
    return read_order_output(spark, out)


# ---------------------------------------------------------------------------
# Processing-time batches, as the legacy engine cut them.

def processing_time_writer(rule_paths: list[str], out_dir: str, topics: str = DEFAULT_TOPICS):
    """``foreachBatch`` function that analyses each micro-batch alone, with the
    micro-batch id as batch_id, and replaces that batch's orders."""
    def write(records: DataFrame, epoch_id: int) -> None:
        spark = records.sparkSession
        events = P.quote_events(records, topics).withColumn("batch_id", F.lit(epoch_id).cast("bigint"))
        if events.isEmpty():
            return
        rules = parse_rules(read_rules(spark, rule_paths))
        fired = P.orders(events, rules).withColumn("order_json", encode_order())
        write_by_batch(fired, f"{out_dir}/output", events.select("batch_id"), epoch_id)
    return write


def start_processing_time_order_stream(records: DataFrame, rule_paths: list[str], out_dir: str,
                                       checkpoint: str, topics: str = DEFAULT_TOPICS,
                                       interval: str = BATCH_INTERVAL) -> StreamingQuery:
    return (records.writeStream.foreachBatch(processing_time_writer(rule_paths, out_dir, topics))
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=interval).start())


def order_stream_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the legacy engine's stream: batches cut every 5 seconds of
    processing time, each analysed alone; read back the orders."""
    out = run_dir(spark, "order-stream-pt")
    q = start_processing_time_order_stream(stream_table(spark, data_dir, "quote_messages"),
                                           [f"{data_dir.rstrip('/')}/rule_store.parquet"], out,
                                           f"{out}/_checkpoint")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return read_order_output(spark, out)
