"""Exactly-once processing of 5-second arrival batches from a record stream.

A micro-batch of a live stream may hold part of an arrival batch, several
arrival batches, or copies of records seen before. Each micro-batch is
handled in ``foreachBatch``:

1. The records are parsed and classified; copies within the micro-batch and
   records already staged by earlier micro-batches (same key, same arrival
   batch) are removed.
2. The rest are staged under ``staged/batch_span=<s>/epoch_id=<id>``,
   overwriting that epoch's folders, together with rejected records under
   ``quote_rejects/epoch_id=<id>``. A span is ten minutes of arrival batches:
   only the spans that a micro-batch touches are ever read, so its cost does not
   grow with the stream's history, and one that catches up on many batches
   doesn't write a file for each.
3. If the micro-batch brought new valid quotes, every arrival batch it
   touched is recomputed from all its staged quotes and replaced in the output.

A micro-batch that fails part way is replayed by Spark with the same
records after a restart; steps 2 and 3 then rewrite the same folders, so the
output holds each batch exactly once. Committed micro-batches are never
replayed. A micro-batch without new valid quotes writes no output and reads
no rules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions.timefmt import floor_div
from quoteflow.plans.orders import write_by_batch
from quoteflow.plans.pipeline import classified_events
from quoteflow.schemas import RECORD_KEY
from quoteflow.sources.topics import DEFAULT_TOPICS
from quoteflow.storage import read_if_present

STAGED_SCHEMA = ("topic STRING, topic_partition INT, msg_offset BIGINT, arrival_ts TIMESTAMP, "
                 "msg_value STRING, reason STRING, symbol STRING, bid DOUBLE, ask DOUBLE, "
                 "quoteTimeStamp TIMESTAMP, batch_id BIGINT, batch_span BIGINT, epoch_id BIGINT")

# Arrival batches of 5 seconds that share a folder of staged records.
BATCHES_PER_SPAN = 120

BatchOutput = Callable[[SparkSession, DataFrame], DataFrame]


class ArrivalBatchWriter:
    """The ``foreachBatch`` function of an arrival-batch stream.

    ``compute(spark, quotes)`` turns the staged valid quotes of the touched
    arrival batches (columns batch_id, symbol, bid, ask, quoteTimeStamp,
    arrival_ts and the record key) into output rows that carry ``batch_id``;
    they replace those batches' rows under ``out_dir/output``
    (read them with ``read_by_batch``).
    ``on_staged(epoch_id)``, when given, runs after staging and before the
    output is written (a monitoring hook).
    """

    def __init__(self, out_dir: str, compute: BatchOutput, topics: str = DEFAULT_TOPICS,
                 on_staged: Callable[[int], None] | None = None):
        self.out_dir = out_dir.rstrip("/")
        self.compute = compute
        self.topics = topics
        self.on_staged = on_staged

    @property
    def staged_path(self) -> str:
        return f"{self.out_dir}/staged"

    @property
    def rejects_path(self) -> str:
        return f"{self.out_dir}/quote_rejects"

    @property
    def output_path(self) -> str:
        return f"{self.out_dir}/output"

    def _staged(self, spark: SparkSession, touched: DataFrame) -> DataFrame | None:
        """Staged rows of the arrival batches in ``touched``, in one read that lists only the folders of their spans."""
        spans, low, high = touched.agg(F.collect_set("batch_span"), F.min("batch_id"), F.max("batch_id")).first()
        folders = f"{self.staged_path}/batch_span={{{','.join(map(str, spans))}}}"
        rows = read_if_present(spark, folders, STAGED_SCHEMA, basePath=self.staged_path)
        if rows is None:
            return None
        return rows.filter(F.col("batch_id").between(low, high)).join(touched.select("batch_id").distinct(), "batch_id", "left_semi")

    def __call__(self, records: DataFrame, epoch_id: int) -> None:
        spark = records.sparkSession
        fresh = classified_events(records, self.topics).persist()
        try:
            self._process(spark, fresh, epoch_id)
        finally:
            fresh.unpersist()

    def _process(self, spark: SparkSession, fresh: DataFrame, epoch_id: int) -> None:
        fresh = fresh.withColumn("batch_span", floor_div(F.col("batch_id"), BATCHES_PER_SPAN))
        if fresh.isEmpty():
            return
        arrived = fresh
        earlier = self._staged(spark, arrived)
        if earlier is not None:
            seen = earlier.filter(F.col("epoch_id") < epoch_id).select(*RECORD_KEY, "batch_id")
            fresh = fresh.join(seen, [*RECORD_KEY, "batch_id"], "left_anti")
        (fresh.withColumn("epoch_id", F.lit(epoch_id).cast("bigint")).hint("rebalance", F.col("batch_span"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_span", "epoch_id").parquet(self.staged_path))
        # Asking for the batches of all that arrived saves searching it for known records again.
        staged = self._staged(spark, arrived)
        if staged is None:
            return
        mine = staged.filter(F.col("epoch_id") == epoch_id)
        (mine.filter(F.col("reason").isNotNull())
         .select(*RECORD_KEY, "arrival_ts", "msg_value", "reason", "epoch_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch_id").parquet(self.rejects_path))
        touched = mine.filter(F.col("reason").isNull()).select("batch_span", "batch_id").distinct().persist()
        try:
            if touched.isEmpty():
                return
            if self.on_staged is not None:
                self.on_staged(epoch_id)
            quotes = self._staged(spark, touched).filter(F.col("reason").isNull() & (F.col("epoch_id") <= epoch_id))
            write_by_batch(self.compute(spark, quotes), self.output_path, touched, epoch_id)
        finally:
            touched.unpersist()
