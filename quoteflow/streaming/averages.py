"""Moving averages as a stream, and watermarked sliding windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteflow.operators.batches import running_totals_by_batch
from quoteflow.operators.windows import WINDOW_SECONDS, explode_windows, summarise_windows
from quoteflow.plans import pipeline as P
from quoteflow.plans.orders import read_by_batch
from quoteflow.schemas import RECORD_KEY
from quoteflow.sources.topics import DEFAULT_TOPICS
from quoteflow.storage import run_dir
from quoteflow.streaming.arrival_batches import ArrivalBatchWriter
from quoteflow.streaming.sources import stream_table

AVERAGE_SINK_SCHEMA = "symbol STRING, avgBidPrice DOUBLE, avgAskPrice DOUBLE, batch_id BIGINT"


def _averages(spark: SparkSession, quotes: DataFrame) -> DataFrame:
    return P.moving_averages(quotes)


def start_moving_average_stream(records: DataFrame, out_dir: str, checkpoint: str,
                                topics: str = DEFAULT_TOPICS, trigger: dict | None = None) -> StreamingQuery:
    """Publish each arrival batch's moving averages under ``out_dir/output``."""
    writer = ArrivalBatchWriter(out_dir, _averages, topics)
    return (records.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def moving_average_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "moving-average-stream")
    q = start_moving_average_stream(stream_table(spark, data_dir, "quote_messages"), out,
                                    f"{out}/_checkpoint", trigger={"availableNow": True})
    q.awaitTermination()
    found = read_by_batch(spark, f"{out}/output", AVERAGE_SINK_SCHEMA)
    return found.select("batch_id", "symbol", "avgBidPrice", "avgAskPrice")


WINDOW_SINK_SCHEMA = ("symbol STRING, start TIMESTAMP, end TIMESTAMP, avgBid DOUBLE, minBid DOUBLE, "
                      "maxBid DOUBLE, bidCount BIGINT, avgAsk DOUBLE, minAsk DOUBLE, maxAsk DOUBLE, "
                      "askCount BIGINT")


OPEN_SCHEMA = ("topic STRING, topic_partition INT, msg_offset BIGINT, symbol STRING, bid DOUBLE, ask DOUBLE, "
               "start TIMESTAMP")


class WatermarkedWindows:
    """The ``foreachBatch`` function that keeps sliding windows per symbol open until the watermark passes their end.

    The watermark before an arrival batch is the greatest quote time of earlier
    batches less the allowed lateness. A late quote still counts in those of its
    windows that are open then; a watermark drops windows, not quotes. A micro-batch
    may hold any number of whole arrival batches: each is judged by its own watermark.

    Closed windows are appended to ``path``, each once. Quotes of open windows and the
    greatest quote time are kept in ``state``, in two folders in turn: a micro-batch
    reads its predecessor's and replaces the one before that. One that is run again
    after a crash rewrites its own folders. A record delivered twice counts once.
    """

    def __init__(self, path: str, state: str, topics: str = DEFAULT_TOPICS, lateness_seconds: int = 5):
        self.path = path.rstrip("/")
        self.state = state.rstrip("/")
        self.topics = topics
        self.lateness = F.expr(f"INTERVAL {int(lateness_seconds)} SECONDS")

    def __call__(self, records: DataFrame, epoch_id: int) -> None:
        spark = records.sparkSession
        before, waiting = None, None
        if epoch_id:
            previous = f"{self.state}/slot={(epoch_id - 1) % 2}"
            before = spark.read.schema("latest TIMESTAMP").parquet(f"{previous}/latest").first().latest
            waiting = spark.read.schema(OPEN_SCHEMA).parquet(f"{previous}/open")
        quotes = P.quote_events(records, self.topics).persist()
        try:
            self._advance(spark, quotes, before, waiting, epoch_id)
        finally:
            quotes.unpersist()

    def _advance(self, spark: SparkSession, quotes: DataFrame, before: dt.datetime | None,
                 waiting: DataFrame | None, epoch_id: int) -> None:
        known = F.lit(before).cast("timestamp")
        latest = quotes.agg(F.greatest(F.max("quoteTimeStamp"), known).alias("latest"))
        newest = latest.first().latest
        earlier = quotes.select((F.col("batch_id") + 1).alias("batch_id"), "quoteTimeStamp")
        marks = running_totals_by_batch(quotes, earlier, value="quoteTimeStamp").select(
            "batch_id", (F.greatest("max_value", known) - self.lateness).alias("watermark"))
        length = F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS")
        end = F.col("start") + length
        placed = explode_windows(quotes.join(marks, "batch_id")).where(F.col("watermark").isNull() | (end > F.col("watermark")))
        placed = placed.select(*RECORD_KEY, "symbol", "bid", "ask", "start")
        if waiting is not None:
            placed = placed.unionByName(waiting).distinct()
        closed = end <= F.lit(newest).cast("timestamp") - self.lateness
        slot = f"{self.state}/slot={epoch_id % 2}"
        placed.where(~F.coalesce(closed, F.lit(False))).write.mode("overwrite").parquet(f"{slot}/open")
        latest.write.mode("overwrite").parquet(f"{slot}/latest")
        summarise_windows(placed.where(closed)).write.mode("overwrite").parquet(f"{self.path}/epoch_id={epoch_id}")


def start_watermarked_windows(records: DataFrame, path: str, checkpoint: str,
                              topics: str = DEFAULT_TOPICS, trigger: dict | None = None) -> StreamingQuery:
    """Append closed windows to a Parquet table; window state lives in the checkpoint."""
    writer = WatermarkedWindows(path, f"{checkpoint.rstrip('/')}/windows", topics)
    return (records.writeStream.outputMode("append").foreachBatch(writer).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def read_windows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WINDOW_SINK_SCHEMA).parquet(path).drop("epoch_id")


def watermarked_windows_of_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watermarked windows over the landed topic read in one piece (a single
    micro-batch, so no quote is late)."""
    out = run_dir(spark, "watermarked-windows")
    q = start_watermarked_windows(stream_table(spark, data_dir, "quote_messages"), f"{out}/windows",
                                  f"{out}/_checkpoint", trigger={"availableNow": True})
    q.awaitTermination()
    return read_windows(spark, f"{out}/windows")
