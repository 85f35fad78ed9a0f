"""Arrival batches: the unit in which the engine analyses quotes.

A batch is a tumbling interval of arrival time (5 seconds by default),
numbered ``floor(epoch seconds / interval)``. Each batch is analysed alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.timefmt import MICROS_PER_SECOND, floor_div

BATCH_SECONDS = 5


def batch_id(ts: Column, interval_seconds: int = BATCH_SECONDS) -> Column:
    """Arrival batch number of an instant."""
    return floor_div(F.unix_micros(ts), interval_seconds * MICROS_PER_SECOND)


def batch_start(batch: Column, interval_seconds: int = BATCH_SECONDS) -> Column:
    return F.timestamp_micros(batch * F.lit(interval_seconds * MICROS_PER_SECOND))


def batch_end(batch: Column, interval_seconds: int = BATCH_SECONDS) -> Column:
    """First instant after the batch: (batch + 1) x interval."""
    return F.timestamp_micros((batch + 1) * F.lit(interval_seconds * MICROS_PER_SECOND))


def assign_batches(quotes: DataFrame, arrival_col: str = "arrival_ts",
                   interval_seconds: int = BATCH_SECONDS) -> DataFrame:
    return quotes.withColumn("batch_id", batch_id(F.col(arrival_col), interval_seconds))


def running_totals_by_batch(batches: DataFrame, items: DataFrame, item_batch: str = "batch_id",
                            value: str = "value", chunk: int = 17_280) -> DataFrame:
    """For each batch id in ``batches``: how many ``items`` fall in that batch or
    an earlier one, and the greatest ``value`` among them.

    Items are first counted per batch (partial aggregation, any skew), then
    running totals are taken in two levels: within chunks of ``chunk``
    consecutive batch ids (one day of 5-second batches by default), and
    across chunk totals. No window ever holds more than one chunk's distinct
    batch ids or the list of chunks, and no range join is planned.
    """
    from pyspark.sql import Window

    per = items.groupBy(F.col(item_batch).alias("batch_id")).agg(
        F.count(F.lit(1)).alias("_n"), F.max(value).alias("_mx"))
    marks = batches.select("batch_id").distinct().select(
        "batch_id", F.lit(0).cast("bigint").alias("_n"), F.lit(None).cast(per.schema["_mx"].dataType).alias("_mx"),
        F.lit(True).alias("_ask"))
    u = per.withColumn("_ask", F.lit(False)).unionByName(marks)
    u = u.withColumn("_chunk", floor_div(F.col("batch_id"), chunk))
    # Totals of whole earlier chunks.
    chunks = u.groupBy("_chunk").agg(F.sum("_n").alias("_cn"), F.max("_mx").alias("_cmx"))
    cw = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("_chunk", F.coalesce(F.sum("_cn").over(cw), F.lit(0)).alias("_before_n"),
                           F.max("_cmx").over(cw).alias("_before_mx"))
    # Running totals within a chunk; item rows sort before a batch's own mark.
    w = (Window.partitionBy("_chunk").orderBy("batch_id", "_ask")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = u.select("batch_id", "_chunk", "_ask", F.sum("_n").over(w).alias("_in_n"),
                      F.max("_mx").over(w).alias("_in_mx"))
    asked = within.filter(F.col("_ask")).join(F.broadcast(chunks), "_chunk")
    return asked.select(
        "batch_id",
        (F.col("_in_n") + F.col("_before_n")).cast("bigint").alias("count"),
        F.greatest(F.col("_in_mx"), F.col("_before_mx")).alias("max_value"))
