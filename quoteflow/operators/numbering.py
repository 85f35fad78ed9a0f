"""Consecutive numbering of a large DataFrame in a given order.

A global sort range-partitions the rows (the sort key is unique, so even a
burst of rows with one timestamp is split across tasks). Each row gets
``monotonically_increasing_id``, which holds its partition in the upper
bits and its position within the partition in the lower 33 bits. The
sorted rows are checkpointed first so the ids never change between the
jobs that read them. Partition sizes (one row per partition) are summed
into offsets, and a row's number is ``start + offset + position``. No
single-partition window is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.storage import work_root

_POSITION_BITS = 33


def number_consecutively(df: DataFrame, order: Sequence[Column | str], start: Column | int,
                         name: str = "number") -> DataFrame:
    """Add ``name`` = start, start + 1, ... following ``order`` (which must be unique)."""
    work_root(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    pos = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = ordered.withColumn("_part", part).withColumn("_pos", pos).join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (start_col + F.col("_offset") + F.col("_pos")).cast("bigint")) \
              .drop("_mid", "_part", "_pos", "_offset")
