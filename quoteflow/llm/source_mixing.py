"""Interleaving of sources at target weights, earliest deadline first.

Every source is cut into blocks. At its target weight, a source would have a block
done after every so many slots; this gives the block the slots between which it has
to come, its release and its deadline. In each slot, the released block with the
earliest deadline is placed. As the weights add up to one block a slot, every block
meets its deadline, so no source is ever a whole block ahead of its target or behind
it, while all have blocks left.

Only blocks are planned one after the other, and their number is bounded. Rows find
their place from the plan by their number within their source.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm.tables import read, save

# Weights are whole parts of this, about as exact as the floating-point numbers they come from.
_UNITS = 1 << 50
# Parts in which the rows of one source are numbered side by side.
_PARTS = 1024
# Blocks that are planned for, at most, beside one for each source. Blocks hold one row until there are more rows than this.
MOST_BLOCKS = 1 << 20


def plan_blocks(weights: dict[str, float], blocks: dict[str, int]) -> dict[str, tuple[int, list[int]]]:
    """``(share, slots)`` for each source, the slots of its blocks in their order; shares add up to ``_UNITS`` nearly.

    When a source has run out, its slots stay empty and the others go on.
    """
    every = sum(weights.values())
    shares = {source: max(1, round(weight / every * _UNITS)) for source, weight in weights.items()}
    total = sum(shares.values())
    waiting = [(0, source, 0) for source in shares if blocks[source]]  # by release
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []  # by deadline
    slots: dict[str, list[int]] = {source: [] for source in shares}
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * total // shares[source]), source, block))
        _, source, block = heapq.heappop(ready)
        slots[source].append(slot)
        if block + 1 < blocks[source]:
            heapq.heappush(waiting, ((block + 1) * total // shares[source], source, block + 1))
        slot += 1
    return {source: (share, slots[source]) for source, share in shares.items()}


def _number_rows(rows: DataFrame) -> DataFrame:
    """Number the rows of every source from 0, in the order of their hash.

    Parts of a source are numbered on their own and then moved behind those before
    them, so a source that holds most rows needs no single task.
    """
    rows = rows.withColumn("part", F.pmod("hash", F.lit(_PARTS)))
    own = Window.partitionBy("source", "part").orderBy("hash", "doc_id", "row")
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    held = rows.groupBy("source", "part").agg(F.count("*").alias("held"))
    held = held.select("source", "part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    return rows.withColumn("number", F.row_number().over(own) - 1).join(held, ["source", "part"]).withColumn(
        "number", F.col("number") + F.col("before"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, power: float = 0.5,
                block_rows: int | None = None) -> DataFrame:
    """``(doc_id, row, source, block, release, deadline, slot, position)`` for every row of ``docs`` (``doc_id``, ``source``).

    ``weights`` gives sources their relative weights above 0 (others get the smallest of
    them); without it a source weighs the ``power`` of its number of rows, which
    lifts small sources. A block is ``block_rows`` rows of one source in an order
    that mixes them well and is the same in every run; by default as few as
    ``MOST_BLOCKS`` allows. ``position`` orders all rows. No row is dropped or
    repeated. Rows without a source form a source of their own. ``row`` tells
    repeated rows apart. A block's slot is at least ``release`` and below ``deadline``.
    """
    if weights and min(weights.values()) <= 0:
        raise ValueError("weights must be above 0")
    rows = save(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("source"),
        F.xxhash64("doc_id", F.lit("mix")).alias("hash")).withColumn("row", F.monotonically_increasing_id()), "sources")
    sizes = {r.source: r.n for r in rows.groupBy("source").agg(F.count("*").alias("n")).orderBy("source").collect()}  # one row per source
    targets = {source: weights.get(source, min(weights.values())) if weights else n ** power for source, n in sizes.items()}
    held = block_rows or max(1, -(-sum(sizes.values()) // MOST_BLOCKS))
    plan = plan_blocks(targets, {source: -(-n // held) for source, n in sizes.items()})
    total = sum(share for share, _ in plan.values())
    slots = docs.sparkSession.createDataFrame(
        [(source, share, own) for source, (share, own) in plan.items()], "source string, share long, slots array<long>")
    placed = _number_rows(rows).withColumn("block", F.expr(f"number div {held}")).join(F.broadcast(slots), "source")
    exact = f"as decimal(20, 0)) * cast({total} as decimal(17, 0))"
    return placed.select(
        "doc_id", "row", "source", "block", F.expr(f"cast(block {exact} div cast(share as decimal(17, 0))").alias("release"),
        F.expr(f"(cast(block + 1 {exact} + share - 1) div cast(share as decimal(17, 0))").alias("deadline"),
        F.expr("slots[int(block)]").alias("slot"), F.expr(f"slots[int(block)] * {held} + number % {held}").alias("position"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix that lifts small sources."""
    return mix_sources(read(spark, data_dir, "documents")).drop("row")
