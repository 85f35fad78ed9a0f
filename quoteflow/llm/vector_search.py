"""Exact search for the vectors with the largest inner products.

Vectors are whole numbers. Candidates are cut into ranges, and a range into
blocks. For each component, a block knows its largest and smallest value, which
bounds the score that a query can reach in it. A query visits the blocks of a
range in the order of these bounds and stops where they fall below its k-th score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm.tables import read, save

# Vectors that one task compares: a range of candidates with a group of queries.
RANGE_ROWS = 1 << 15
QUERY_ROWS = 1 << 10
BLOCK_ROWS = 256


def _matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks()
    if len(pc.unique(pc.list_value_length(values))) > 1:
        raise ValueError("all vectors must have the same number of components")
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _search(k: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out = []
        if queries.num_rows and candidates.num_rows:
            ids, rows = candidates["vec_id"].to_numpy(), candidates["row"].to_numpy()
            vectors = _matrix(candidates)
            cuts = range(0, len(ids), BLOCK_ROWS)
            blocks = [vectors[i:i + BLOCK_ROWS] for i in cuts]
            most, least = (np.array([f(b, axis=0) for b in blocks]) for f in (np.max, np.min))
            for query, own, vector in zip(queries["vec_id"].to_pylist(), queries["row"].to_pylist(), _matrix(queries)):
                bounds = most @ np.maximum(vector, 0) + least @ np.minimum(vector, 0)
                at, scores, kth = np.empty(0, np.int64), np.empty(0), -math.inf
                for block in np.argsort(-bounds, kind="stable"):
                    if bounds[block] < kth:
                        break
                    new = blocks[block] @ vector
                    good = np.flatnonzero(new >= kth)
                    good = good[rows[cuts[block] + good] != own]
                    if len(good):
                        at, scores = np.r_[at, cuts[block] + good], np.r_[scores, new[good]]
                        best = np.lexsort((ids[at], -scores))[:k]
                        at, scores = at[best], scores[best]
                        kth = scores[-1] if len(at) == k else -math.inf
                out.append((np.full(len(at), own), np.full(len(at), query), ids[at], scores))
        own, query, vec, score = map(np.concatenate, zip(*out)) if out else ([], [], [], [])
        return pa.table({"query_row": pa.array(own, pa.int64()), "query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vec, pa.int64()),
                         "score": pa.array(np.asarray(score, np.int64))})
    return run


def top_products(vectors: DataFrame, queries: str, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for every row that meets the condition ``queries``, its ``k`` best other rows.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers held as
    doubles, whose products and sums must stay below 2^53. Ties go to the smaller
    ``vec_id``. Rows with a null id, a null vector or null or non-finite
    components take no part. All vectors have the same number of components.
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = save(vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).where(~bad)
                .select("vec_id", "vector", F.monotonically_increasing_id().alias("row")), "vectors")
    asked = rows.where(queries)
    ranges, groups = (max(1, -(-df.count() // size)) for df, size in ((rows, RANGE_ROWS), (asked, QUERY_ROWS)))

    def place(count: int) -> F.Column:
        return F.pmod(F.xxhash64("row"), F.lit(count))

    def every(count: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    asked = asked.withColumn("group", place(groups)).withColumn("range", every(ranges))
    rows = rows.withColumn("range", place(ranges)).withColumn("group", every(groups))
    found = asked.groupBy("range", "group").cogroup(rows.groupBy("range", "group")).applyInArrow(
        _search(k), "query_row long, query_id long, vec_id long, score long")
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, in steps of 1/64."""
    # floor() turns non-finite numbers into finite ones, so they are made null before
    vectors = read(spark, data_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 64).cast("double"))).alias("vector"))
    return top_products(vectors, "vec_id % 20 = 0", 20)
