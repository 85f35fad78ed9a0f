"""Exact deduplication that is safe for texts with very many copies.

Digests that a large share of all rows have are found by a Misra-Gries summary,
whose size is fixed. Their winners are settled by an exact aggregation and
broadcast, so copies of them are resolved where they are read. The remaining
digests, none of which is frequent, are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm.tables import read, save

# A digest is frequent from this share of all rows; there are at most 1 / SUPPORT such digests.
SUPPORT = 0.002


def _digest(text: str) -> F.Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _frequent(rows: DataFrame) -> DataFrame:
    """``(digest, winner, group_size)`` of the frequent digests: at most 1 / SUPPORT rows."""
    found = rows.select(F.hex("digest").alias("digest")).stat.freqItems(["digest"], SUPPORT)
    # the summary compares bytes by identity, hence text
    found = found.select(F.explode("digest_freqItems").alias("digest")).select(F.unhex("digest").alias("digest"))
    return (rows.join(F.broadcast(found), "digest").groupBy("digest")
            .agg(F.max(F.struct("doc_id", "row")).alias("winner"), F.count("*").alias("group_size")))


def copy_groups(docs: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs`` (``doc_id``, ``text``).

    Texts are equal when identical; null counts as empty. Of equal texts, the row
    with the largest ``doc_id`` is kept (one of them if it comes several times);
    a null id is smaller than any other.
    """
    rows = save(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(_digest("text")).alias("digest"))
                .withColumn("row", F.monotonically_increasing_id()), "digests")
    winners = save(_frequent(rows), "frequent")
    rows = rows.join(F.broadcast(winners), "digest", "left")
    settled, rest = rows.where("group_size is not null"), rows.where("group_size is null")
    same = Window.partitionBy("digest")
    rest = rest.select("doc_id", "digest", "row", F.max(F.struct("doc_id", "row")).over(same).alias("winner"),
                       F.count("*").over(same).alias("group_size"))
    return settled.select(rest.columns).unionByName(rest).select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("winner.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns as they were."""
    groups = copy_groups(docs)
    keep = groups.where("kept").select(F.col("doc_id").alias("_keep_id"), F.col("text_sha256").alias("_keep_digest"))
    # rows travel in a struct, so that no column of theirs can clash with one added here
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", _digest("text").alias("_digest"))
    kept = rows.join(keep, F.col("doc_id").eqNullSafe(F.col("_keep_id")) & (F.col("_digest") == F.col("_keep_digest")), "left_semi")
    return kept.dropDuplicates(["doc_id", "_digest"]).select("row.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document."""
    return copy_groups(read(spark, data_dir, "documents"))
