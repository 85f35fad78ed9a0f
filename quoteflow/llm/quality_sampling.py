"""Selection of documents that read like good ones, by importance resampling.

Two models give the probability of hashed word n-grams: one of documents known to
be good, one of all documents. The ratio of the probabilities that the two give to
all n-grams of a document is its weight. Documents are drawn without replacement
in proportion to their weights by adding Gumbel noise to the log weights and
taking the k largest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import words
from quoteflow.llm.tables import read, save

# Hash values for words, and as many for pairs of words; one more n-gram stands for a word said twice.
BUCKETS = 1 << 12
FEATURES = 2 * BUCKETS + 1
# Labelled documents that the model of good text is fitted on, at most.
LABELLED = 50_000
_BINS = 4096


def _features(hashed: words.Words) -> Iterator[np.ndarray]:
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    single = (hashed.hashes >> shift).astype(np.int64)
    double = (words.window_hashes(hashed.hashes, 2) >> shift).astype(np.int64) + BUCKETS
    double[hashed.hashes[1:] == hashed.hashes[:-1]] = 2 * BUCKETS
    for low, high in zip(hashed.first[:-1].tolist(), hashed.first[1:].tolist()):
        yield np.concatenate([single[low:high], double[low:max(low, high - 1)]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, FEATURES), np.int64)
    for batch in batches:
        for piece in words.pieces(batch):
            for good, features in zip(piece.column("good").to_pylist(), _features(words.hash_words(piece.column("text"), True))):
                own = np.bincount(features, minlength=FEATURES) if len(features) > FEATURES // 8 else None
                for row in range(1 + bool(good)):
                    if own is None:
                        np.add.at(counts[row], features, 1)
                    else:
                        counts[row] += own
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES)), *map(pa.array, counts)], ["feature", "every", "good"])


def log_ratios(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """Log of the ratio of every n-gram's probability in good documents and in all ``docs``.

    ``good`` holds the ``doc_id`` of at most ``LABELLED`` documents. Counts of good
    text are smoothed towards those of all text; without any, all ratios are 1.
    """
    marked = docs.select("doc_id", "text").join(F.broadcast(good.select("doc_id", F.lit(True).alias("good"))), "doc_id", "left")
    counts = marked.select("text", "good").mapInArrow(_count, "feature long, every long, good long").groupBy("feature").agg(
        F.sum("every").alias("every"), F.sum("good").alias("good")).toPandas()  # one row for each n-gram
    every, target = np.ones(FEATURES), np.zeros(FEATURES)
    every[counts["feature"]] += counts["every"]
    target[counts["feature"]] += counts["good"]
    every /= every.sum()
    target += every * FEATURES
    return np.log(target / target.sum()) - np.log(every)


def _weight(ratios: np.ndarray):
    @F.arrow_udf("double")
    def weight(texts: pa.Array) -> pa.Array:
        out = []
        for piece in words.pieces(pa.RecordBatch.from_arrays([texts], ["text"])):
            out += [float(ratios[f].sum()) for f in _features(words.hash_words(piece.column("text"), True))]
        return pa.array(out, pa.float64())
    return weight


def kth_largest(values: DataFrame, k: int) -> float:
    """The ``k``-th largest of the finite numbers ``value``, found by counting in ever narrower ranges."""
    low, high = values.agg(F.min("value"), F.max("value")).first()
    while low is not None and low < high:
        width = (high - low) / _BINS
        place = F.least(F.floor((F.col("value") - low) / width), F.lit(_BINS - 1))
        inside = values.where(F.col("value").between(low, high))
        bins = inside.groupBy(place.alias("bin")).agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        for row in sorted(bins.collect(), reverse=True):  # at most _BINS rows
            if k <= row.n:
                low, high = row.low, row.high
                break
            k -= row.n
    return -math.inf if low is None else low


def gumbel_draws(weighed: DataFrame, seed: int) -> DataFrame:
    """Add ``draw``: the ``log_weight`` with Gumbel noise, which is the same in every run for a seed and a ``row``."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 11) + 0.5) / float(1 << 53)
    return weighed.withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform)))


def weigh_documents(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """``(row, log_weight, draw, drawn)`` for every row of ``docs`` (``doc_id``, ``text``), which is kept in the struct ``row``.

    ``labels`` (``doc_id``, ``quality``) says of some documents whether they are
    good (1) or not (0). As many documents are drawn as are good by these labels,
    at the upper end of what their number leaves open. Null and empty texts have
    the log weight 0. Without labels every row is drawn. Rows with the same id and
    text are drawn together; null ids can be drawn but not labelled.
    """
    known = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED))
    known = save(known, "labelled")
    n, good = known.agg(F.count("*"), F.count_if(F.col("quality") == 1)).first()
    share = good / n if n else 1.0
    share = min(1.0, share + 2 * math.sqrt(share * (1 - share) / n)) if n else 1.0
    ratios = log_ratios(docs, known.where("quality = 1"))

    weighed = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "text").alias("key"),
                          _weight(ratios)("text").alias("log_weight"))
    draws = save(gumbel_draws(weighed, seed).drop("key"), "draws")
    least = kth_largest(draws.select(F.col("draw").alias("value")), math.ceil(share * draws.count()))
    return draws.withColumn("drawn", F.col("draw") >= least)


def select_quality(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that are drawn, with their columns as they were."""
    return weigh_documents(docs, labels, seed).where("drawn").select("row.*")


def quality_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that are drawn, with their weights."""
    weighed = weigh_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return weighed.where("drawn").select("row.doc_id", "log_weight", "draw")
