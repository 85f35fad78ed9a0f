"""Training sequences from raw documents, in five stages.

``run(spark, data_dir)`` reads the ``documents`` and ``labels`` tables and returns
packed sequences. Each stage takes what the one before it kept, and all but the
last return documents with the columns that they came with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import exact_copies, ngram_jaccard, packing, quality_sampling, source_mixing
from quoteflow.llm.tables import read, save


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that read like those labelled as good."""
    return quality_sampling.select_quality(docs, read(spark, data_dir, "labels")).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word shingles."""
    classes = ngram_jaccard.link_documents(docs, size=5, num=4, den=5)
    others = classes.where("component_id <> doc_id").select("doc_id", "text_id").distinct()
    return docs.join(others, (docs.doc_id == others.doc_id) & (F.xxhash64(docs.text) == others.text_id), "left_anti")


def _with_positions(docs: DataFrame) -> tuple[DataFrame, Column]:
    """Each document with its position in the mix, which is the same whenever it is derived from these documents."""
    places = source_mixing.mix_sources(docs).groupBy("doc_id").agg(F.min("position").alias("position"))
    return docs.join(places, docs.doc_id.eqNullSafe(places.doc_id), "left"), places.position


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Order the documents so that sources follow each other at their target weights."""
    placed, position = _with_positions(docs)
    return placed.orderBy(position).select(*(docs[c] for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokenised documents into sequences that follow the mix of sources."""
    placed, position = _with_positions(docs)
    return packing.pack_documents(placed.select(docs.doc_id, docs.text, position), packing.default_tokenizer())


STAGES = [
    ("quality", select_quality),
    ("copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written before the next one reads it."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = save(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
