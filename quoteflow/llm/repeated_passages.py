"""Removal of passages that repeat across or within documents.

A word is removed if a window of consecutive words that covers it also starts
earlier: in a document with a smaller id, or earlier in the same one. Windows
are found level by level. A window can only repeat if the shorter windows in it
repeat, so short ones are looked up first, and only where they repeat are windows
of twice the length looked up, until the wanted length is reached or none is left.

Below the wanted length not every short window is looked up: of those within a
full window, the one with the least hash stands for it. Equal windows choose the
same one, so none is missed, and about two in ``window - length`` words are shuffled.

Copies of a whole text are resolved by the text's hash and take no part in this.
What a task sees several times meets other tasks' finds only once, so a passage
that very many documents share gathers no more rows than there are batches.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm import words
from quoteflow.llm.tables import read, save

_NO_WORDS = hashlib.sha256(b"").hexdigest()


def _full_windows(hashed: words.Words, size: int) -> np.ndarray:
    """Starts of all windows of ``size`` words within one text."""
    ends = np.repeat(hashed.first[1:], np.diff(hashed.first))
    return np.flatnonzero(np.arange(len(ends)) + size <= ends)


def _stand_ins(hashes: np.ndarray, starts: np.ndarray, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``length``, and for each full window the one that stands for it."""
    grams = words.window_hashes(hashes, length)
    if length == window or not len(starts):
        return grams, starts
    return grams, starts + np.lib.stride_tricks.sliding_window_view(grams, window - length + 1)[starts].argmin(axis=1)


def _look_up(length: int, window: int, before: int | None):
    """Places to look up at one length: all of them, or where those of the length ``before`` repeat.

    ``apart`` is 0 for places that meet those of other batches. A batch's other
    places with the same words need not: they repeat for certain.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {}
        for batch in batches:
            found = []
            docs = batch.column("doc_id").to_numpy(zero_copy_only=False)
            texts = batch.column("text_id").to_numpy()
            row = 0
            for piece in words.pieces(batch):
                hashed = words.hash_words(piece.column("text"))
                starts = _full_windows(hashed, window)
                if before:
                    kept = [first + np.array(at, np.int64) for first, at in
                            zip(hashed.first.tolist(), piece.column("places").to_pylist())]
                    _, stand_in = _stand_ins(hashed.hashes, starts, before, window)
                    starts = starts[np.isin(stand_in, np.concatenate(kept))]
                grams, stand_in = _stand_ins(hashed.hashes, starts, length, window)
                at = np.unique(stand_in)
                text = np.searchsorted(hashed.first, at, side="right") - 1
                if not before:  # a copy of a text with a smaller id adds nothing
                    new = np.ones(piece.num_rows, bool)
                    for i in range(piece.num_rows):
                        key, doc = texts[row + i], docs[row + i]
                        new[i] = doc < seen.get(key, doc + 1)
                        if new[i]:
                            seen[key] = doc
                    at, text = at[new[text]], text[new[text]]
                found.append((grams[at].view(np.int64), docs[row + text], texts[row + text], at - hashed.first[text]))
                row += piece.num_rows
            if not found:
                continue
            gram, doc, text, at = map(np.concatenate, zip(*found))
            order = np.lexsort((text, at, doc, gram))
            gram, doc, text, at = (x[order] for x in (gram, doc, text, at))
            # a repeated row has the same places, which aren't repeats
            once = np.r_[True, np.any([x[1:] != x[:-1] for x in (gram, doc, text, at)], axis=0)][:len(gram)]
            gram, doc, text, at = (x[once] for x in (gram, doc, text, at))
            again = np.r_[False, gram[1:] == gram[:-1]]
            twice = again | np.r_[again[1:], False]
            apart = np.where(again, text | 1, 0)
            for i in range(0, len(gram), 1 << 18):
                yield pa.RecordBatch.from_arrays([pa.array(x[i:i + (1 << 18)]) for x in (
                    gram, doc.astype(np.int64), text, at.astype(np.int32), apart, twice, again)],
                    ["gram", "doc_id", "text_id", "at", "apart", "twice", "again"])
    return run


_PLACES = "gram long, doc_id long, text_id long, at int, apart long, twice boolean, again boolean"


def _places(found: DataFrame) -> DataFrame:
    return found.groupBy("doc_id", "text_id").agg(F.collect_set("at").alias("places"))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, digests = [], []
        for text in batch.column("text"):
            found = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
            counts.append(len(found))
            digests.append(hashlib.sha256(b" ".join(found)).hexdigest())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_id"), pa.array(counts, pa.int64()),
                                          pa.array(digests, pa.string())], ["doc_id", "text_id", "n_words", "whole_sha256"])


def _cut(window: int, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, places in zip(batch.column("text"), batch.column("places")):
                found = text.as_buffer().to_pybytes().split()
                at = places.values.to_numpy()
                steps = np.zeros(len(found) + 1, np.int64)
                np.add.at(steps, at, 1)
                np.add.at(steps, at + window, -1)
                keep = np.cumsum(steps)[:-1] == 0
                removed.append(len(found) - int(keep.sum()))
                kept.append(b" ".join(itertools.compress(found, keep.tolist())))
            last = pa.array([k.decode() if with_text else hashlib.sha256(k).hexdigest() for k in kept], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_id"), pa.array(removed, pa.int64()), last],
                                             ["doc_id", "text_id", "cut", "kept"])
    return run


def repeated_windows(docs: DataFrame, window: int, start: int) -> DataFrame:
    """``(doc_id, text_id, places)``: starts of the windows that also start earlier.

    ``docs`` has ``doc_id``, ``text_id`` and ``text``. Of copies of a text, only
    the one with the smallest id is returned.
    """
    places = docs.mapInArrow(_look_up(start, window, None), _PLACES)
    length = start
    while length < window:
        meet = Window.partitionBy("gram", "apart")
        differ = [F.min(c).over(meet) != F.max(c).over(meet) for c in ("text_id", "at")]
        found = places.select("*", (F.col("twice") | differ[0] | differ[1]).alias("repeats")).where("repeats")
        before, length = length, min(2 * length, window)
        places = docs.join(_places(found), ["doc_id", "text_id"]).select("doc_id", "text_id", "text", "places").mapInArrow(
            _look_up(length, window, before), _PLACES)
    rank = F.rank().over(Window.partitionBy("gram", "apart").orderBy("doc_id", "at"))
    return _places(places.withColumn("rank", rank).where("again or rank > 1"))


def cut_repeats(docs: DataFrame, window: int = 20, start: int = 5, with_text: bool = False) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_sha256)`` for every row of ``docs`` (``doc_id``, ``text``).

    Words are runs of characters other than white space, as they are. A word is
    removed if a window of ``window`` words that covers it also starts earlier.
    ``kept_sha256`` is the digest of the words that stay, joined by one space;
    ``with_text`` adds them as ``kept_text`` (null where nothing was removed).
    Null and empty texts have no words. Repeated rows with the same id and text
    are judged alike: neither is earlier. Rows without an id are never earlier
    than others and keep all their words.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("text_id", F.xxhash64("text"))
    every = save(docs.mapInArrow(_describe, "doc_id long, text_id long, n_words long, whole_sha256 string"), "texts")
    docs = docs.where("doc_id is not null")
    found = repeated_windows(docs, window, start)
    cut = docs.join(found, ["doc_id", "text_id"]).select("doc_id", "text_id", "text", "places").mapInArrow(
        _cut(window, with_text), "doc_id long, text_id long, cut long, kept string").distinct()
    first = every.groupBy("text_id").agg(F.min("doc_id").alias("first_id"))
    copy = F.expr(f"doc_id > first_id and n_words >= {int(window)}")
    kept = F.sha2("kept", 256) if with_text else F.col("kept")
    out = every.join(first, "text_id").join(cut, ["doc_id", "text_id"], "left")
    return out.select(
        "doc_id", "n_words", F.when(copy, F.col("n_words")).otherwise(F.coalesce("cut", F.lit(0))).alias("n_removed"),
        F.when(copy, F.lit(_NO_WORDS)).otherwise(F.coalesce(kept, "whole_sha256")).alias("kept_sha256"),
        *([F.when(copy, F.lit("")).otherwise(F.col("kept")).alias("kept_text")] if with_text else []))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words that started earlier."""
    return cut_repeats(read(spark, data_dir, "documents"))
