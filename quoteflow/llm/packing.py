"""Packing of tokenised documents into sequences of fixed length.

Documents are tokenised where they are read; only documents longer than a
sequence are cut. How pieces go together depends on their lengths alone, and
there are at most as many lengths as a sequence has tokens. So the number of
pieces of each length is all that the packing needs to know, however many
documents there are.

Sequences are filled greedily, the longest piece that fits first. Then the
smallest piece of a sequence makes way for two waiting pieces if these fill the
gap more tightly (best-two-fit). A way to fill a sequence is used as often as the
counts allow before the next one is sought, and every piece finds its place by its
number among the pieces of its length.

Documents can come with positions. Then pieces of one length are numbered in that
order, and sequences follow each other by the positions of their first documents.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm.tables import read, save
from quoteflow.operators.numbering import number_consecutively

SEQUENCE = 4096
END_OF_TEXT = 1
_CACHED_WORDS = 1_000_000
# What white space separates, and letters apart from a punctuation mark behind them: no token spans either.
_CHUNKS = re.compile(r"[a-zß-öø-ÿ]+(?=[.,;:!?|\s])|[^ \t\n\r\f\v]+")


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit numbers.

    White space separates tokens and has none of its own in this vocabulary, and
    case doesn't matter. So a text's ids are those of its parts in small letters,
    which repeat a lot and are remembered.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_file(path), {}

    def encode(self, text: str) -> bytes:
        # Σ has two small forms, İ becomes two characters, and special tokens have no capitals.
        if not any(mark in text for mark in ("Σ", "İ", "<|")):
            text = text.lower()
        parts = _CHUNKS.findall(text)
        known = self.known
        new = [part for part in dict.fromkeys(parts) if part not in known]
        if len(known) < _CACHED_WORDS:
            self._learn(new, known)
            return b"".join(map(known.__getitem__, parts))
        extra: dict[str, bytes] = {}  # the frequent ones are known by now
        self._learn(new, extra)
        return b"".join([known[part] if part in known else extra[part] for part in parts])

    def _learn(self, parts: list[str], known: dict[str, bytes]) -> None:
        if not parts:
            return
        encoded = self.tokenizer.encode(" ".join(parts), add_special_tokens=False)
        begins = np.cumsum([0] + [len(part) + 1 for part in parts])
        at = (4 * np.searchsorted([start for start, _ in encoded.offsets], begins)).tolist()
        raw = np.array(encoded.ids, "<u4").tobytes()
        for part, low, high in zip(parts, at, at[1:]):
            known[part] = raw[low:high]


@functools.lru_cache(1)
def _encoder(path: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs, with what it remembers."""
    return WordEncoder(path)


def _tokenise(path: str, sequence: int, end_id: int):
    last = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, numbers = _encoder(path), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc, text, position in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("position").to_pylist()):
                ids = encoder.encode(text.as_py() or "") + last
                for piece, start in enumerate(range(0, len(ids), 4 * sequence)):
                    own = ids[start:start + 4 * sequence]
                    length = len(own) // 4
                    rows.append((doc, piece, start // 4, length, zlib.crc32(own), part, numbers[length], position))
                    numbers[length] += 1
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
            names = ("doc_id", "piece", "start", "length", "ids_crc32", "part", "number", "position")
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 8, kinds)], names)
    return run


def plan_sequences(counts: dict[int, int], sequence: int = SEQUENCE) -> dict[int, list[tuple[int, int, int, int]]]:
    """Where pieces go, given the number of pieces of each length.

    For each length, runs ``(first piece, first sequence, pieces per sequence,
    offset of the first of them)`` in the order of pieces.
    """
    left = np.zeros(sequence + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    used, runs, sequences = Counter(), defaultdict(list), 0
    sizes = np.arange(sequence + 1)

    def fitting() -> np.ndarray:  # the longest waiting length up to each length, 0 if none
        return np.maximum.accumulate(np.where(left > 0, sizes, 0))

    longest = fitting()
    while longest[-1]:
        way, gap = Counter(), sequence
        while size := int(longest[gap]):
            most = int(left[size]) - way[size]
            if most <= 0:  # all of this length are in this sequence already
                size = next((int(s) for s in _shorter(longest, size) if left[s] > way[s]), 0)
                if not size:
                    break
                most = int(left[size]) - way[size]
            take = min(most, gap // size)
            way[size] += take
            gap -= take * size
        if gap and len(way) + max(way.values()) > 2:
            _replace_smallest(way, gap, left, sizes)
        times = min(int(left[size]) // n for size, n in way.items())
        offset = 0
        for size in sorted(way, reverse=True):
            runs[size].append((used[size], sequences, way[size], offset))
            used[size] += way[size] * times
            offset += way[size] * size
            left[size] -= way[size] * times
        sequences += times
        if any(left[size] < n for size, n in way.items()):
            longest = fitting()
    return dict(runs)


def _shorter(longest: np.ndarray, size: int) -> Iterator[int]:
    while size := int(longest[size - 1]):
        yield size


def _replace_smallest(way: Counter, gap: int, left: np.ndarray, sizes: np.ndarray) -> None:
    """Put two waiting pieces in the place of the smallest one if they fill more of it and the gap."""
    small = min(way)
    room = small + gap
    free = left.copy()
    for size, n in way.items():
        free[size] -= n
    best = np.maximum.accumulate(np.where(free > 0, sizes, 0))
    first = np.flatnonzero(free[:room] > 0)
    first = first[first * 2 <= room]
    if not len(first):
        return
    second = best[room - first]
    alone = (second == first) & (free[first] < 2)
    second = np.where(alone, best[np.maximum(first - 1, 0)], second)
    total = np.where(second > 0, first + second, 0)
    at = int(total.argmax())
    if total[at] > small:
        way[small] -= 1
        way[int(first[at])] += 1
        way[int(second[at])] += 1
        way += Counter()  # drops lengths with no piece left


def pack_documents(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, end_id: int = END_OF_TEXT) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for every piece of ``docs`` (``doc_id``, ``text``).

    ``tokenizer`` is the path of a tokenizer file that every executor can read. Its
    vocabulary must ignore case and have no tokens for white space or across it. A
    document's ids are followed by ``end_id``; a null or empty text is that id
    alone. Documents of more than ``sequence`` ids are cut into pieces. ``start``
    counts the document's ids before the piece, ``offset`` those before it in its
    sequence, where pieces leave no gaps. Repeated rows are packed as often as they come.
    If ``docs`` has a column ``position``, sequences follow that order as far as lengths allow.
    """
    ordered = "position" in docs.columns
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       (F.col("position") if ordered else F.lit(None)).cast("long").alias("position"))
    if ordered:  # tasks and the rows in them then come in this order, and pieces are numbered by both
        docs = docs.orderBy("position", "doc_id")
    pieces = save(docs.mapInArrow(
        _tokenise(tokenizer, sequence, end_id),
        "doc_id long, piece int, start long, length long, ids_crc32 long, part int, number long, position long"), "pieces")
    held = pieces.groupBy("length", "part").agg(F.count("*").alias("held"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    held = held.withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0)))
    counts = {r.length: r.n for r in held.groupBy("length").agg(F.sum("held").alias("n")).collect()}  # one row per length
    plan = {size: np.array(runs, np.int64).T for size, runs in plan_sequences(counts, sequence).items()}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        lengths, numbers, out = length.to_numpy(), number.to_numpy(), np.empty((2, len(length)), np.int64)
        for size in np.unique(lengths):
            rows = np.flatnonzero(lengths == size)
            first, sequences, each, offset = plan[int(size)]
            run = np.searchsorted(first, numbers[rows], side="right") - 1
            at = numbers[rows] - first[run]
            out[0, rows] = sequences[run] + at // each[run]
            out[1, rows] = offset[run] + at % each[run] * size
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    placed = pieces.join(held.drop("held"), ["length", "part"]).withColumn("place", place("length", F.col("number") + F.col("before")))
    placed = placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset", "position")
    if ordered:
        placed = save(placed, "placed")
        first = placed.where("offset = 0").select("position", "sequence_id", "piece")
        turns = number_consecutively(first, ["position", "piece", "sequence_id"], 0, "turn").select("sequence_id", "turn")
        placed = placed.join(turns, "sequence_id").withColumn("sequence_id", F.col("turn"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 4,096 tokens."""
    return pack_documents(read(spark, data_dir, "documents"), default_tokenizer())
