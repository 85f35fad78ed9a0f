"""Spelling variants: words that one letter more, less or other tells apart.

Each word is a vector of how often it has each letter. One edit changes the squared
length of the difference of two such vectors by two at most, so a product of two
matrices tells for a block of words against another which pairs can be an edit apart.
These are then compared letter by letter.

Blocks follow from a word's length, split up further by how many of its letters are
in each of a few classes. An edit takes a word to the next length or moves one letter
to another class, so a block has few neighbours to be compared with. Large blocks are
compared in parts.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.tables import save

LEAST_LETTERS, LEAST_COUNT = 5, 3
_CLASSES = 5
# Words of a block, and of its neighbours, that one task compares.
_BLOCK, _NEIGHBOURS = 2048, 16384
_LETTERS = string.ascii_lowercase + "".join(map(chr, range(0xC0, 0x100)))
# Pairs of words that are compared in one task, on average.
_TASK_PAIRS = 20_000_000
# Letters share counters beyond this many, which only lets more pairs pass.
_COUNTERS = 32
# What a letter of each class, and every letter, adds to the number of a cell. Sums may run over, which merges cells.
_WEIGHTS, _LENGTH = [0, *(1 << 8 * i for i in range(_CLASSES - 1))], 1 << 40


def letter_runs(text: str) -> F.Column:
    """The words of a text column: runs of letters up to U+00FF, with A-Z as a-z; a null text has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit("[a-z\\u00C0-\\u00FF]+"), F.lit(0))


def count_words(found: DataFrame) -> DataFrame:
    """``(word, n)`` of the words of at least 5 letters that ``found`` (``word``) has at least 3 times."""
    return found.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _letters(found: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lengths of words, their letters in rows ending in zeros, and their letter counts."""
    found = found.to_pylist()
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    codes = np.frombuffer("".join(found).encode("utf-32-le"), np.uint32)
    row = np.repeat(np.arange(len(found)), sizes)
    table = np.zeros((len(found), int(sizes.max(initial=0)) + 2), np.uint32)
    table[row, np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = codes
    counts = np.bincount(row * _COUNTERS + codes % _COUNTERS, minlength=len(found) * _COUNTERS)
    return sizes, table, counts.reshape(-1, _COUNTERS).astype(np.float32)


def _one_edit(short: np.ndarray, long: np.ndarray, same_size: np.ndarray) -> np.ndarray:
    """Whether one letter is replaced, or, in words of unlike size, missing in ``short``."""
    width = max(short.shape[1], long.shape[1])
    short, long = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (short, long))
    differ = short != long
    first = differ.argmax(axis=1)
    moved = (short[:, :-1] != long[:, 1:]) & (np.arange(width - 1) >= first[:, None])
    return np.where(same_size, differ.sum(axis=1) == 1, ~moved.any(axis=1))


def _compare(tile: pa.Table) -> pa.Table:
    """For the words of one tile, how many near words they have in it, and the most frequent one."""
    own = tile["own"].to_numpy(zero_copy_only=False)
    left, right = tile.filter(pa.array(own)), tile.filter(pa.array(~own))
    pairs = []
    if len(left) and len(right):
        (size_a, table_a, count_a), (size_b, table_b, count_b) = _letters(left["word"]), _letters(right["word"])
        inner = right["inner"].to_numpy(zero_copy_only=False)
        names_a, names_b = (np.array(t["word"].to_pylist(), object) for t in (left, right))
        # two columns more make the product the squared distance itself
        norm_a, norm_b = (np.einsum("ij,ij->i", c, c)[:, None] for c in (count_a, count_b))
        rows, columns = np.hstack([count_a, norm_a, np.ones_like(norm_a)]), np.hstack([-2 * count_b, np.ones_like(norm_b), norm_b]).T
        for low in range(0, len(size_a), 256):
            a, b = np.divmod(np.flatnonzero(rows[low:low + 256] @ columns < 2.5), len(size_b))
            a += low
            likely = np.abs(size_a[a] - size_b[b]) <= 1
            a, b = a[likely], b[likely]
            for i in range(0, len(a), 1 << 17):
                x, y = a[i:i + (1 << 17)], b[i:i + (1 << 17)]
                near = np.zeros(len(x), bool)
                for swap in (False, True):
                    at = np.flatnonzero((size_a[x] > size_b[y]) == swap)
                    s, t = (table_b[y[at]], table_a[x[at]]) if swap else (table_a[x[at]], table_b[y[at]])
                    near[at] = _one_edit(s, t, size_a[x[at]] == size_b[y[at]])
                x, y = x[near], y[near]
                once = ~inner[y] | (names_a[x] < names_b[y])  # a pair of one block meets twice
                pairs.append((x[once], y[once]))
    if not pairs:
        return _near_words(np.empty(0, object), np.empty(0, np.int64), np.empty(0, object))
    x, y = map(np.concatenate, zip(*pairs))
    n_a, n_b = left["n"].to_numpy(), right["n"].to_numpy()
    return _near_words(np.r_[names_a[x], names_b[y]], np.r_[n_b[y], n_a[x]], np.r_[names_b[y], names_a[x]])


def _near_words(word: np.ndarray, n: np.ndarray, near: np.ndarray) -> pa.Table:
    table = pa.table({"word": pa.array(word, pa.string()), "n": pa.array(n, pa.int64()), "near": pa.array(near, pa.string())})
    table = table.sort_by([("word", "ascending"), ("n", "descending"), ("near", "ascending")])
    word = np.array(table["word"].to_pylist(), object)
    begins = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])[:len(word)]
    sizes = np.diff(np.r_[begins, len(word)]) if len(word) else begins
    best = table.take(pa.array(begins))
    return pa.table({"word": best["word"], "n_near": pa.array(sizes, pa.int64()), "near_n": best["n"], "near": best["near"]})


def _with_cell(counts: DataFrame) -> DataFrame:
    """Add ``cell``, a number of the word's length and of its letters in each class; class 0 follows from the rest."""
    cell = F.length("word").cast("long") * _LENGTH
    for weight, number in zip(_WEIGHTS[1:], range(1, _CLASSES)):
        letters = "".join(c for c in _LETTERS if ord(c) % _CLASSES == number)
        cell += (F.length("word") - F.length(F.translate("word", letters, ""))) * weight
    return counts.select("word", "n", cell.alias("cell"))


def near_words(counts: DataFrame) -> DataFrame:
    """``(word, n_near, near_n, near)``: for each of ``counts`` (``word``, ``n``) with words one edit away, their
    number and the most frequent of them, of equals the first in code-point order."""
    counts = _with_cell(counts)
    cells = counts.groupBy("cell").agg(F.count("*").alias("held"))
    # a cell is compared with itself, with those of one letter more, and with half of those of one letter in another class
    steps = [0] + [_LENGTH + weight for weight in _WEIGHTS] + [b - a for i, a in enumerate(_WEIGHTS) for b in _WEIGHTS[i + 1:]]
    beside = (cells.select(F.col("cell").alias("hub"), F.col("held").alias("hub_held"), F.explode(F.array(*map(F.lit, steps))).alias("step"))
              .select("hub", "hub_held", (F.col("hub") + F.col("step")).alias("cell")).join(cells, "cell"))
    sizes = save(beside.groupBy("hub").agg(
        F.expr(f"ceil(max(hub_held) / {_BLOCK})").alias("rows"), F.expr(f"ceil(sum(held) / {_NEIGHBOURS})").alias("columns"),
        (F.max("hub_held") * F.sum("held")).alias("pairs")), "blocks")
    tasks = 1 + (sizes.agg(F.sum("pairs")).first()[0] or 0) // _TASK_PAIRS
    beside = beside.join(sizes, "hub").select("hub", "cell", "rows", "columns", (F.col("hub") == F.col("cell")).alias("inner"))
    sides = beside.withColumn("own", F.explode(F.when(F.col("inner"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))))
    part = "pmod(xxhash64(word), {})"
    every = "explode(sequence(0L, {} - 1))"
    placed = counts.join(sides, "cell")
    left = placed.where("own").withColumn("row", F.expr(part.format("rows"))).withColumn("column", F.expr(every.format("columns")))
    right = placed.where("not own").withColumn("column", F.expr(part.format("columns"))).withColumn("row", F.expr(every.format("rows")))
    tiles = left.unionByName(right).select("hub", "row", "column", "word", "n", "own", "inner").repartition(tasks, "hub", "row", "column")
    found = tiles.groupBy("hub", "row", "column").applyInArrow(_compare, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.less")).alias("near_n"), "best.near")


def group_variants(counts: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every one of ``counts`` (``word``, ``n``), whose words differ.

    A word's form is its most frequent near word if that is at least twice as
    frequent; ``root`` is the last word that forms lead to, or the word itself.
    """
    counts = save(counts.select("word", "n"), "words")
    near = near_words(counts).withColumnRenamed("word", "known")
    found = save(counts.join(near, counts.word == near.known, "left").select(
        "word", F.expr("if(near_n >= 2 * n, near, null)").alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.expr("if(near_n >= 2 * n, near_n, null)").alias("form_n")), "variants")
    roots, more = found.where("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), True
    while more:  # each time leads twice as far, and frequencies double with every form
        ahead = roots.select(F.col("word").alias("form"), F.col("root").alias("next"))
        roots = save(roots.join(ahead, roots.root == ahead.form, "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        more = not roots.where("moved").isEmpty()
    return found.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
