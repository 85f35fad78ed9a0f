"""Passages that repeat themselves: the same words again and again.

A run is a stretch in which words a period apart are identical, long enough to hold
the period three times and 24 words in all. So in every run at least 16 words stand
twice, one period apart. These 16-grams are indexed for each document, and every pair
of places that have the same one gives a lag at which a run may be. From there the
match is extended both ways. For each lag, how far the text is covered is remembered,
so no match is extended twice.

A stretch of very short period has the same 16-gram at most of its places. Of these
only those pairs are followed that are up to 32 words apart, and beyond that only
places where no equal 16-gram stands up to 16 words before.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm import words

LEAST_WORDS, LEAST_TIMES = 24, 3
# The match of a run with itself, one period later, has at least this many words.
_SEED = LEAST_WORDS * (LEAST_TIMES - 1) // LEAST_TIMES


def _next(grams: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each of ``places``, which one has the same 16-gram next; -1 if none has."""
    order = np.argsort(grams[places], kind="stable")
    same = grams[places[order[1:]]] == grams[places[order[:-1]]]
    out = np.full(len(places), -1)
    out[order[:-1][same]] = order[1:][same]
    return out


def _seeds(grams: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lags up to ``most`` at which 16-grams recur, and where; of neighbouring places only the first."""
    def pairs(places: np.ndarray, follow: np.ndarray, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        at = np.flatnonzero(follow >= 0)
        after = follow[at]
        while len(at):
            lags = places[after] - places[at]
            near = lags <= limit
            at, after, lags = at[near], after[near], lags[near]
            new = np.r_[True, (lags[1:] != lags[:-1]) | (places[at[1:]] != places[at[:-1]] + 1)][:len(at)]
            yield lags[new], places[at[new]]
            after = follow[after]
            at, after = at[after >= 0], after[after >= 0]

    every = np.arange(len(grams))
    follow = _next(grams, every)
    if not (follow >= 0).any():
        return
    yield from pairs(every, follow, min(most, 2 * _SEED))
    if most > 2 * _SEED:
        first = np.ones(len(grams), bool)
        close = (follow >= 0) & (follow - every <= _SEED)
        first[follow[close]] = False
        places = np.flatnonzero(first)
        yield from pairs(places, _next(grams, places), most)


def _reach(hashes: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on, in the direction of ``step``, are the same one lag later."""
    done, size = 0, 64
    left = len(hashes) - lag - at if step > 0 else at + 1
    while done < left:
        size = min(2 * size, left - done)
        low = at + done if step > 0 else at - done - size + 1
        differ = np.flatnonzero(hashes[low:low + size] != hashes[low + lag:low + lag + size])
        if len(differ):
            return done + int(differ[0] if step > 0 else size - 1 - differ[-1])
        done += size
    return done


def runs_of(hashes: np.ndarray, grams: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs, by start and period; ``grams`` are the hashes of its 16-grams."""
    found = list(_seeds(grams, len(hashes) // LEAST_TIMES))
    if not found:
        return []
    lags, places = map(np.concatenate, zip(*found))
    order = np.lexsort((places, lags))
    runs: dict[tuple[int, int], int] = {}
    lag_before = covered = 0
    for lag, at in zip(lags[order].tolist(), places[order].tolist()):
        if lag == lag_before and at < covered:
            continue
        start = at + 1 - _reach(hashes, at, lag, -1)
        lag_before, covered = lag, at + _reach(hashes, at, lag, 1)
        length = covered + lag - start
        if length >= max(LEAST_WORDS, LEAST_TIMES * lag):
            runs.setdefault((start, length), lag)  # a multiple of the period comes later
    return sorted((start, length, lag) for (start, length), lag in runs.items())


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}))
    for batch in batches:
        for piece in words.pieces(batch):
            hashed = words.hash_words(piece.column("text"))
            grams = words.window_hashes(hashed.hashes, _SEED)
            runs, texts = [], []
            for text, (low, high) in zip(piece.column("text"), itertools.pairwise(hashed.first.tolist())):
                own = runs_of(hashed.hashes[low:high], grams[low:high - _SEED + 1]) if high - low >= LEAST_WORDS else []
                found = text.as_buffer().to_pybytes().split() if text.is_valid else []
                if own:
                    dropped = np.zeros(len(found) + 1, np.int64)
                    for start, length, period in own:
                        dropped[start + period] += 1
                        dropped[start + length] -= 1
                    found = itertools.compress(found, (np.cumsum(dropped) == 0).tolist())
                runs.append([dict(zip(("start", "length", "period"), run)) for run in own])
                texts.append(b" ".join(found))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(runs, kind), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])


def find_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for every row of ``docs`` (``doc_id``, ``text``).

    Words are runs of characters other than white space, as they are. ``runs`` lists
    ``(start, length, period)`` in words, each with its smallest period and as long as
    it goes. ``collapsed`` has the text's words, joined by one space, without those
    that a run contains after its first period. Null and empty texts have no words
    and no runs; repeated rows give repeated results.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _find, "doc_id long, runs array<struct<start long, length long, period long>>, collapsed string")


def summarise_runs(found: DataFrame) -> DataFrame:
    """One row per document: the number of runs, the one that repeats most, and digests of all runs and of the collapsed text."""
    most = F.expr("""aggregate(runs, cast(null as struct<start long, length long, period long>), (best, run) ->
        if(best is null or run.length * best.period > best.length * run.period, run, best))""")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
