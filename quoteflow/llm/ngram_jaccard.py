"""Exact similarity join of documents on their word n-grams.

Two documents are linked when the Jaccard similarity of their sets of distinct
word n-grams reaches a threshold. No link is missed and no pair of documents is
formed without cause:

1. Candidates. A counting sketch of fixed size puts all n-grams in one order, rare
   ones first. Linked sets share at least one of the first few in this order, as
   many as they can differ in and one more; these are the keys on which sets meet.
   Large sets, which have some n-gram in common with many others, meet on pairs of
   neighbours in this order instead. Sets that meet are compared as bitmaps of
   hashed elements, and those that may be linked form a group.
2. Tiles. A group is laid out by size and cut into tiles of bounded volume; only
   tiles whose sizes can reach the threshold are compared.
3. Comparison. In a tile, sets are compared as bitmaps again: the bits that one
   has and the other lacks bound their overlap from above. Every pair that
   passes is intersected exactly. A tile returns how many links each set has in
   it, and one link to each set's group there.

Equal sets are one set throughout, however many documents share it.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm import words
from quoteflow.llm.components import connected_components
from quoteflow.llm.tables import read, save

# Shingles that one side of a tile holds (8 bytes each); a single larger set stands alone.
TILE_SHINGLES = 1 << 22
# A set takes up the room of this many shingles more, which bounds the sets of a tile as well.
_SET_ROOM = 1 << 10
# Counters of the sketch that orders shingles by how common they are.
_COUNTERS = 1 << 18
# Sets of more shingles meet on pairs of them.
_LARGE = 512
# From this many sets of one key in a batch on, they form a group without being compared,
# and so do all sets of a key with more than _MEETING.
_CROWD, _MEETING = 64, 4096
# Bits of the filter that tells which texts have sets to compare.
_FILTER_BITS = 1 << 20


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingle hashes of every text that has words."""
    done = 0
    for piece in words.pieces(batch):
        hashed = words.hash_words(piece.column("text"), fold_case=True)
        grams = words.window_hashes(hashed.hashes, size)
        for row, (low, high) in enumerate(itertools.pairwise(hashed.first.tolist()), done):
            if high - low >= size:
                yield row, np.unique(grams[low:high - size + 1])
            elif high > low:
                whole = np.uint64(high - low)
                for h in hashed.hashes[low:high]:
                    whole = words.pair_hash(np.array([whole]), np.array([h]))[0]
                yield row, np.array([whole])
        done += piece.num_rows


def _set_id(grams: np.ndarray) -> int:
    """Fingerprint of a set and its size."""
    total = words.mix(grams ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64)
    return int(words.pair_hash(np.array([total]), np.array([len(grams)], np.uint64)).view(np.int64)[0])


def _bitmap(grams: np.ndarray) -> bytes:
    """One bit for every hashed element, in a width that grows with the set."""
    bits = np.zeros(max(64, 1 << (len(grams) - 1).bit_length()), bool)
    bits[grams & np.uint64(len(bits) - 1)] = True
    return np.packbits(bits).tobytes()


def _counter(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(65 - _COUNTERS.bit_length())).astype(np.int64)


def _describe(size: int):
    """Size, fingerprint and bitmap of every text's set; a task's last row has its counts of shingles."""
    names = ["doc_id", "text_id", "n_shingles", "set_id", "bitmap", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.zeros(_COUNTERS, np.int64)
        for batch in batches:
            counts, ids, maps = np.zeros(batch.num_rows, np.int64), [None] * batch.num_rows, [None] * batch.num_rows
            some, held = [], 0
            for row, grams in _sets(batch, size):
                counts[row], ids[row], maps[row] = len(grams), _set_id(grams), _bitmap(grams)
                some.append(grams)
                held += len(grams)
                if held > _COUNTERS:
                    common += np.bincount(_counter(np.concatenate(some)), minlength=_COUNTERS)
                    some, held = [], 0
            if some:
                common += np.bincount(_counter(np.concatenate(some)), minlength=_COUNTERS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_id"), pa.array(counts), pa.array(ids, pa.int64()),
                 pa.array(maps, pa.binary()), pa.nulls(batch.num_rows, pa.list_(pa.int64()))], names)
        if common.any():
            empty = [pa.nulls(1, kind) for kind in (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())]
            yield pa.RecordBatch.from_arrays([*empty, pa.array([common], pa.list_(pa.int64()))], names)
    return run


def _shingle_ranks(described: DataFrame) -> np.ndarray:
    """Place of every counter when they are ordered by their counts."""
    counts = described.where("counts is not null").select(F.posexplode("counts")).groupBy("pos").agg(F.sum("col").alias("n"))
    counts, every = counts.toPandas(), np.zeros(_COUNTERS, np.int64)  # one row for each counter
    every[counts["pos"]] = counts["n"]
    ranks = np.empty(_COUNTERS, np.uint32)
    ranks[np.argsort(every, kind="stable")] = np.arange(_COUNTERS)
    return ranks


def _emit_keys(size: int, num: int, den: int, ranks: np.ndarray):
    """Keys on which a set meets every set that can be linked with it.

    ``a`` and ``b`` lack ``da`` and ``db`` of each other's shingles. They share one of
    their first ``da + 1`` and ``db + 1`` in any order, and two neighbours of their first
    ``2 * da + db + 2`` and ``da + 2 * db + 2``, as each lacking one parts two at most.
    """
    rest = np.uint64(64 - (_COUNTERS.bit_length() - 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            keys, ids, held = [], [], 0
            for _, grams in _sets(batch, size):
                own = _set_id(grams)
                if own in seen:  # copies within a task meet here already
                    continue
                seen.add(own)
                placed = ranks[_counter(grams)].astype(np.uint64) << rest | grams & (np.uint64(1) << rest) - np.uint64(1)
                if len(grams) * num <= _LARGE * den:
                    count = len(grams) - -(-num * len(grams) // den) + 1
                    keys.append(np.partition(placed, count - 1)[:count])
                    ids.append(own)
                if len(grams) > _LARGE:
                    count = 2 * (den - num) * len(grams) // den + 2
                    first = np.sort(np.partition(placed, count - 1)[:count])
                    keys.append(words.pair_hash(first[:-1], first[1:]))
                    ids.append(own)
                held += len(keys[-1])
                if held > 1 << 19:
                    yield _key_batch(keys, ids)
                    keys, ids, held = [], [], 0
            if keys:
                yield _key_batch(keys, ids)
    return run


def _key_batch(keys: list[np.ndarray], ids: list[int]) -> pa.RecordBatch:
    """Rows ``(key, set_id)``. Where many sets have one key, only one of them goes on with it.

    The others follow it under a key of their own. A row without ``set_id`` says
    that all sets of a key belong together.
    """
    sets = np.repeat(np.array(ids, np.int64), [len(k) for k in keys])
    keys = np.concatenate(keys)
    order = np.argsort(keys, kind="stable")
    keys, sets = keys[order], sets[order]
    begins = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    crowds = begins[np.diff(np.r_[begins, len(keys)]) > _CROWD]
    marks = np.zeros(len(keys) + 3 * len(crowds), bool)
    if len(crowds):
        shared, first = keys[crowds], sets[crowds]
        own = words.pair_hash(shared, first.view(np.uint64))
        crowd = np.searchsorted(shared, keys)
        inside = shared[np.minimum(crowd, len(shared) - 1)] == keys
        keys = np.concatenate([np.where(inside, own[np.minimum(crowd, len(own) - 1)], keys), shared, shared, own])
        sets = np.concatenate([sets, first, first, first])
        marks[-2 * len(crowds):] = True
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(sets, mask=marks)], ["key", "set_id"])


def _meet(num: int, den: int):
    """Links between the sets of each key that may be similar enough, as few as hold them together.

    Rows come ordered by key, a row without set first, then by size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, together = None, None  # the rows of a key that may go on, and a key whose sets all belong together
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                maps = np.empty(batch.num_rows, object)
                maps[:] = batch.column("bitmap").to_pylist()
                new = (batch.column("key").to_numpy(), batch.column("set_id").fill_null(0).to_numpy(zero_copy_only=False),
                       batch.column("n").fill_null(0).to_numpy(zero_copy_only=False), maps)
                if not len(new[0]):
                    continue
                held = new if held is None else tuple(map(np.concatenate, zip(held, new)))
            if held is None or not len(held[0]):
                continue
            keys = held[0]
            cut = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1]))
            if len(keys) - cut > _MEETING:
                together, cut = keys[-1], len(keys)
            if not cut:
                continue
            a, b = _candidates(*(x[:cut] for x in held), num, den, together)
            # the last row of a crowded key stays, as its others follow
            held = tuple(x[cut - (cut == len(keys) and keys[-1] == together):] for x in held)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return run


def _candidates(keys, ids, n, maps, num, den, together) -> tuple[np.ndarray, np.ndarray]:
    begins = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[begins, len(keys)])
    ends = np.repeat(begins + sizes, sizes)
    free = np.repeat((n[begins] == 0) | (sizes > _MEETING) | (keys[begins] == together), sizes)
    root, at, found = np.arange(len(keys)), np.flatnonzero(n > 0), []
    widths = np.array([len(m or b"") for m in maps])
    for step in range(1, int(sizes.max(initial=0))):
        at = at[at + step < ends[at]]
        at = at[np.where(free[at], step == 1, n[at + step] * num <= n[at] * den)]
        if not len(at):
            break
        open_ = at[root[at] != root[at + step]]
        for width in np.unique(widths[open_]):
            own = open_[widths[open_] == width]
            for i in np.array_split(own, 1 + len(own) * int(width) // (1 << 24)):
                j = i + step
                left, right = _bits(maps[i], width), _bits(maps[j], width)
                lacks, extra = (np.bitwise_count(x & ~y).sum(axis=1, dtype=np.int64) for x, y in ((left, right), (right, left)))
                most = np.minimum(n[i] - lacks, n[j] - extra)
                may = (ids[i] == ids[j]) | free[i] | (most * (num + den) >= num * (n[i] + n[j]))
                i, j = i[may], j[may]
                found.append((ids[i], ids[j]))
                np.minimum.at(root, np.maximum(root[i], root[j]), np.minimum(root[i], root[j]))
        while (up := root[root]).tobytes() != root.tobytes():
            root = up
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    a, b = map(np.concatenate, zip(*found))
    return a[a != b], b[a != b]


def _bits(maps: np.ndarray, width: int) -> np.ndarray:
    """Bitmaps as rows of ``width`` bytes; a wider one is folded."""
    out = np.zeros((len(maps), width // 8), np.uint64)
    for row, own in zip(out, maps):
        for part in np.frombuffer(own, np.uint64).reshape(-1, width // 8):
            row |= part
    return out


def _shingles(size: int, wanted: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted[batch.column("place").to_numpy()]))
            for piece in itertools.batched((grams for _, grams in _sets(batch, size)), 512):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_id(g) for g in piece], pa.int64()), pa.array([g.tobytes() for g in piece], pa.binary())],
                    ["set_id", "shingles"])
    return run


def _link(num: int, den: int):
    """Compare the sets of one tile.

    Returns ``(a, b, n_links)`` for every set ``a`` that has links in it: a set ``b``
    that stands for all that are connected with it here, and the documents that
    share a set linked with ``a``.
    """

    def run(tile: pa.Table) -> pa.Table:
        ids, rows = np.unique(tile["set_id"].to_numpy(), return_index=True)  # a repeated row brings its set again
        order = np.argsort(tile["n"].to_numpy()[rows], kind="stable")
        ids, rows = ids[order], rows[order]
        right = tile["on_right"].to_numpy(zero_copy_only=False)[rows]
        copies = tile["copies"].to_numpy()[rows]
        inner = bool(tile["inner"][0].as_py())
        raw = tile["shingles"].combine_chunks() if isinstance(tile["shingles"], pa.ChunkedArray) else tile["shingles"]
        sets = [np.frombuffer(raw[int(i)].as_buffer(), np.uint64) for i in rows]
        n = np.array([len(s) for s in sets], np.int64)
        width = max(64, 1 << int(2 * n[-1] - 1).bit_length())
        if width * len(sets) > 1 << 30:  # beyond 128 MB, coarser bitmaps, which only pass more pairs
            width = max(64, 1 << ((1 << 30) // len(sets)).bit_length() - 1)
        maps = np.zeros((len(sets), width // 8), np.uint8)
        for i, s in enumerate(sets):
            bit = s & np.uint64(width - 1)
            np.bitwise_or.at(maps[i], bit >> np.uint64(3), np.uint8(1) << (bit & np.uint64(7)).astype(np.uint8))
        maps = maps.view(np.uint64)
        elements = np.unique(np.concatenate(sets))
        numbered = [np.searchsorted(elements, s).astype(np.int32) for s in sets]
        held = np.zeros(len(elements), np.uint8)  # 1 for the elements of the set that is compared
        group, n_links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
        for i in range(len(sets) - 1):
            end = int(np.searchsorted(n, n[i] * den // num, side="right"))
            others = np.arange(i + 1, end)
            if not inner:
                others = others[right[others] != right[i]]
            held[numbered[i]] = 1
            for some in np.array_split(others, max(1, len(others) * max(width, 64 * int(n[i])) >> 27)):
                both = n[i] + n[some]
                # |a and b| >= num / (num + den) * (|a| + |b|), against the bits that b lacks
                lacks = np.bitwise_count(maps[i] & ~maps[some]).sum(axis=1, dtype=np.int64)
                extra = np.bitwise_count(maps[some] & ~maps[i]).sum(axis=1, dtype=np.int64)
                most = np.minimum(n[i] - lacks, n[some] - extra)
                some = some[most * (num + den) >= num * both]
                if not len(some):
                    continue
                begins = np.cumsum(n[some]) - n[some]
                common = np.add.reduceat(held[np.concatenate([numbered[j] for j in some])], begins, dtype=np.int64)
                some = some[den * common >= num * (n[i] + n[some] - common)]
                n_links[i] += copies[some].sum()
                n_links[some] += copies[i]
                if (group[some] != group[i]).any():
                    group[np.isin(group, group[some])] = group[i]
            held[numbered[i]] = 0
        linked = np.flatnonzero(n_links)
        return pa.table({"a": ids[linked], "b": ids[group[linked]], "n_links": n_links[linked]})
    return run


def _tiles(sets: DataFrame, num: int, den: int) -> tuple[DataFrame, DataFrame]:
    """The side of a tile that every set is on, and the pairs of sides to compare.

    Sizes are cut into bands so narrow that links stay within a band or reach the
    next one. Small neighbouring bands share a side; a large band is spread over
    several.
    """
    band = F.floor(F.log("n") / math.log(den / num)) if num < den else F.col("n")
    sets = sets.withColumn("band", band.cast("long"))
    held = sets.groupBy("root", "band").agg(F.sum(F.col("n") + _SET_ROOM).alias("held"))
    before = Window.partitionBy("root").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    held = (held.withColumn("block", F.floor(F.coalesce(F.sum("held").over(before), F.lit(0)) / TILE_SHINGLES))
            .withColumn("slices", F.ceil(F.col("held") / TILE_SHINGLES)))
    side = (sets.join(held.drop("held"), ["root", "band"])
            .withColumn("side", F.struct("block", F.pmod(F.xxhash64("set_id"), "slices").alias("slice"))))
    sides = held.select("root", "band", "block", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    sides = (sides.groupBy("root", F.struct("block", "slice").alias("side"))
             .agg(F.min("band").alias("low"), F.max("band").alias("high")))
    a, b = (sides.select("root", *(F.col(c).alias(f"{c}_{x}") for c in ("side", "low", "high"))) for x in "ab")
    # log() may round a size into the neighbouring band, hence the 2
    pairs = a.join(b, "root").where("side_a <= side_b and low_b <= high_a + 2 and low_a <= high_b + 2")
    return side.select("root", "side", "set_id", "copies", "n"), pairs.select("root", "side_a", "side_b")


def link_documents(docs: DataFrame, size: int = 5, num: int = 4, den: int = 5) -> DataFrame:
    """``(doc_id, text_id, n_shingles, component_id, n_links)`` for every row of ``docs`` (``doc_id``, ``text``).

    Words are runs of characters other than white space, with A-Z as a-z; a text
    with fewer than ``size`` words has one shingle, all of it. Documents with a
    similarity of at least ``num / den`` (0.7 or more) are linked, and ``component_id`` is the
    smallest ``doc_id`` that links lead to, the document's own included. ``n_links``
    counts the other rows that a row is linked with, and ``text_id``, the xxhash64 of
    the text, tells rows of one ``doc_id`` apart. A null or empty text has no
    shingles and no links; a row without ``doc_id`` has no links and a null
    component. Repeated rows are returned as often as they come.
    """
    if 10 * num < 7 * den or num > den:
        raise ValueError("the similarity must lie between 0.7 and 1")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_id"))
    described = save(docs.mapInArrow(
        _describe(size), "doc_id long, text_id long, n_shingles long, set_id long, bitmap binary, counts array<long>"), "sets")
    members = described.where("counts is null")
    first = save(members.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_id"))).alias("first"), F.count("doc_id").alias("copies"),
        F.max("n_shingles").alias("n"), F.first("bitmap").alias("bitmap")).where("copies > 0"), "distinct-sets")

    keys = docs.where("doc_id is not null").select("text").mapInArrow(
        _emit_keys(size, num, den, _shingle_ranks(described)), "key long, set_id long")
    same = Window.partitionBy("key")
    low, high, every = (f("set_id").over(same) for f in (F.min, F.max, lambda c: F.bit_xor(F.xxhash64(c))))
    # the keys that the same sets have count as one
    met = keys.select("set_id", F.xxhash64(low, high, every).alias("key"), (low != high).alias("shared")).where("shared").distinct()
    met = met.join(first.select("set_id", "n", "bitmap"), "set_id", "left").select("key", "set_id", "n", "bitmap")
    met = met.repartition("key").sortWithinPartitions("key", F.asc_nulls_first("n"), "set_id")
    groups = connected_components(met.mapInArrow(_meet(num, den), "a long, b long"))

    # tiles follow from the sizes of sets; only then are shingles moved, of the sets that are in one
    grouped = save(groups.join(first, groups.node == first.set_id).select("root", "set_id", "first", "copies", "n"), "groups")
    side, pairs = _tiles(grouped, num, den)
    use = pairs.select("*", F.explode(F.array_distinct(F.array("side_a", "side_b"))).alias("side"))
    places = side.join(use, ["root", "side"]).select(
        "root", "side_a", "side_b", "set_id", "copies", "n", (F.col("side") == F.col("side_b")).alias("on_right"),
        F.expr("side_a = side_b").alias("inner"))

    def place(doc_id: str, text_id: str) -> F.Column:
        return F.pmod(F.xxhash64(doc_id, text_id), F.lit(_FILTER_BITS)).alias("place")

    wanted = np.zeros(_FILTER_BITS, bool)  # others than those wanted may pass, and find no tile
    wanted[grouped.select(place("first.doc_id", "first.text_id")).distinct().toPandas()["place"]] = True
    sets = docs.select(place("doc_id", "text_id"), "text").mapInArrow(_shingles(size, wanted), "set_id long, shingles binary")
    links = save(sets.join(places, "set_id").groupBy("root", "side_a", "side_b")
                 .applyInArrow(_link(num, den), "a long, b long, n_links long"), "links")
    linked = connected_components(links)
    counts = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("n_links").alias("n_links"))

    roots = first.join(linked, first.set_id == linked.node, "left").join(counts, "set_id", "left").select(
        "set_id", F.col("first.doc_id").alias("doc_id"), F.coalesce("root", "set_id").alias("root"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    least = roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (members.join(roots.join(least, "root").select("set_id", "component_id", "n_links"), "set_id", "left")
            .select("doc_id", "text_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id"), F.when(F.col("doc_id").isNotNull(), F.coalesce("n_links", F.lit(0)))
                    .otherwise(0).alias("n_links")))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents whose 4-word shingles overlap by at least 85 %, and each document's number of links."""
    return link_documents(read(spark, data_dir, "documents"), size=4, num=85, den=100).drop("text_id")
