"""Quality selection, source mixing, packing and vector search, on rows made up for the tests."""

import collections
import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quoteflow.llm import packing, quality_sampling, source_mixing, vector_search


def test_quality_on_held_out_labels(spark):
    data = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    docs, labels = spark.read.parquet(data + "/documents.parquet"), spark.read.parquet(data + "/labels.parquet")
    drawn = {r.doc_id for r in quality_sampling.select_quality(docs, labels.where("doc_id % 2 = 0")).select("doc_id").collect()}
    rest = labels.where("doc_id % 2 = 1").collect()
    kept = {q: np.mean([r.doc_id in drawn for r in rest if r.quality == q]) for q in (0, 1)}
    assert kept[1] > 0.98 and kept[0] < 0.2


def test_quality_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None), (3, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert quality_sampling.select_quality(docs, labels).count() == 4
    assert quality_sampling.select_quality(docs.limit(0), labels).count() == 0


def test_draws_follow_the_weights(spark):
    """Over many seeds, each document is drawn as often as in draws one after the other, in proportion to the weights."""
    weights, k, seeds = [5.0, 3.0, 1.0, 0.7, 0.3], 2, 4000
    table = spark.createDataFrame([(s, i, float(np.log(w))) for s in range(seeds) for i, w in enumerate(weights)],
                                  "seed long, key long, log_weight double")
    drawn = collections.Counter()
    rows = quality_sampling.gumbel_draws(table.withColumn("id", F.col("key")).withColumn("key", F.struct("seed", "key")), 0).collect()
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r.seed, -r.draw)), key=lambda r: r.seed):
        drawn.update(r.id for r in itertools.islice(own, k))
    for i, w in enumerate(weights):
        first = w / 10
        second = sum(v / 10 * w / (10 - v) for j, v in enumerate(weights) if j != i)
        assert abs(drawn[i] / seeds - first - second) < 0.03


def test_no_source_is_a_block_off_its_target(spark):
    """Every block lies between its release and its deadline, and no source is off by a block while all have some left."""
    rng = random.Random(4)
    weights = {"big": 100.0} | {f"s{i}": rng.uniform(0.01, 2) for i in range(60)}
    rows = [(i, s, "x") for i, s in enumerate(s for s in weights for _ in range(4000 if s == "big" else 40))]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, source string, slot string")
    mixed = sorted(source_mixing.mix_sources(docs, weights).collect(), key=lambda r: r.position)
    assert collections.Counter(r.doc_id for r in mixed) == collections.Counter(r[0] for r in rows + rows[:1])
    assert len({r.position for r in mixed}) == len(mixed) and all(r.release <= r.slot < r.deadline for r in mixed)
    last = min(max(r.slot for r in mixed if r.source == s) for s in weights)
    done = collections.Counter()
    for slot, row in enumerate(mixed[:last]):
        assert row.slot == slot
        done[row.source] += 1
        for source, weight in weights.items():
            assert abs(done[source] - (slot + 1) * weight / sum(weights.values())) < 1
    assert last > 1000 and source_mixing.mix_sources(docs.limit(0)).count() == 0


def test_blocks_of_rows_and_no_source(spark):
    docs = spark.createDataFrame([(i, None if i % 3 else "a") for i in range(100)], "doc_id long, source string")
    mixed = source_mixing.mix_sources(docs, block_rows=8).orderBy("position").collect()
    assert sorted(r.doc_id for r in mixed) == list(range(100)) and len({r.position for r in mixed}) == 100
    assert all(len({r.source for r in own}) == 1 for _, own in itertools.groupby(mixed, key=lambda r: r.slot))


def test_packing(spark):
    rng = random.Random(3)
    texts = ["word " * n + "Ünïcode, it's 42!" for n in (rng.randrange(1, 1500) for _ in range(60))] + [None, "", "x " * 9000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = packing.default_tokenizer()
    tokenizer = packing.WordEncoder(path).tokenizer
    rows = packing.pack_documents(docs, path).collect()
    want = []
    for doc, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want += [(doc, i, at, len(ids[at:at + 4096]), zlib.crc32(ids[at:at + 4096].tobytes())) for i, at in enumerate(range(0, len(ids), 4096))]
    assert sorted(tuple(r[:5]) for r in rows) == want
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(own)])
        assert [at for at, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= 4096
    assert len(sequences) <= -(-sum(r.length for r in rows) // 4096) + 1
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_two_pieces_replace_the_smallest():
    # 10 takes 6 and 3; 2 + 2 fill the gap of 1 that 3 leaves
    plan = packing.plan_sequences({6: 1, 3: 1, 2: 2}, sequence=10)
    assert plan[6] == [(0, 0, 1, 0)] and plan[2] == [(0, 0, 2, 6)] and plan[3][0][1] == 1


def test_vector_search(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-9, 9, (300, 6)).astype(float)
    vectors[100:140] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (None, [9.0] * 6)]
    found = collections.defaultdict(list)
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    for r in vector_search.top_products(table, "vec_id % 20 = 0", 7).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    for query in range(0, 300, 20):
        scores = [(i, int(vectors[i] @ vectors[query])) for i in range(300) if i != query]
        assert found[query] == sorted(scores, key=lambda x: (-x[1], x[0]))[:7]
    assert len(found) == 15 and vector_search.top_products(table.limit(0), "true", 7).count() == 0


def test_repeated_and_uneven_vectors(spark):
    rows = [(1, [1.0, 2.0])] * 2 + [(i, [float(i), 1.0]) for i in range(2, 9)]
    found = vector_search.top_products(spark.createDataFrame(rows, "vec_id long, vector array<double>"), "vec_id = 1", 3).collect()
    assert sorted((r.rank, r.vec_id) for r in found) == [(1, 8), (1, 8), (2, 7), (2, 7), (3, 6), (3, 6)]
    with pytest.raises(Exception, match="same number of components"):
        vector_search.top_products(spark.createDataFrame([*rows, (9, [1.0])], "vec_id long, vector array<double>"), "true", 3).collect()


def test_near_copy_leaves_other_text_of_its_id(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(words)), (2, " ".join(words[1:])), (2, "another text"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[2], rows[3]], key=str)


def test_mix_keeps_a_column_named_position(spark):
    rows = [(i, "w", "ab"[i % 2], -i) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, position long")
    assert sorted(map(tuple, corpus_pipeline.mix_sources(spark, docs, "").collect())) == rows
    assert corpus_pipeline.pack_sequences(spark, docs, "").count() == 20


def test_packed_sequences_follow_the_mix(spark):
    rows = [(i, "word " * 1000, "big" if i < 150 else "small") for i in range(180)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    packed = corpus_pipeline.pack_sequences(spark, docs, "").orderBy("sequence_id", "offset").collect()
    mixed = source_mixing.mix_sources(docs).orderBy("position").collect()
    assert [r.doc_id for r in packed] == [r.doc_id for r in mixed]
    assert {r.sequence_id for r in packed} == set(range(45))


def test_pipeline(spark):
    data = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    docs = spark.read.parquet(data + "/documents.parquet")
    packed = corpus_pipeline.run(spark, data)
    ids = {r.doc_id for r in packed.select("doc_id").collect()}
    assert 0 < len(ids) < docs.count() and packed.columns[-2:] == ["sequence_id", "offset"]
