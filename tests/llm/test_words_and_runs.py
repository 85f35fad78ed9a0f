"""Token counts, spelling variants and periodic runs, each against a plain version, on rows made up for the tests."""

import collections
import itertools
import os
import random

import pytest

from quoteflow.llm import periodic_runs, spelling_variants, token_counts


def test_token_counts_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    texts = [None, "", " ", "a", "a  b ", "  two   words\n\tand more  ", "▁x ▁▁ y", "<s> </s> <unk>", "Ünïcode Ａ ﬁ 　 \x00 é",
             "word " * 9000, "x" * 3000, "naïve résumé 12345 don't"]
    rows = list(enumerate(texts)) + [(3, "a")]
    library = SentencePieceProcessor(model_file=token_counts.default_tokenizer())
    want = sorted((i, len((t or "").encode()), len(library.encode(t or ""))) for i, t in rows)
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, token_counts.count_tokens(table, token_counts.default_tokenizer()).collect())) == want
    assert token_counts.count_tokens(table.limit(0), token_counts.default_tokenizer()).count() == 0


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("parts", [None, (7, 20)])
def test_variants_equal_all_pairs(spark, monkeypatch, parts):
    if parts:
        monkeypatch.setattr(spelling_variants, "_BLOCK", parts[0])
        monkeypatch.setattr(spelling_variants, "_NEIGHBOURS", parts[1])
    rng = random.Random(11)
    found = {"".join(rng.choices("abcdeéÿ", k=rng.randrange(5, 8))) for _ in range(700)} | {"a" * 300, "a" * 301, "straße", "strasse"}
    counts = {word: rng.choice([3, 3, 4, 7, 20, 90]) for word in found} | {"stepaaaa": 3, "stepaaab": 7, "stepaabb": 20, "stepaabbb": 90}
    near = {a: sorted((b for b in counts if _near(a, b)), key=lambda b: (-counts[b], b)) for a in counts}
    form = {a: own[0] if own and counts[own[0]] >= 2 * counts[a] else None for a, own in near.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    got = spelling_variants.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {tuple(r) for r in got} == {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert len(got) == len(counts) and any(root(w) != (form[w] or w) for w in counts)


def test_counted_words(spark):
    texts = ["Éclair éclair ÉCLAIR-éclair tiny tiny tiny", "éclair Hello hello HELLO3hello", None, "", "hello×hello"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").selectExpr("*")
    found = rows.select(spelling_variants.letter_runs("text").alias("w")).selectExpr("explode(w) as word")
    assert {tuple(r) for r in spelling_variants.count_words(found).collect()} == {("éclair", 3), ("hello", 4)}
    empty = spelling_variants.group_variants(spelling_variants.count_words(found.limit(0)))
    assert empty.count() == 0


def _runs(found):
    """Every longest stretch of each period, without those whose period isn't the smallest."""
    runs = {}
    for period in range(1, len(found) // 3 + 1):
        at = 0
        while at < len(found) - period:
            end = at
            while end < len(found) - period and found[end] == found[end + period]:
                end += 1
            if end + period - at >= max(24, 3 * period):
                runs.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def test_runs_equal_all_periods(spark):
    rng = random.Random(13)
    a, b, c = (rng.choices("uvwxyz", k=17) for _ in range(3))
    texts = [None, "", " \n", "x " * 23, "x " * 24, "x " * 500, " ".join((a + b) * 2 + (a + c) * 2) * 1, " ".join(((a + b) * 2 + (a + c) * 2) * 4)]
    for _ in range(150):
        found = []
        while len(found) < rng.randrange(40, 600):
            part = rng.choices("abc", k=rng.choice([1, 2, 3, 5, 9, 16, 17, 31, 33, 40, 70]))
            found += (part * rng.randrange(1, 12))[:rng.randrange(1, 400)]
            if rng.random() < 0.3:
                found += found[-rng.randrange(1, 200):]
        texts.append(" ".join(found))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in periodic_runs.find_runs(table).collect()}
    for doc, text in enumerate(texts):
        found = (text or "").split()
        want = _runs(found)
        assert [tuple(r) for r in got[doc].runs] == want, doc
        drop = set(itertools.chain(*(range(s + p, s + n) for s, n, p in want)))
        assert got[doc].collapsed == " ".join(w for i, w in enumerate(found) if i not in drop)
    summary = {r.doc_id: r for r in periodic_runs.summarise_runs(periodic_runs.find_runs(table)).collect()}
    assert tuple(summary[5])[:6] == (5, 1, 0, 500, 1, 500000) and summary[0].start is None and summary[0].n_runs == 0
    assert periodic_runs.find_runs(table.limit(0)).count() == 0
