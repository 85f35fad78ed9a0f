"""Operators on texts, each against a plain version, on rows made up for the tests."""

import collections
import hashlib
import itertools
import random
import re

import pytest

from quoteflow.llm import exact_copies, licenses, ngram_jaccard, pseudonyms, repeated_passages, secrets

SCHEMA = "doc_id long, text string, source string, n long, label string"


def _texts():
    """Invented words: copies, near copies, a shared passage, repeats, and odd rows."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeé", k=4)) for _ in range(400)]
    base = [rng.choices(vocabulary, k=k) for k in (3, 25, 60, 200, 900)]
    texts = [None, "", " \n\t ", "one", "Two words", "two  words"]
    texts += [" ".join(words) for words in base] * 2
    for words in base[2:]:
        for changes in (1, 3, 8):
            near = list(words)
            for at in rng.sample(range(len(near)), changes):
                near[at] = rng.choice(vocabulary)
            texts.append(" ".join(near))
    texts += [" ".join(base[1] + rng.choices(vocabulary, k=30)), " ".join(rng.choices(vocabulary, k=20) + base[1]), "same " * 50]
    rng.shuffle(texts)
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "s", 1, None) for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA)


def _by_id(docs):
    return {row.doc_id: row.text or "" for row in docs.collect()}


@pytest.mark.parametrize("size, num, den", [(4, 85, 100), (5, 4, 5)])
def test_links_equal_all_pairs(docs, size, num, den):
    sets = {}
    for doc, text in _by_id(docs).items():
        words = text.lower().split()
        sets[doc] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    root, links = {doc: doc for doc in sets}, collections.Counter()
    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and den * common >= num * len(sets[a] | sets[b]):
            links.update((a, b))
            low, high = sorted((root[a], root[b]))
            root = {doc: low if r == high else r for doc, r in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in ngram_jaccard.link_documents(docs, size, num, den).collect()}
    assert got == {doc: (len(s), root[doc], links[doc]) for doc, s in sets.items()}
    assert len(set(root.values())) < len(root) and max(links.values()) > 2


def test_links_of_repeated_rows(spark):
    words = [f"w{i}" for i in range(60)]
    near = [" ".join(words[:60 - i]) for i in range(3)]
    rows = [(1, near[0]), (1, near[0]), (2, near[1]), (3, near[2]), (None, near[0]), (4, "alone")]
    got = ngram_jaccard.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0, r.component_id, r.n_links) for r in got), key=str) == [
        (0, None, 0), (1, 1, 3), (1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 0)]


def test_links_in_a_crowd(spark):
    """Hundreds of texts share their rarest shingles, some of them linked only in steps."""
    rng = random.Random(9)
    base = [f"w{i}" for i in range(90)]
    texts = [" ".join(base[:rng.randrange(30, 91)] + rng.choices("xyz", k=rng.randrange(4))) for _ in range(400)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    sets = [frozenset(tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)) for t in texts]
    links, root = collections.Counter(), list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
            links.update((a, b))
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = {r.doc_id: (r.component_id, r.n_links) for r in ngram_jaccard.link_documents(table).collect()}
    assert got == {i: (root[i], links[i]) for i in range(len(sets))}


@pytest.mark.parametrize("tile", [5000, 20000])
def test_links_across_tiles(docs, monkeypatch, tile):
    whole = sorted(map(tuple, ngram_jaccard.link_documents(docs).collect()))
    monkeypatch.setattr(ngram_jaccard, "TILE_SHINGLES", tile)
    assert sorted(map(tuple, ngram_jaccard.link_documents(docs).collect())) == whole


def test_repeats_equal_a_single_pass(docs):
    seen, want = set(), {}
    for doc, text in sorted(_by_id(docs).items()):
        words = text.split()
        keep = [True] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                keep[at:at + 20] = [False] * 20
            seen.add(window)
        kept = " ".join(itertools.compress(words, keep))
        want[doc] = (len(words), keep.count(False), hashlib.sha256(kept.encode()).hexdigest())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages.cut_repeats(docs).collect()}
    assert got == want
    assert any(removed for _, removed, _ in want.values())


def test_repeated_row_of_a_shared_passage(spark):
    """The passage goes from the later document only."""
    passage = " ".join(f"w{i}" for i in range(25))
    rows = [(1, passage + " a"), (1, passage + " a"), (2, "b " + passage)]
    got = repeated_passages.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(1, 0), (1, 0), (2, 25)]


def test_added_columns_leave_others_alone(spark):
    table = spark.createDataFrame([(1, "2020-01-01", 7, 8, 9)] * 2, "doc_id long, text string, _digest long, _found long, _new long")
    assert [tuple(r) for r in exact_copies.drop_copies(table).collect()] == [(1, "2020-01-01", 7, 8, 9)]
    new = pseudonyms.pseudonymise(table, "k").first()
    assert tuple(new)[2:] == (7, 8, 9, 1) and new.text != "2020-01-01"


def test_copy_groups(spark, docs):
    groups = collections.defaultdict(list)
    for doc, text in _by_id(docs).items():
        groups[text].append(doc)
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_copies.copy_groups(docs).collect()}
    assert got == {(doc, max(own), len(own), doc == max(own), hashlib.sha256(text.encode()).hexdigest())
                   for text, own in groups.items() for doc in own}
    # a repeated row and null ids: one row of each text stays, with its other columns
    odd = spark.createDataFrame([(5, "a", "s", 1, None), (5, "a", "s", 1, None), (None, "a", "s", 2, None), (None, "b", "s", 3, "x"),
                                 (None, "b", "s", 3, "x")], SCHEMA)
    assert sorted(map(tuple, exact_copies.drop_copies(odd).collect()), key=str) == [(5, "a", "s", 1, None), (None, "b", "s", 3, "x")]


def test_secrets(spark):
    # every credential here is made up for the test
    body = "0123456789abcdefghijABCDEFGHIJ"
    checked = "ghp_" + body + secrets.checksum(body)
    hexes = "0123456789abcdef" * 2
    texts = [f"İx PassWord = 'abcdef' secret: ab token=abc.def/12 {hexes}z{hexes}", f"AKIA{'A1' * 8} AKIAshort {checked} {checked[:-1]}0x",
             "ghp_" + body + "AAAAAA", None, "", "a" * 23 + " " + "a" * 24, "api_key\": \"k-12345\" passwordtoken=zzzzzz"]
    rules = {"assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 6),
             "access": (re.compile("(AKIA[A-Z0-9]+)"), 20), "hex": (re.compile("([0-9a-f]+)"), 24)}
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.scan_secrets(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for doc, text in enumerate(texts):
        want = {(kind, m.start(), m.end()) for kind, (rule, least) in rules.items() for m in rule.finditer(text or "") if len(m[1]) >= least}
        assert {s for s in got[doc] if s[0] != "checked"} == want
    assert [s for own in got.values() for s in own if s[0] == "checked"] == [("checked", texts[1].index("ghp_"), texts[1].index("ghp_") + 40)]


def test_licenses(spark):
    part = " ".join(licenses.NOTICES["mit"].split()[5:40])
    texts = ["Under the MIT License, or the GNU General Public\nLicense; mit license", f"x y {part} z", "the of and to software", None, ""]
    rows = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert sorted(map(tuple, rows[0].phrases)) == [(2, "mit"), (6, "gpl"), (10, "mit")]
    size = len(licenses.split_words(licenses.NOTICES["mit"].encode()))
    assert [tuple(s) for s in rows[1].notices] == [("mit", 2, 37, 35 / size)]
    assert all(not rows[i].phrases and not rows[i].notices for i in (2, 3, 4)) and rows[3].n_words == 0


def test_every_part_of_a_notice_tells_its_licence(spark):
    """Complete notices and each of their halves carry their own label and no other."""
    parts = []
    for label, notice in licenses.NOTICES.items():
        own = notice.split()
        parts += [(label, " ".join(part)) for part in (own, own[:len(own) // 2], own[len(own) // 2:]) if len(part) >= 12]
    table = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(parts)], "doc_id long, text string")
    rows = {r.doc_id: r for r in licenses.scan_licenses(table, phrases={}).collect()}
    assert {i: {s.label for s in r.notices} for i, r in rows.items()} == {i: {label} for i, (label, _) in enumerate(parts)}
    assert all(rows[i].notices[0].share == 1 for i, (label, text) in enumerate(parts) if text == " ".join(licenses.NOTICES[label].split()))


def test_pseudonyms_keep_format_and_links(spark):
    # invented personal data
    values = ["4111111111111111", "4111-1111-1111-1111", "+1 (212) 555-0100", "10.20.30.40", "jane.doe7@mail.example.com", "1984-02-29",
              "1899-05-05", "2199-01-01", "9999-12-31", "0001-01-01"]
    texts = [f"a {v}, b {v}." for v in values] + ["4111111111111112 300.1.2.3 2023-02-30 1234", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, "it's a key").collect()}
    for i, value in enumerate(values):
        found = re.fullmatch(r"a (.+), b (.+)\.", got[i].text)
        assert found[1] == found[2] != value and got[i].n_pseudonyms == 2
        shape = lambda v: re.sub("[0-9]+" if "." in v and "@" not in v else "[0-9]", "0", re.sub("[a-z]", "a", v.split("@")[0]))
        assert shape(found[1]) == shape(value)
    assert [got[i].text for i in range(len(values), len(texts))] == texts[len(values):]
    other = pseudonyms.pseudonymise(docs, "another").where("doc_id = 0").first().text
    assert other != got[0].text


@pytest.mark.parametrize("run", [
    ngram_jaccard.link_documents, repeated_passages.cut_repeats, exact_copies.copy_groups, secrets.scan_secrets, licenses.scan_licenses,
    lambda docs: pseudonyms.pseudonymise(docs, "k")])
def test_empty_table(docs, run):
    assert run(docs.limit(0)).count() == 0
