"""Credentials in texts.

One pass of an Aho-Corasick automaton over a text finds the keywords that every
kind of secret but one starts with; a regular expression is tried only there,
anchored to the hit. Long hexadecimal runs have no keyword: every eighth
character is looked at, since a run of 24 holds three such characters in a row.
Tokens that carry a checksum are reported only if it is right.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.tables import read

_ASSIGN = re.compile(
    r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"""
    r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"(AKIA[A-Z0-9]+)")
_CHECKED = re.compile(r"((?:gh[pousr]|npm)_[A-Za-z0-9]{36})(?![A-Za-z0-9])")
_HEX = re.compile(r"[0-9a-f]+")
_HEX_SAMPLES = re.compile(r"[0-9a-f]{3,}")
_STRIDE = 8

# kind, expression, fewest characters of its group
_RULES = {"assign": (_ASSIGN, 6), "access": (_ACCESS, 20), "checked": (_CHECKED, 40)}
_KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
KINDS = ("assign", "access", "hex", "checked")

_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def checksum(body: str) -> str:
    """The six characters that end a checksummed token: the CRC-32 of its body in base 62."""
    value, out = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = _BASE62[digit] + out
    return out


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, keywords in _KEYWORDS.items():
        for keyword in keywords:
            found.add_word(keyword, (kind, len(keyword) - 1))
    found.make_automaton()
    return found


def find_secrets(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """Sorted ``(start, kind's number, end)`` of every secret; per kind, leftmost and without overlaps."""
    low = text.lower()
    if len(low) != len(text):  # a few letters have longer lower-case forms
        low = text.translate(_LOWER)
    spans, done = [], dict.fromkeys(_RULES, 0)
    for last, (kind, back) in automaton.iter(low):
        start = last - back
        rule, least = _RULES[kind]
        if start < done[kind] or not (match := rule.match(text, start)):
            continue
        done[kind] = match.end()
        if len(value := match[1]) >= least and (kind != "checked" or checksum(value[4:34]) == value[34:]):
            spans.append((start, KINDS.index(kind), match.end()))
    end = 0
    for hit in _HEX_SAMPLES.finditer(text[::_STRIDE]):
        for start in range(hit.start() * _STRIDE, hit.end() * _STRIDE, _STRIDE):
            if start < end:
                continue
            end = _HEX.match(text, start).end()
            while start and text[start - 1] in "0123456789abcdef":
                start -= 1
            if end - start >= 24:
                spans.append((start, KINDS.index("hex"), end))
    return sorted(spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = _automaton()
    for batch in batches:
        found = [[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_secrets(text.as_py() or "", automaton)]
                 for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(found, pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})))],
            ["doc_id", "secrets"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, secrets)`` for every row of ``docs`` (``doc_id``, ``text``); null texts have none.

    ``secrets`` lists ``(kind, start, end)`` in characters, the end exclusive:
    ``assign`` (a value assigned to a credential's name), ``access`` (cloud access
    keys), ``hex`` (24 or more hexadecimal digits) and ``checked`` (tokens with a
    valid checksum).
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scan, "doc_id long, secrets array<struct<kind string, start long, end long>>")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets of every document."""
    def joined(spans: str) -> F.Column:
        return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    found = scan_secrets(read(spark, data_dir, "documents"))
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts[:3], F.sha2(joined("filter(secrets, s -> s.kind <> 'checked')"), 256).alias("base_sha256"),
                        joined("secrets").alias("spans"), counts[3])
