"""Vectorised words and word hashes of Arrow text batches.

Texts are handled as UTF-8 bytes. The word separators used here are ASCII, so
cutting bytes gives the same words as cutting characters. Hashes are 64-bit and
the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are hashed in pieces of about this many bytes, which bounds the scratch memory.
PIECE_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_CODES = _CODES.copy()
_FOLDED_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

# True for the bytes of words that white space separates.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False


class Words(NamedTuple):
    """Words of a batch; the words of text ``i`` are ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Order-sensitive hash of two hashes."""
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + right)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive hashes (also across texts), built by doubling."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    if size == 1:
        return hashes
    left = window_hashes(hashes, (size + 1) // 2)
    right = left if size % 2 == 0 else window_hashes(hashes, size // 2)
    n, half = len(hashes) - size + 1, (size + 1) // 2
    return pair_hash(left[:n], right[half:half + n])


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, PIECE_BYTES)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and each text's bounds in them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def hash_words(texts: pa.Array, fold_case: bool = False, in_word: np.ndarray = NOT_SPACE) -> Words:
    """Hash every word; ``fold_case`` treats A-Z as a-z, ``in_word`` marks the bytes words consist of."""
    data, bounds = text_bytes(texts)
    inside = in_word[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    begins = bounds[:-1][bounds[:-1] < len(data)]
    opens[begins] = inside[begins]  # a word never runs on into the next text
    closes[begins[begins > 0] - 1] = inside[begins[begins > 0] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    codes = _FOLDED_CODES if fold_case else _CODES
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + PIECE_BYTES)))
        high = ends[j - 1]
        power, inverse = _power_tables(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * power[:high - low], out=sums[1:])
        at = starts[i:j] - low
        out[i:j] = (sums[ends[i:j] - low] - sums[at]) * inverse[at]
        i = j
    return Words(mix(out), np.searchsorted(starts, bounds))


def pieces(batch: pa.RecordBatch, column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges of about ``size`` text bytes; a longer text stands alone."""
    _, bounds = text_bytes(batch.column(column))
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + size, side="right")) - 1)
        yield batch.slice(i, j - i)
        i = j
