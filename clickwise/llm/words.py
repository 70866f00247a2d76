"""Words of Arrow text columns as NumPy arrays.

A word is a run of characters other than the ASCII blanks (space, tab, newline,
vertical tab, form feed, carriage return). Blanks are single bytes in UTF-8, so the
scan works on the column's bytes: no string is built, and a batch of texts costs a few
vector operations whatever the number of texts. Words are known by 64-bit hashes.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLANKS = b" \t\n\v\f\r"
# Texts are scanned in slices of about this many bytes, so that the work arrays
# (8 bytes per text byte) stay small and in cache.
SLICE_BYTES = 1 << 20


def give_back_freed_memory() -> None:
    """Have the C library return large freed arrays to the system at once. Python workers
    live on between tasks, and by default each keeps the most it ever used."""
    mallopt = getattr(ctypes.CDLL(None), "mallopt", None)
    if mallopt:  # glibc only
        trim_threshold, mmap_threshold = -1, -3
        mallopt(mmap_threshold, 4 << 20)
        mallopt(trim_threshold, 8 << 20)


give_back_freed_memory()

_RANDOM = np.random.default_rng(20_011)
_BYTE_HASH = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = int(_RANDOM.integers(2**40, 2**62)) * 8 + 3
_UP = np.arange(256, dtype=np.uint8)
_UP[ord("A") : ord("Z") + 1] += 32
_FOLDED_HASH = _BYTE_HASH[_UP]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(BLANKS)] = False


class Words(NamedTuple):
    """Words of consecutive texts; word w of text t has an index in first[t] .. first[t + 1] - 1."""

    hashes: np.ndarray  # one uint64 per word
    starts: np.ndarray  # byte position of each word in ``data``
    ends: np.ndarray
    first: np.ndarray  # number of words before each text, and in all
    data: np.ndarray  # the texts' bytes, one after the other
    bounds: np.ndarray  # byte position of each text, and of the end


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    steps = np.full(n, base % 2**64, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Powers:
    """Powers of an odd number and of its inverse modulo 2^64, grown when needed."""

    def __init__(self, base: int) -> None:
        self._bases = (base, pow(base, -1, 2**64))
        self._tables = (powers(base, 1), powers(base, 1))

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._tables[0]) < n:
            size = n if n > SLICE_BYTES else min(1 << (n - 1).bit_length(), SLICE_BYTES + 1)
            self._tables = tuple(powers(b, size) for b in self._bases)
        return self._tables[0][:n], self._tables[1][:n]


_BYTE_POWERS = Powers(_BASE)
_WORD_POWERS = Powers(int(_RANDOM.integers(2**40, 2**62)) * 8 + 5)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text starts; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def slices(data: np.ndarray | None, bounds: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes each (one text may be longer)."""
    start, n = 0, len(bounds) - 1
    while start < n:
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1)
        yield start, end
        start = end


def segment_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False
) -> np.ndarray:
    """A hash of each byte range; equal bytes give equal hashes. ``starts`` and ``ends``
    ascend. The work arrays cover SLICE_BYTES of the data at a time."""
    up, down = _BYTE_POWERS.upto(min(len(data), SLICE_BYTES) + 1)
    # Sums before each start and up to each end, and what turns their difference back to
    # the first power. Positions of a block are those after its first byte.
    before, until, turn = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint64), np.ones(len(starts), np.uint64)
    total, high, low = np.uint64(0), np.uint64(1), np.uint64(1)
    for block in range(0, len(data), SLICE_BYTES):
        part = data[block : block + SLICE_BYTES]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((_FOLDED_HASH if fold_case else _BYTE_HASH)[part] * up[: len(part)], out=sums[1:])
        if block:
            sums = sums * high + total
        opened = slice(*np.searchsorted(starts, (block, block + len(part)), "right"))
        closed = slice(*np.searchsorted(ends, (block, block + len(part)), "right"))
        before[opened], turn[opened] = sums[starts[opened] - block], down[starts[opened] - block] * low
        until[closed] = sums[ends[closed] - block]
        total = sums[-1]
        if block + len(part) < len(data):
            high, low = (np.uint64(int(x) * int(y[-1]) % 2**64) for x, y in ((high, up), (low, down)))
    return mix((until - before) * turn)


def scan(data: np.ndarray, bounds: np.ndarray, fold_case: bool = False) -> Words:
    """Find and hash the words of one slice of texts; ``fold_case`` lower-cases A-Z."""
    inside = _IS_WORD[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    firsts, lasts = bounds[:-1][bounds[:-1] < len(data)], bounds[1:][bounds[1:] > 0] - 1
    opens[firsts], closes[lasts] = inside[firsts], inside[lasts]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = segment_hashes(data, starts, ends, fold_case)
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds), data, bounds)


def scan_texts(texts: pa.Array, fold_case: bool = False) -> Iterator[tuple[int, int, Words]]:
    """Words of a text column, slice by slice: first text, end text, words."""
    data, bounds = text_bytes(texts)
    for a, b in slices(data, bounds):
        yield a, b, scan(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a], fold_case)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on; the last n - 1 positions have none."""
    count = max(0, len(words) - n + 1)
    up, down = _WORD_POWERS.upto(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:-1], out=sums[1:])
    return mix((sums[n:] - sums[:count]) * down[:count] + np.uint64(n)) if count else sums[:0]


def ngrams_of_texts(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """n-grams that lie within one text: their hashes and the index of their first word."""
    grams = ngram_hashes(words.hashes, n)
    inside = np.ones(len(words.hashes) + n, bool)
    for back in range(1, n):
        at = words.first[1:] - back
        inside[at[at >= 0]] = False
    at = np.flatnonzero(inside[: len(grams)])
    return grams[at], at


def scan_all(texts: pa.Array, fold_case: bool = False) -> Words:
    """Words of all texts of a bounded column at once."""
    data, bounds = text_bytes(texts)
    parts, words_before = [], 0
    for a, b in slices(data, bounds):
        found = scan(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a], fold_case)
        parts.append((found.hashes, found.starts + bounds[a], found.ends + bounds[a], found.first[:-1] + words_before))
        words_before += len(found.hashes)
    none = np.zeros(0, np.int64)
    hashes, starts, ends, first = (np.concatenate(x) for x in zip((none.astype(np.uint64), none, none, none), *parts))
    return Words(hashes, starts, ends, np.append(first, words_before), data, bounds)


def join_words(found: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words (a flag per word), joined by one space."""
    parts = [pa.array([], pa.string())]
    for a, b in slices(found.data, found.bounds):
        low, high, base = found.first[a], found.first[b], found.bounds[a]
        kept = np.flatnonzero(keep[low:high]) + low
        starts, ends = found.starts[kept] - base, found.ends[kept] - base
        cuts = np.searchsorted(kept, found.first[a : b + 1])
        last = np.zeros(len(kept), bool)
        last[cuts[1:][np.diff(cuts) > 0] - 1] = True
        sizes = ends - starts + ~last
        at = np.concatenate([[0], np.cumsum(sizes)])
        out = np.append(found.data[base : found.bounds[b]], np.uint8(32))[np.repeat(starts - at[:-1], sizes) + np.arange(at[-1])]
        out[at[1:][~last] - 1] = 32
        parts.append(pa.StringArray.from_buffers(b - a, pa.py_buffer(at[cuts].astype(np.int32)), pa.py_buffer(out)))
    return pa.concat_arrays(parts)
