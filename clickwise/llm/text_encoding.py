"""Encode texts as token ids of a byte-level BPE vocabulary, and decode them.

A text is cut into words (letters, digits or signs with at most one space before them,
English contractions, runs of blanks), and each distinct word of a slice of texts is
encoded once by the vocabulary's automaton (see ``token_automaton``). Vocabulary files are
those of the ``tokenizers`` library, and so are the ids.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm import words
from clickwise.llm.token_automaton import TokenAutomaton

SIGN, LETTER, DIGIT, BLANK = range(4)
# Characters that count as blank between words.
BLANKS = "\t\n\v\f\r \x85\xa0  -     　"
# What may follow an apostrophe to make a word of its own.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Distinct words whose tokens a task keeps at hand: some 30 MB.
KNOWN_WORDS = 500_000
# Tokens that are decoded together (one text may have more).
TOKENS_AT_ONCE = 1 << 17


@dataclass(frozen=True)
class Vocabulary:
    automaton: TokenAutomaton
    special: dict[bytes, int]  # strings that are one token wherever they stand


def byte_letters() -> dict[str, int]:
    """The printable character by which vocabulary files write each byte: bytes that print
    stand for themselves, the others are numbered from 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE file. Files with settings that change the result in ways not
    supported here are refused."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, added = content["model"], content["added_tokens"]
    split = content["pre_tokenizer"] or {}
    plain = {"dropout": None, "continuing_subword_prefix": None, "end_of_word_suffix": None, "ignore_merges": False}
    if model["type"] != "BPE" or any((model.get(k) or v) != v for k, v in plain.items()) or content["normalizer"]:
        raise ValueError("only plain byte-level BPE is supported")
    if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
        raise ValueError("only the byte-level word pattern without a space in front is supported")
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
        raise ValueError("added tokens that depend on their surroundings are not supported")
    letter = byte_letters()
    special = {t["content"].encode(): t["id"] for t in added}
    ids = {token: i for token, i in model["vocab"].items() if i not in special.values()}
    labels = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for token, i in ids.items():
        labels[i] = bytes(letter[c] for c in token)
    for label, i in special.items():
        labels[i] = label
    pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
    return Vocabulary(TokenAutomaton(labels, [(ids[u], ids[v], ids[u + v]) for u, v in pairs]), special)


@cache
def character_kinds() -> np.ndarray:
    """Sign, letter, digit or blank for every code point."""
    kinds = {"L": LETTER, "N": DIGIT}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x110000)), np.uint8, 0x110000)
    for match in re.finditer("(.)-(.)|(.)", BLANKS, re.DOTALL):
        first, last = (match[1], match[2]) if match[1] else (match[3], match[3])
        table[ord(first) : ord(last) + 1] = BLANK
    return table


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Characters of UTF-8 bytes, and the byte where each starts."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    value = data[at].astype(np.int32)
    for size, lead in ((2, 0xC0), (3, 0xE0), (4, 0xF0)):
        longer = np.flatnonzero(value >= lead) if size == 2 else longer[data[at[longer]] >= lead]
        if size == 2:
            value[longer] &= 0x3F
        value[longer] = (value[longer] << 6 | data[at[longer] + size - 1] & 0x3F) & ((1 << (5 * size + 1)) - 1)
    return value, at


def split_words(data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """First bytes of all words. No word crosses ``cuts``, byte positions that include
    the start of the data."""
    if not len(data):
        return np.zeros(0, np.int64)
    points, at = code_points(data)
    kind = character_kinds()[points]
    fresh = np.zeros(len(at) + 4, bool)
    fresh[np.searchsorted(at, cuts)] = True
    fresh[len(at) :] = True
    blank = np.append(kind == BLANK, True)
    before, new = np.append(SIGN, kind[:-1]), fresh[: len(at)]
    space_before = np.append(False, points[:-1] == 32)
    # A run of blanks leaves its last one to the word that follows.
    last_blank = blank[:-1] & ~blank[1:] & ~fresh[1 : len(at) + 1]
    begins = new | np.where(blank[:-1], (before != BLANK) | last_blank, (before != kind) & ~space_before)
    padded = np.append(points, [0, 0, 0])
    quote = np.flatnonzero((points == 39) & begins)
    for ending in CONTRACTIONS:
        here = np.ones(len(quote), bool)
        for k, letter in enumerate(ending, 1):
            here &= (padded[quote + k] == ord(letter)) & ~fresh[quote + k]
        begins[quote[here] + 1] = False
        after = quote[here] + len(ending) + 1
        begins[after[after < len(at)]] = True
    return at[begins]


class TextEncoder:
    """Encodes slices of texts, and remembers the words it has met (KNOWN_WORDS at most)."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first))) if longest_first else None
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._tokens = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self._offset, self._count = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode words that are not known yet; ``hashes`` ascend."""
        sizes = ends - starts
        local = np.cumsum(sizes)
        letters = data[np.repeat(starts - local + sizes, sizes) + np.arange(sizes.sum())]
        tokens, count = self.vocabulary.automaton.encode(letters, local - sizes, local)
        offset = len(self._tokens) + np.cumsum(count) - count
        place = np.searchsorted(self._hashes, hashes)
        self._hashes, self._offset, self._count = (
            np.insert(old, place, new) for old, new in ((self._hashes, hashes), (self._offset, offset), (self._count, count))
        )
        self._tokens = np.concatenate([self._tokens, tokens.astype(np.int32)])

    def _find_special(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Starts and ends of special strings that lie within one text."""
        found = [(m.start(), m.end()) for m in self._special.finditer(data.tobytes())] if self._special else []
        spans = np.array(found, np.int64).reshape(-1, 2).T
        return spans[:, np.searchsorted(bounds, spans[0], "right") == np.searchsorted(bounds, spans[1], "left")]

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of texts that lie one after the other, and their number in each text."""
        special = self._find_special(data, bounds)
        cuts = np.concatenate([bounds[:-1], *special])
        starts = split_words(data, cuts[cuts < len(data)])
        if special.size:
            inside = np.searchsorted(special[0], starts, "right") - 1
            starts = starts[(inside < 0) | (starts == special[0][inside]) | (starts >= special[1][inside])]
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes, first, which = np.unique(words.segment_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._hashes) + len(hashes) > KNOWN_WORDS:
            self._forget()
        new = ~np.isin(hashes, self._hashes, assume_unique=True)
        self._learn(hashes[new], data, starts[first[new]], ends[first[new]])
        known = np.searchsorted(self._hashes, hashes)
        offset, count, tokens = self._offset[known], self._count[known], self._tokens
        if special.size:
            ids = [self.vocabulary.special[data[a:b].tobytes()] for a, b in special.T]
            at = which[np.searchsorted(starts, special[0])]
            offset[at], count[at] = len(tokens) + np.arange(len(ids)), 1
            tokens = np.append(tokens, np.array(ids, np.int32))
        per_word = count[which]
        total = np.cumsum(per_word)
        ids = tokens[np.repeat(offset[which] - total + per_word, per_word) + np.arange(per_word.sum())]
        return ids, np.diff(np.append(0, total)[np.searchsorted(starts, bounds)])


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id and ``ids``, the tokens of every whole text. Null and empty texts have none;
    repeated rows are encoded each; other columns are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary)
        for batch in batches:
            data, bounds = words.text_bytes(batch.column(1))
            for a, b in words.slices(data, bounds):
                ids, count = encoder.encode(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(count)), pa.int32()), pa.array(ids, pa.int32()))
                yield pa.record_batch([batch.column(0).slice(a, b - a), lists], ["doc_id", "ids"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def token_bounds(ids: pa.Array) -> np.ndarray:
    """Number of tokens before each list, and in all."""
    return np.append(0, np.cumsum(np.nan_to_num(ids.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """All columns of ``encoded`` and ``text``, spelled by the arcs of its ``ids``. Bytes that
    are no UTF-8 become the replacement character; null ids give a null text."""

    def spell_some(ids: pa.Array) -> pa.Array:
        letters, ends = vocabulary.automaton.decode(ids.flatten().to_numpy(zero_copy_only=False))
        at = np.append(0, ends)[token_bounds(ids)]
        try:
            texts = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(at), pa.py_buffer(letters))
            texts.validate(full=True)
        except pa.ArrowInvalid:
            texts = pa.array([letters[a:b].tobytes().decode(errors="replace") for a, b in zip(at, at[1:])], pa.large_string())
        return pa.compute.if_else(ids.is_null(), None, texts).cast(pa.string())

    @F.arrow_udf("string")
    def spell(ids: pa.Array) -> pa.Array:
        parts = [spell_some(ids.slice(a, b - a)) for a, b in words.slices(None, token_bounds(ids), TOKENS_AT_ONCE)]
        return pa.concat_arrays([pa.array([], pa.string()), *parts])

    return encoded.withColumn("text", spell("ids"))


def encoded_documents(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from
    them. ``vocabulary`` is a file of the driver; by default the 50,000-word byte-level
    vocabulary in the folder that TOKENIZER_DIR names."""
    loaded = load_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    decoded = decode(encode(spark.read.parquet(f"{tables}/documents.parquet"), loaded), loaded)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
