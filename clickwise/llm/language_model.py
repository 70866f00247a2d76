"""Score documents with a stupid-backoff language model of the corpus itself.

The model is a set of n-gram count tables partitioned by n-gram hash. Documents send
their distinct n-grams with their counts, block by block; each part of the tables adds
up the counts from all blocks and returns the totals; the block then adds up the score
of each of its documents. A document's own words are taken out of the counts by which it
is scored, so that rare texts back off to shorter n-grams instead of quoting themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm import blocks as B
from clickwise.llm import words

ORDER = 3
BACKOFF = 0.4
# Bytes by which an n-gram is known within its part: with a few million n-grams in a
# part, two of them are alike in about one part of a hundred.
HASH_BYTES = 6
LOW = np.uint64(2 ** (8 * HASH_BYTES) - 1)
# Bytes of an n-gram's count in one block, and in the corpus.
COUNT_BYTES = 4
TOTAL_BYTES = 8


def _grams(found: words.Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    return (found.hashes, np.arange(len(found.hashes))) if n == 1 else words.ngrams_of_texts(found, n)


def _distinct(grams: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams by part and low bytes, the place of each occurrence among them,
    and counts."""
    cut = np.uint64(64 - 8 * HASH_BYTES)
    turned, at, counts = np.unique((grams << cut) | (grams >> (np.uint64(64) - cut)), return_inverse=True, return_counts=True)
    names = (turned >> cut) | (turned << (np.uint64(64) - cut))
    order = np.argsort(B.part_of(names, parts), kind="stable")
    place = np.empty(len(names), np.int64)
    place[order] = np.arange(len(names))
    return names[order], place[at], counts[order]


def _pack(values: np.ndarray, cuts: np.ndarray, width: int) -> pa.Array:
    """The low bytes of numbers, compressed to one binary value per run between cuts.

    Hashes (HASH_BYTES wide, each run sorted by them) are sent as steps from one to the
    next. All lowest bytes come first, then all second ones, so that the high bytes of
    steps and counts, nearly all zero, cost next to nothing."""
    runs = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        run = values[a:b].astype(np.uint64)
        if width == HASH_BYTES:
            run = np.diff(run & LOW, prepend=np.uint64(0))
        planes = run.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
        runs.append(int(b - a).to_bytes(4, "little") + pa.compress(planes, "zstd", asbytes=True) if a < b else b"")
    return pa.array(runs, pa.binary())


def _unpack(packed: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all runs, and where each run starts and the last one ends."""
    runs = packed.to_pylist()
    cuts = np.cumsum([0, *(int.from_bytes(run[:4], "little") for run in runs)])
    values = np.zeros((cuts[-1], 8), np.uint8)
    numbers = values.view(np.uint64).ravel()
    for run, a, b in zip(runs, cuts[:-1], cuts[1:]):
        if a < b:
            planes = pa.decompress(run[4:], int(b - a) * width, "zstd")
            values[a:b, :width] = np.frombuffer(planes, np.uint8).reshape(width, -1).T
            if width == HASH_BYTES:
                np.cumsum(numbers[a:b], out=numbers[a:b])
    return numbers, cuts


def word_scores(found: words.Words, counts: list[np.ndarray], total: int) -> np.ndarray:
    """Log score of every word. ``counts[n - 1]`` has, for each word, how often the n-gram
    that starts there occurs in other documents; -1 where none starts."""
    place = np.arange(len(found.hashes)) - np.repeat(found.first[:-1], np.diff(found.first))
    scores, longest = np.zeros(len(place)), np.minimum(place + 1, len(counts))
    open_ = np.ones(len(place), bool)
    for n in range(len(counts), 0, -1):
        at = np.flatnonzero(open_ & (longest >= n))
        seen = counts[n - 1][at - n + 1]
        context = counts[n - 2][at - n + 1] if n > 1 else np.full(len(at), max(total, 1))
        if n == 1:
            seen = np.maximum(seen, 1)  # an unknown word counts as one occurrence
        at, seen, context = at[seen > 0], seen[seen > 0], context[seen > 0]
        scores[at] = np.log(seen / context) + (longest[at] - n) * np.log(BACKOFF)
        open_[at] = False
    return scores


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """doc_id, n_words, log_score (natural logarithm, summed over words) and perplexity.

    Counts cover all words of all rows. Null and blank texts have no words, score 0 and
    null perplexity. A repeated row counts as another document.
    """
    blocks, parts = B.in_blocks(docs, order)
    names = [f"{kind}{n}" for n in range(1, order + 1) for kind in ("grams", "counts")]

    def send(table: pa.Table) -> pa.Table:
        found = words.scan_all(table.column("text"))
        rows = {"block": np.full(parts, table.column("block")[0].as_py(), np.int32), "part": np.arange(parts, dtype=np.int32)}
        for n in range(1, order + 1):
            grams, _, counts = _distinct(_grams(found, n)[0], parts)
            cuts = np.searchsorted(B.part_of(grams, parts), np.arange(parts + 1))
            rows |= {f"grams{n}": _pack(grams, cuts, HASH_BYTES), f"counts{n}": _pack(counts, cuts, COUNT_BYTES)}
        return pa.table(rows)

    def add_up(table: pa.Table) -> pa.Table:
        each = np.full(table.num_rows, _unpack(table.column("counts1"), COUNT_BYTES)[0].sum(), np.int64)
        out = {"part": table.column("part"), "block": table.column("block"), "words": each}
        for n in range(1, order + 1):
            counts, cuts = _unpack(table.column(f"counts{n}"), COUNT_BYTES)
            _, at = np.unique(_unpack(table.column(f"grams{n}"), HASH_BYTES)[0], return_inverse=True)
            out[f"totals{n}"] = _pack(np.bincount(at, counts)[at], cuts, TOTAL_BYTES)
        return pa.table(out)

    def score(docs: pa.Table, totals: pa.Table) -> pa.Table:
        found, totals = words.scan_all(docs.column("text")), totals.sort_by("part")
        owner = np.repeat(np.arange(docs.num_rows), np.diff(found.first)).astype(np.uint64)
        counts = []
        for n in range(1, order + 1):
            grams, at = _grams(found, n)
            _, place, _ = _distinct(grams, parts)
            _, own, times = np.unique(words.mix(grams + owner[at] * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True, return_counts=True)
            others = np.full(len(found.hashes), -1, np.int64)
            others[at] = _unpack(totals.column(f"totals{n}"), TOTAL_BYTES)[0].astype(np.int64)[place] - times[own]
            counts.append(others)
        size = np.diff(found.first)
        total = int(totals.column("words").to_numpy().sum())
        sums = np.bincount(owner.astype(np.int64), word_scores(found, counts, total), docs.num_rows)
        return pa.table({"doc_id": docs.column("doc_id"), "n_words": size, "log_score": sums})

    sent = blocks.groupBy("block").applyInArrow(send, "block int, part int, " + ", ".join(f"{name} binary" for name in names))
    lists = ", ".join(f"totals{n} binary" for n in range(1, order + 1))
    told = sent.groupBy("part").applyInArrow(add_up, f"part int, block int, words bigint, {lists}")
    scored = B.finish(blocks, told, score, "doc_id bigint, n_words bigint, log_score double")
    return scored.select(
        F.nullif("doc_id", F.lit(B.LAST_ID)).alias("doc_id"), "n_words", "log_score",
        F.when(F.col("n_words") > 0, F.exp(-F.col("log_score") / F.col("n_words"))).alias("perplexity"),
    )


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model score of every document under the rest of the corpus."""
    return score_documents(spark.read.parquet(f"{tables}/documents.parquet"))
