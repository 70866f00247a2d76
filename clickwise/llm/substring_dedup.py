"""Remove passages that an earlier document already has.

A passage counts when it is at least WINDOW words long. Any such passage, wherever it
starts, holds one whole piece of the grid that cuts the other document into pieces of
half a window. So the pieces of that grid are indexed, every rolling run of as many
words probes them, and windows around the hits are extended and compared exactly.
Windows next to each other make up the maximal repeats. Which document comes first is
decided by doc_id: the smallest keeps the passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm import blocks as B
from clickwise.llm import words

WINDOW = 50


def _short(keys: np.ndarray, parts: int) -> np.ndarray:
    """Part and the low 32 bits of each key: enough to find candidates within a part."""
    return (B.part_of(keys, parts).astype(np.uint64) << np.uint64(32)) | (keys & np.uint64(0xFFFFFFFF))


def _member(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    ordered = np.sort(among)
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _pieces(found: words.Words, size: int, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rolling pieces (short keys, positions) and which of them lie on the grid."""
    grams, at = words.ngrams_of_texts(found, size)
    begin = found.first[np.searchsorted(found.first, at, "right") - 1]
    return _short(grams, parts), at, (at - begin) % size == 0


def _candidate_windows(found: words.Words, shared: np.ndarray, window: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that hold a shared piece: their hashes and positions."""
    keys, at, grid = _pieces(found, window // 2, parts)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    hits = at[_member(keys, np.concatenate([shared, twice[_member(twice, keys[grid])]]))]
    reach = np.zeros(len(found.hashes) + 1, np.int64)
    np.add.at(reach, np.maximum(hits - (window - window // 2), 0), 1)
    np.add.at(reach, hits + 1, -1)
    grams, starts = words.ngrams_of_texts(found, window)
    near = np.cumsum(reach)[starts] > 0
    return grams[near], starts[near]


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text of every document.

    A word is removed if it lies in ``window`` consecutive words that also stand in a
    document with a smaller doc_id; all windows are judged on the input. Kept words are
    joined by one space. Null and blank texts have no words. Rows with equal ids do not
    remove each other's words; rows without id come last. ``window`` is 4 or more.
    """
    blocks, parts = B.in_blocks(docs)

    def probe(table: pa.Table) -> pa.Table:
        keys, _, grid = _pieces(words.scan_all(table.column("text")), window // 2, parts)
        # Sorted short keys are sorted by part.
        deal = lambda k: (k := np.unique(k), np.searchsorted(k >> np.uint64(32), np.arange(parts + 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(pa.array(cuts), pa.array(k.astype(np.uint32).view(np.int32))) for k, cuts in (deal(keys), deal(keys[grid]))]
        block = np.full(parts, table.column("block")[0].as_py(), np.int32)
        return pa.table([pa.array(block), pa.array(np.arange(parts, dtype=np.int32)), *lists], ["block", "part", "probes", "grid"])

    def meet(table: pa.Table) -> pa.Table:
        """Grid pieces that more than one block has, told to each of them."""
        probes, owner = B.flat(table, "probes"), B.repeated(table, "block", "probes")
        order = np.argsort(probes, kind="stable")
        probes, owner = probes[order], owner[order]
        both = np.zeros(len(probes), bool)
        both[1:] = probes[1:] == probes[:-1]
        both[:-1] |= both[1:]
        both &= _member(probes, B.flat(table, "grid"))
        return _told(owner[both], table.column("part")[0].as_py(), probes[both].astype(np.int64))

    def compare(docs: pa.Table, found: pa.Table) -> pa.Table:
        grams, _ = _candidate_windows(words.scan_all(docs.column("text")), _asked(found), window, parts)
        grams = np.unique(grams)
        grams = grams[B.by_part(grams, parts)]
        return B.deal(docs.column("block")[0].as_py() if docs.num_rows else -1, grams, parts, {"windows": grams.view(np.int64)})

    def earliest(table: pa.Table) -> pa.Table:
        """Windows that an earlier block has, told to the later ones."""
        grams, owner = B.flat(table, "windows"), B.repeated(table, "block", "windows")
        order = np.lexsort((owner, grams))
        grams, owner = grams[order], owner[order]
        later = np.zeros(len(grams), bool)
        later[1:] = grams[1:] == grams[:-1]
        return _told(owner[later], table.column("part")[0].as_py(), grams[later])

    def remove(docs: pa.Table, found: pa.Table) -> pa.Table:
        text = words.scan_all(docs.column("text"))
        earlier = found.filter(pa.compute.field("kind") == 1)
        grams, starts = _candidate_windows(text, _asked(found.filter(pa.compute.field("kind") == 0)), window, parts)
        ids = docs.column("doc_id").to_numpy()
        owner = ids[np.searchsorted(text.first, starts, "right") - 1]
        _, first, name = np.unique(grams, return_index=True, return_inverse=True)
        gone = (owner[first][name] < owner) | _member(grams.view(np.int64), B.flat(earlier, "keys"))
        reach = np.zeros(len(text.hashes) + 1, np.int64)
        np.add.at(reach, starts[gone], 1)
        np.add.at(reach, starts[gone] + window, -1)
        keep = np.cumsum(reach[:-1]) == 0
        count = np.diff(text.first)
        kept = np.diff(np.concatenate([[0], np.cumsum(keep)])[text.first])
        return pa.table({"doc_id": docs.column("doc_id"), "n_words": count, "n_removed": count - kept, "kept_text": words.join_words(text, keep)})

    told = "block int, part int, keys array<bigint>"
    pieces = blocks.groupBy("block").applyInArrow(probe, "block int, part int, probes array<int>, grid array<int>")
    shared = pieces.groupBy("part").applyInArrow(meet, told)
    windows = B.finish(blocks, shared, compare, "block int, part int, windows array<bigint>")
    earlier = windows.where(F.size("windows") > 0).groupBy("part").applyInArrow(earliest, told)
    answers = shared.withColumn("kind", F.lit(0)).union(earlier.withColumn("kind", F.lit(1)))
    kept = B.finish(blocks, answers, remove, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(B.LAST_ID)))


def _told(owner: np.ndarray, part: int, keys: np.ndarray) -> pa.Table:
    """One row per block with its keys."""
    order = np.argsort(owner, kind="stable")
    names, first = np.unique(owner[order], return_index=True)
    lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(owner)).astype(np.int32)), pa.array(keys[order]))
    return pa.table({"block": pa.array(names.astype(np.int32)), "part": pa.array(np.full(len(names), part, np.int32)), "keys": lists})


def _asked(found: pa.Table) -> np.ndarray:
    """Short keys again from part and low bits."""
    low = B.flat(found, "keys").astype(np.int64) & 0xFFFFFFFF
    return ((B.repeated(found, "part", "keys").astype(np.int64) << 32) | low).astype(np.uint64) if found.num_rows else np.zeros(0, np.uint64)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts and a digest of what is left of every document."""
    kept = remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
