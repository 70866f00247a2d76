"""Remove near-duplicate lines from a corpus, keeping one line of each group.

A line is the set of its character shingles. MinHash signatures, cut into bands, bring
similar lines together with high recall. Lines that share a band by chance get more with
every line of the corpus, and would chain most of it into one group, so candidates are brought
together a second time by longer bands, which unlike lines hardly ever share. What is left
is compared exactly; lines similar enough are linked, and distributed union-find turns
links into groups. The first line of a group (by doc_id, then line number) stays, all
others go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm import linking, words

SHINGLE = 8
BANDS = 10
ROWS = 4
# Least Jaccard similarity of linked lines, in percent. At 80 %, a band agrees with
# probability 0.8^4, and one of ten bands with 99.5 %.
SIMILARITY = 80
# Bands among candidates: 0.8^8 and forty bands give 99.9 % at 80 %, but 3 % at 40 %, where
# the first bands give 23 %.
CLOSE_BANDS = 40
CLOSE_ROWS = 8
# Bytes of text whose shingles are made together (one text may be longer).
LINE_SLICE = 1 << 18



def _odd_numbers(seed: int, n: int) -> np.ndarray:
    return (np.random.default_rng(seed).integers(0, 2**31, n, dtype=np.uint32) * np.uint32(2)) + np.uint32(1)


_TURNS, _CLOSE_TURNS = _odd_numbers(71, BANDS * ROWS), _odd_numbers(72, CLOSE_BANDS * CLOSE_ROWS)


def find_lines(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines that hold a word: start, end, text and number within the text."""
    breaks = np.flatnonzero(data == 10)
    starts = np.concatenate([bounds[:-1], breaks + 1])
    ends = np.concatenate([breaks, bounds[1:]])
    starts, ends = np.sort(starts), np.sort(ends)
    owner = np.searchsorted(bounds, starts, "right") - 1
    # A text that ends in a newline has a last, empty line that starts where the next text does.
    filled = np.concatenate([[0], np.cumsum(~np.isin(data, list(words.BLANKS)))])
    own = np.minimum(owner, len(bounds) - 2)
    kept = filled[ends] > filled[starts]
    number = np.searchsorted(breaks, starts) - np.searchsorted(breaks, bounds[:-1])[own]
    return starts[kept], ends[kept], own[kept], number[kept]


def shingles(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Character shingles of all lines (a shorter line is one shingle), and where each
    line's begin."""
    letters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first, last = np.searchsorted(letters, starts), np.searchsorted(letters, ends)
    count = np.maximum(last - first - SHINGLE + 1, 1)
    begin = np.cumsum(count) - count
    at = np.repeat(first - begin, count) + np.arange(count.sum())
    until = np.minimum(at + SHINGLE, np.repeat(last, count))
    return words.segment_hashes(data, letters[at], letters[until]), begin


def band_keys(found: np.ndarray, begin: np.ndarray, turns: np.ndarray, rows: int) -> np.ndarray:
    """MinHash bands of all lines, one row per line, from :func:`shingles`."""
    low = (found >> np.uint64(16)).astype(np.uint32)
    keys = np.zeros((len(turns) // rows, len(begin)), np.uint64)
    for k, turn in enumerate(turns):
        keys[k // rows] = words.mix(keys[k // rows] + np.minimum.reduceat(low * turn, begin) + np.uint64(k + 1))
    return keys.T


def line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, text_id, line, node and band keys of every line."""
    for batch in batches:
        data, bounds = words.text_bytes(batch.column(1))
        for a, b in words.slices(data, bounds, LINE_SLICE):
            part = data[bounds[a] : bounds[b]]
            starts, ends, owner, number = find_lines(part, bounds[a : b + 1] - bounds[a])
            if not len(starts):
                continue
            nodes = words.segment_hashes(part, starts, ends)
            keys = band_keys(*shingles(part, starts, ends), _TURNS, ROWS)
            at = pa.array(owner + a)
            yield pa.record_batch(
                [batch.column(0).take(at), batch.column(2).take(at), pa.array(number.astype(np.int32)), pa.array(nodes.view(np.int64)), linking.long_lists(keys.ravel(), np.full(len(starts), BANDS))],
                ["doc_id", "text_id", "line", "node", "keys"],
            )


def _read_sets(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    data, bounds = words.text_bytes(texts)
    sets: list[np.ndarray] = []
    for a, b in words.slices(data, bounds, LINE_SLICE):
        part, inner = data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]
        found, begin = shingles(part, inner[:-1], inner[1:])
        sets += [np.unique(s) for s in np.split(found, begin[1:])]
    return sets, words.segment_hashes(data, bounds[:-1], bounds[1:]).view(np.int64)


def split_groups(members: DataFrame) -> DataFrame:
    """``tile`` and ``text`` of candidates (``tile``, ``node``, ``text``) in smaller groups, by
    the longer bands. Lines that share none within their tile are left out."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = words.text_bytes(batch.column(2))
            tiles = words.mix(batch.column(0).to_numpy().view(np.uint64))
            for a, b in words.slices(data, bounds, LINE_SLICE):
                part, inner = data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]
                keys = band_keys(*shingles(part, inner[:-1], inner[1:]), _CLOSE_TURNS, CLOSE_ROWS)
                keys = words.mix(keys ^ tiles[a:b, None])
                yield pa.record_batch([batch.column(1).slice(a, b - a), linking.long_lists(keys.ravel(), np.full(b - a, CLOSE_BANDS))], ["node", "keys"])

    keys = members.select("tile", "node", "text").mapInArrow(keyed, "node bigint, keys array<bigint>")
    groups = linking.components(linking.shared_keys(linking.stored(keys, "line-bands"), "node", "keys"))
    return members.drop("tile").join(groups, "node").select(F.col("component").alias("tile"), "text")


def remove_lines(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """All columns of ``docs`` with repeated lines taken out of ``text``, and n_lines (lines
    with a word, before) and n_removed.

    Blank lines and texts without repeated lines stay as they are; null texts stay null.
    Rows without doc_id are returned unchanged and are not compared. Rows that repeat a
    doc_id keep the same lines. Input columns named n_lines or n_removed come back as
    n_lines_input and n_removed_input.
    """
    docs = linking.set_aside(docs, "n_lines", "n_removed")
    text = F.col("text").cast("string")
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("text_id")).where("doc_id is not null")
    lines = linking.stored(texts.mapInArrow(line_rows, "doc_id bigint, text_id bigint, line int, node bigint, keys array<bigint>"), "lines")
    groups = linking.components(linking.shared_keys(lines, "node", "keys"))
    chosen = lines.join(groups, "node").groupBy("node").agg(F.min(F.struct("doc_id", "line")).alias("at"), F.first("component").alias("tile"))
    wanted = chosen.groupBy("at.doc_id").agg(F.collect_list(F.struct("at.line", "tile", "node")).alias("wanted"))
    members = linking.join_known(texts, wanted.checkpoint(), "doc_id").select(F.split("text", "\n").alias("all"), F.explode("wanted").alias("w"))
    members = members.select("w.tile", "w.node", F.get("all", F.col("w.line")).alias("text")).where("text is not null").distinct()
    tiles = split_groups(linking.stored(members, "line-candidates"))
    links = linking.check_tiles(linking.stored(tiles, "line-tiles"), _read_sets, similarity, 100)
    linked = linking.components(links).withColumnRenamed("component", "linked")
    named = lines.drop("keys").join(linked, "node", "left").withColumn("linked", F.coalesce("linked", "node"))
    first = named.groupBy("linked").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n")).where("n > 1")
    gone = named.join(first, "linked").where(F.struct("doc_id", "line") != F.col("first"))
    # A doc_id may be repeated with another text, whose lines have other numbers.
    per_text = gone.groupBy("doc_id", F.col("text_id").alias("_text_id")).agg(F.collect_set("line").alias("_gone")).checkpoint()
    joined = linking.join_known(docs.withColumn("_text_id", F.xxhash64(text)), per_text, ["doc_id", "_text_id"], "left")
    joined = joined.withColumn("_lines", F.split(text, "\n"))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone"))
    cut = F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "\n")
    filled = F.size(F.filter("_lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    return joined.select(
        *(F.when(F.col("_gone").isNull(), text).otherwise(cut).alias(c) if c == "text" else F.col(c) for c in docs.columns),
        F.when(text.isNull(), 0).otherwise(filled).cast("long").alias("n_lines"),
        F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")).cast("long").alias("n_removed"),
    )


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Documents after near-duplicate lines are removed."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return remove_lines(docs)
