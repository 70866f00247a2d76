"""Blocks of documents that put questions about their n-grams to the whole corpus.

Documents are dealt into blocks of bounded size, each a range of doc_id. A block sends
its distinct keys to parts (each key has one part), a part sees that key's rows from all
blocks, at most one per block however often the key occurs, and sends its answers back.
Rows carry arrays of keys, so that the corpus' n-grams cross the network as packed
numbers and not as one row each.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise import session

# Text bytes of one block, unless a single document is longer.
BLOCK_BYTES = 6 << 20
# Keys that one part sees.
PART_KEYS = 3_000_000
LAST_ID = 2**63 - 1


def in_blocks(docs: DataFrame, keys_per_word: int = 1) -> tuple[DataFrame, int]:
    """(block, doc_id, text) rows and the number of parts for their keys. Smaller ids are
    in smaller blocks; equal ids share one. Rows without id come last."""
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    cuts = rows.approxQuantile("doc_id", [k / blocks for k in range(1, blocks)], 0.1 / blocks) if blocks > 1 else []
    splits = [-float("inf"), *sorted({*cuts, float(LAST_ID)}), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="_id", outputCol="_block").transform(rows.withColumn("_id", F.col("doc_id").cast("double")))
    parts = max(session.shuffle_partitions(docs.sparkSession), int(keys_per_word * size // 5 // PART_KEYS))
    return ranged.select(F.col("_block").cast("int").alias("block"), "doc_id", "text"), parts


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def deal(block: int, keys: np.ndarray, parts: int, columns: Mapping[str, np.ndarray]) -> pa.Table:
    """One row per part with the lists of its keys' values; ``keys`` are sorted by part."""
    cuts = np.searchsorted(part_of(keys, parts), np.arange(parts + 1)).astype(np.int32)
    lists = {name: pa.ListArray.from_arrays(pa.array(cuts), pa.array(values)) for name, values in columns.items()}
    return pa.table({"block": pa.array(np.full(parts, block, np.int32)), "part": pa.array(np.arange(parts, dtype=np.int32)), **lists})


def by_part(keys: np.ndarray, parts: int) -> np.ndarray:
    """Order of distinct keys by part, then key."""
    return np.lexsort((keys, part_of(keys, parts)))


def flat(table: pa.Table, column: str) -> np.ndarray:
    """All values of a list column."""
    return table.column(column).combine_chunks().flatten().to_numpy() if table.num_rows else np.zeros(0, np.int64)


def repeated(table: pa.Table, column: str, lists: str) -> np.ndarray:
    """A plain column's values, once for each value in the list column."""
    sizes = table.column(lists).combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    return np.repeat(table.column(column).to_numpy(), sizes)


def documents_of(table: pa.Table) -> pa.Table:
    return table.sort_by([("doc_id", "ascending")])


def finish(blocks: DataFrame, answers: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``work`` on each block's documents and the answers sent to it."""
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(lambda docs, found: work(documents_of(docs), found), schema)
