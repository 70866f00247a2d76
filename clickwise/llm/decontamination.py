"""Find benchmark items in documents, edited copies included.

An item is found where some run of words in a document can be turned into it with few
word edits. Comparing every run with every item by edit distance is out of reach, so:

* Windows start at anchors: the longest words of each item, several more than the edits
  allowed can take away, so that some anchors are left in every copy that counts.
* From an anchor on, a window of the item's scale is embedded by a random walk that repeats
  or skips words (the CGK embedding): few edits become few differing positions. Each
  repetition hashes a few sampled positions; windows and items with equal hashes are
  candidates. The number of repetitions follows from a trial on edited items, so that
  the target recall is met.
* Candidates are verified by exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm import words

# Share of an item's words that may be edited.
MAX_EDITS = 0.2
# Shorter items are everyday phrases; finding one does not show a leak.
LEAST_WORDS = 8
RECALL = 0.98
SAMPLED = 2
MOST_REPETITIONS = 64
# Edited copies by which the recall is told; with 200, chance moves it by a hundredth.
TRIALS = 1_000
# Anchors of an item beyond those that the edits allowed could take away.
SPARE_ANCHORS = 4
# Items searched in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 20_000
_MARKS = np.zeros(256, bool)
_MARKS[list(b".,;:!?\"'()")] = True


class Items(NamedTuple):
    """Items of similar length, searched together."""

    ids: np.ndarray
    bounds: np.ndarray  # of each item in ``words``
    words: np.ndarray
    window: int  # words in which a match lies
    anchors: np.ndarray  # sorted hashes of the words at which windows start
    steps: np.ndarray  # repetition x sample: sampled steps of the walk
    keys: list[tuple[np.ndarray, np.ndarray]]  # per repetition: sorted hashes and their items


def folded_words(texts: pa.Array) -> Iterator[tuple[int, words.Words, np.ndarray]]:
    """Words without case (A-Z) and without a closing mark: first text, words, hashes."""
    for start, _, found in words.scan_texts(texts):
        closing = _MARKS[found.data[found.ends - 1]] & (found.ends - found.starts > 1)
        yield start, found, words.segment_hashes(found.data, found.starts, found.ends - closing, fold_case=True)


def walk(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, steps: np.ndarray, repetition: int) -> np.ndarray:
    """Hash of the words that a random walk from each start sees at the given steps."""
    at, keys = starts.copy(), np.zeros(len(starts), np.uint64)
    padded = np.append(hashes, np.uint64(0))
    for step in range(int(steps.max()) + 1):
        seen = padded[np.where(at < ends, at, len(hashes))]
        if step in steps:
            keys = words.mix(keys * np.uint64(31) + seen)
        turn = words.mix(np.array([step * 1009 + repetition * 1_000_003 + 7], np.uint64)) | np.uint64(1)
        at = at + ((seen * turn) >> np.uint64(63)).astype(np.int64)
    return keys


def edited(item: np.ndarray, edits: int, rng: np.random.Generator) -> np.ndarray:
    """A copy with so many random words replaced, removed or added."""
    copy = list(item)
    for kind in rng.integers(0, 3, edits):
        place = int(rng.integers(0, len(copy)))
        copy[place : place + (kind != 0)] = [] if kind == 1 else [np.uint64(rng.integers(1, 2**62))]
    return np.array(copy, np.uint64)


def contained(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def candidates(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, group: Items) -> np.ndarray:
    """Distinct (start, item) pairs with equal hashes in some repetition."""
    found = [np.zeros((0, 2), np.int64)]
    for repetition, (steps, (keys, owners)) in enumerate(zip(group.steps, group.keys)):
        own = walk(hashes, starts, ends, np.append(steps, 0), repetition)
        low, high = np.searchsorted(keys, own), np.searchsorted(keys, own, "right")
        count = high - low
        which = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        found.append(np.stack([np.repeat(starts, count), owners[which]], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def _group(ids: np.ndarray, items: list[np.ndarray], anchors: list[np.ndarray]) -> Items:
    """Index items of similar length, with as many repetitions as the recall needs."""
    bounds, flat = np.cumsum([0, *map(len, items)]), np.concatenate(items)
    window = max(len(x) + int(len(x) * MAX_EDITS) for x in items)
    starts = np.concatenate([b + a for b, a in zip(bounds, anchors)])
    owners = np.repeat(np.arange(len(items)), [len(a) for a in anchors])
    group = Items(ids, bounds, flat, window, np.unique(flat[starts]), np.zeros((0, SAMPLED), int), [])
    rng = np.random.default_rng(5)
    chosen = rng.integers(0, len(items), TRIALS)
    # In a document other words follow the copy, and late windows read them.
    copies = [np.append(edited(items[k], int(len(items[k]) * MAX_EDITS), rng), rng.integers(1, 2**62, window, np.uint64)) for k in chosen]
    copied, ends = np.concatenate(copies), np.cumsum([0, *map(len, copies)])
    tries = np.flatnonzero(contained(copied, group.anchors))
    copy = np.searchsorted(ends, tries, "right") - 1
    place = dict(zip(tries.tolist(), copy.tolist()))
    met: set[int] = set()
    for repetition in range(MOST_REPETITIONS):
        steps = np.random.default_rng(repetition).choice(np.arange(1, max(SAMPLED + 1, min(map(len, items)) // 2)), SAMPLED, replace=False)
        hashed = walk(flat, starts, bounds[1:][owners], np.append(steps, 0), repetition)
        order = np.argsort(hashed, kind="stable")
        key = (hashed[order], owners[order])
        group = group._replace(steps=np.concatenate([group.steps, steps[None]]), keys=[*group.keys, key])
        own = walk(copied, tries, ends[1:][copy], np.append(steps, 0), repetition)
        for start, found in zip(tries[contained(own, key[0])].tolist(), own[contained(own, key[0])]):
            if chosen[place[start]] in key[1][np.searchsorted(key[0], found) : np.searchsorted(key[0], found, "right")]:
                met.add(place[start])
        if len(met) >= RECALL * len(chosen):
            break
    return group


def prepare(ids: np.ndarray, items: list[np.ndarray], letters: list[np.ndarray]) -> tuple[np.ndarray, list[Items]]:
    """Anchor words of all items, and the items grouped by length. ``letters`` gives the
    length of each item's words."""
    groups: dict[int, list[int]] = {}
    for k, item in enumerate(items):
        if len(item) >= LEAST_WORDS:
            groups.setdefault(int(np.log(len(item)) / np.log(1.3)), []).append(k)
    anchors = [np.argsort(-n, kind="stable")[: int(len(n) * MAX_EDITS) + SPARE_ANCHORS] for n in letters]
    ready = [_group(ids[m], [items[k] for k in m], [anchors[k] for k in m]) for m in groups.values()]
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *(g.anchors for g in ready)])), ready


def least_edits(item: np.ndarray, text: np.ndarray) -> int:
    """Smallest edit distance between the item and any run of words in the text."""
    row, places = np.zeros(len(text) + 1, np.int64), np.arange(len(text) + 1)
    for k, word in enumerate(item):
        through = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.concatenate([[k + 1], through])
        row = np.minimum.accumulate(row - places) + places
    return int(row.min())


def search(texts: pa.Array, anchors: np.ndarray, groups: list[Items]) -> dict[tuple[int, int], tuple[int, int]]:
    """(text, item id) -> (edits, item's words) of every item found."""
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for first, found, hashes in folded_words(texts) if groups else ():
        starts = np.flatnonzero(contained(hashes, anchors))
        ends = found.first[np.searchsorted(found.first, starts, "right")]
        for group in groups:
            own = contained(hashes[starts], group.anchors)
            pairs = candidates(hashes, starts[own], ends[own], group)
            # Starts next to each other are verified together.
            pairs = pairs[np.lexsort((pairs[:, 0], pairs[:, 1]))]
            apart = (np.diff(pairs[:, 1]) != 0) | (np.diff(pairs[:, 0]) > group.window)
            for run in np.split(pairs, np.flatnonzero(apart) + 1) if len(pairs) else ():
                item = group.words[group.bounds[run[0, 1]] : group.bounds[run[0, 1] + 1]]
                for text in np.unique(np.searchsorted(found.first, run[:, 0], "right") - 1):
                    inside = run[(run[:, 0] >= found.first[text]) & (run[:, 0] < found.first[text + 1]), 0]
                    low = max(found.first[text], inside[0] - group.window)
                    edits = least_edits(item, hashes[low : min(found.first[text + 1], inside[-1] + 2 * group.window)])
                    key = (first + int(text), int(group.ids[run[0, 1]]))
                    if edits <= int(len(item) * MAX_EDITS):
                        best[key] = min(best.get(key, (edits, len(item))), (edits, len(item)))
    return best


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, edits and item_words for every document and item found in it.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. Null and empty texts match nothing, nor do items of fewer than LEAST_WORDS
    words. Repeated documents each give their rows; repeated items one row. Items are
    read ITEMS_PER_PASS at a time, so the part sent to tasks is bounded.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    documents = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def one_pass(k: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).orderBy("item_id", "text").toPandas()
        texts, letters = [], []
        for _, found, hashes in folded_words(pa.array(rows["text"].tolist(), pa.string())):
            cuts = found.first[1:-1]
            texts += np.split(hashes, cuts)
            letters += np.split(found.ends - found.starts, cuts)
        anchors, groups = prepare(rows.item_id.to_numpy(np.int64), texts, letters)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = search(batch.column(1), anchors, groups)
                at = pa.array([text for text, _ in hits], pa.int64())
                values = np.array([(item, *found) for (_, item), found in hits.items()], np.int64).reshape(-1, 3)
                yield pa.record_batch([batch.column(0).take(at), *map(pa.array, values.T.copy())], ["doc_id", "item_id", "edits", "item_words"])

        return documents.mapInArrow(find, "doc_id bigint, item_id bigint, edits bigint, item_words bigint")

    return reduce(DataFrame.union, map(one_pass, range(passes)))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and the number of edits."""
    return find_items(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
