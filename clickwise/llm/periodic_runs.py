"""Find stretches of a text that repeat themselves, and keep their first turn.

A run is a stretch of words in which words ``period`` apart are equal, at least two
periods and MIN_LENGTH words long, that cannot be made longer. For each period, word pairs
on a grid so fine that no run slips through are tried (in all, about n log n for n words).
Where a pair and its neighbours agree, the run's ends follow from the longest common
extension to both sides. Extensions are looked up: only suffixes at positions of a
difference cover are sorted, since from any two positions a few steps lead to two sorted
ones, whose common length is a range minimum over the sorted order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm import words

MIN_LENGTH = 12
# Every difference modulo STEP is that of two of these positions.
STEP = 13
COVER = (0, 1, 3, 9)
# Grid pairs tried at once: some 100 MB of work arrays.
PAIRS = 1 << 20

_IN_COVER = np.isin(np.arange(STEP), COVER)
_A, _B, _K = np.indices((STEP, STEP, STEP))
# Steps from two positions (by remainder) to the next two that are both in the cover.
_AHEAD = np.argmax(_IN_COVER[(_A + _K) % STEP] & _IN_COVER[(_B + _K) % STEP], axis=2)


class Extensions:
    """How long the suffixes from two positions of ``names`` agree. The last name must
    occur nowhere else."""

    def __init__(self, names: np.ndarray) -> None:
        self.names = np.append(names, np.full(STEP, names.max() + 1))
        at = np.flatnonzero(_IN_COVER[np.arange(len(names)) % STEP])
        slot = np.full(len(names) + STEP, len(at))
        slot[at] = np.arange(len(at))
        columns = np.stack([self.names[at + k] for k in range(STEP)])
        order = np.lexsort(columns[::-1])
        rank = np.zeros(len(at) + 1, np.int64)  # the extra place stands for "past the end"
        rank[order] = 1 + np.append(0, np.cumsum((columns[:, order[1:]] != columns[:, order[:-1]]).any(axis=0)))
        # Doubling: a suffix is ordered by its first half, then by the half after it.
        ranks, jumps = [rank], [np.append(slot[np.minimum(at + STEP, len(names))], len(at))]
        while ranks[-1].max() < len(at):
            pair = ranks[-1] * (len(at) + 1) + ranks[-1][jumps[-1]]
            ranks.append(np.append(np.unique(pair[:-1], return_inverse=True)[1] + 1, 0))
            jumps.append(jumps[-1][jumps[-1]])
        order = np.argsort(ranks[-1][:-1])
        one, two, same = order[:-1], order[1:], np.zeros(max(len(at) - 1, 0), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            equal = (ranks[level][one] == ranks[level][two]) & (one < len(at)) & (two < len(at))
            same[equal] += STEP << level
            one, two = np.where(equal, jumps[level][one], one), np.where(equal, jumps[level][two], two)
        at = np.append(at, len(names))
        same += self._count(at[one], at[two], np.full(len(one), STEP))
        self.slot, self.rank = slot, ranks[-1] - 1
        self.least = [same]
        while 2 << (len(self.least) - 1) <= len(same):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _count(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal names from two positions on, ``most`` at most."""
        same, left = np.zeros(len(a), np.int64), np.arange(len(a))
        for k in range(STEP):
            left = left[(most[left] > k)]
            left = left[self.names[a[left] + k] == self.names[b[left] + k]]
            same[left] += 1
        return same

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        ahead = _AHEAD[a % STEP, b % STEP]
        same = self._count(a, b, ahead)
        on = np.flatnonzero(same == ahead)
        one, two = self.rank[self.slot[a[on] + ahead[on]]], self.rank[self.slot[b[on] + ahead[on]]]
        low, high = np.minimum(one, two), np.maximum(one, two)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            here = level == k
            table = self.least[k]
            same[on[here]] += np.minimum(table[low[here]], table[high[here] - (1 << k)])
        return same


def grid_pairs(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, position and period of the pairs to try, for texts of the given word counts.
    A run of period p holds at least max(p, MIN_LENGTH - p) pairs of equal words in a row,
    so that pairs this far apart meet each run."""
    periods = np.where(sizes >= MIN_LENGTH, sizes // 2, 0)
    ends = np.cumsum(periods)
    first = 0
    while first < (ends[-1] if len(ends) else 0):
        rows = np.arange(first, min(first + PAIRS, ends[-1]))
        text = np.searchsorted(ends, rows, "right")
        period = rows - ends[text] + periods[text] + 1
        apart = np.maximum(period, MIN_LENGTH - period)
        count = -((period - sizes[text]) // apart)
        total = np.cumsum(count)
        keep = max(1, int(np.searchsorted(total, PAIRS, "right")))
        text, period, apart, count, total = (x[:keep] for x in (text, period, apart, count, total))
        place = (np.arange(total[-1]) - np.repeat(total - count, count)) * np.repeat(apart, count)
        yield np.repeat(text, count), place, np.repeat(period, count)
        first += keep


def find_runs(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Runs of several texts: rows of text, start, length and period, in this order.
    ``first`` gives the number of words before each text, and in all."""
    sizes = np.diff(first)
    # Three more equal pairs must stand on one side, for there are six in a row.
    edge = np.concatenate([np.zeros(3, names.dtype), names, np.zeros(3, names.dtype)])
    found = [np.zeros((3, 0), np.int64)]
    for text, place, period in grid_pairs(sizes):
        at = first[text] + place
        on = np.flatnonzero(names[at] == names[at + period])
        text, place, period, at = text[on], place[on], period[on], at[on] + 3
        after, before = np.ones(len(on), bool), np.ones(len(on), bool)
        for k in (1, 2, 3):
            after &= edge[at + k] == edge[at + k + period]
            before &= edge[at - k] == edge[at - k + period]
        found.append(np.stack([text, place, period])[:, after | before])
    text, place, period = np.concatenate(found, axis=1)
    if not len(text):
        return np.zeros((0, 4), np.int64)
    # Only texts with such pairs are laid out anew, each between two names of its own.
    texts, which = np.unique(text, return_inverse=True)
    begin = np.append(0, np.cumsum(sizes[texts] + 1)) + 1
    laid = np.zeros(begin[-1], np.int64)
    kept = np.repeat(first[texts] - begin[:-1], sizes[texts]) + (spots := np.delete(np.arange(len(laid)), begin - 1))
    laid[spots] = np.unique(names[kept], return_inverse=True)[1]
    laid[begin - 1] = len(laid) + np.arange(len(begin))
    forward, backward = Extensions(laid), Extensions(laid[::-1].copy())
    at = begin[which] + place
    runs = []
    for a in range(0, len(at), PAIRS):
        i, p = at[a : a + PAIRS], period[a : a + PAIRS]
        after = forward.common(i, i + p)
        before = backward.common(len(laid) - i, len(laid) - i - p)
        runs.append(np.stack([text[a : a + PAIRS], place[a : a + PAIRS] - before, p + before + after, p]))
    text, start, length, period = np.concatenate(runs, axis=1)
    on = length >= np.maximum(MIN_LENGTH, 2 * period)
    text, start, length, period = text[on], start[on], length[on], period[on]
    # A run also shows under multiples of its period; the smallest one names it.
    order = np.lexsort((period, length, start, text))
    rows = np.stack([text, start, length, period], axis=1)[order]
    new = np.append(True, (rows[1:, :3] != rows[:-1, :3]).any(axis=1))[: len(rows)]
    rows = rows[new]
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def repeated_words(runs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which words stand in a run after its first period."""
    change = np.zeros(first[-1] + 1, np.int64)
    start = first[runs[:, 0]] + runs[:, 1]
    np.add.at(change, start + runs[:, 3], 1)
    np.add.at(change, start + runs[:, 2], -1)
    return np.cumsum(change[:-1]) > 0


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, ``runs`` (an array of start, length and period in words, by start and then
    period) and ``collapsed``: the words that no run repeats, joined by one space.

    Whole texts are read, however long. Null and empty texts have no runs and an empty
    ``collapsed``; repeated rows are treated each; other columns are left out."""
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, found in words.scan_texts(batch.column(1)):
                runs = find_runs(found.hashes, found.first)
                cuts = np.searchsorted(runs[:, 0], np.arange(b - a + 1))
                spans = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], fields=list(run))
                kept = words.join_words(found, ~repeated_words(runs, found.first))
                yield pa.record_batch(
                    [batch.column(0).slice(a, b - a), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), spans), kept],
                    ["doc_id", "runs", "collapsed"],
                )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(find, schema)
