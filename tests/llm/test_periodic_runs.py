"""Runs of repeated words against a search that looks at every pair of words."""

import random

import numpy as np
import pytest

from clickwise.llm import periodic_runs


def plain_runs(words):
    """Runs as (start, length, period), found period by period."""
    least = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i > start and i + p - start >= max(12, 2 * p):
                least.setdefault((start, i + p - start), p)
            i += i == start
    return sorted((s, n, p) for (s, n), p in least.items())


def made_words(rng):
    """Made-up words from few or many kinds, with stretches made periodic."""
    n, kinds = rng.choice([0, 1, 11, 12, 13, 24, 40, 80, 150]), rng.choice([1, 2, 3, 20])
    words = [str(rng.randrange(kinds)) for _ in range(n)]
    for _ in range(rng.choice([0, 1, 2]) if n > 10 else 0):
        start = rng.randrange(n - 3)
        period, end = rng.randint(1, (n - start) // 2), rng.randint(start + 1, n)
        for i in range(start + period, end):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("pairs", [7, 1 << 20])
def test_runs_match_plain_search(monkeypatch, pairs):
    monkeypatch.setattr(periodic_runs, "PAIRS", pairs)
    rng = random.Random(5)
    for _ in range(60):
        texts = [made_words(rng) for _ in range(rng.choice([1, 2, 20]))]
        names = np.array([int(w) for t in texts for w in t], np.uint64)
        found = periodic_runs.find_runs(names, np.append(0, np.cumsum([len(t) for t in texts])))
        assert [tuple(r) for r in found.tolist()] == [(k, *run) for k, t in enumerate(texts) for run in plain_runs(t)]


def test_documents(documents):
    rng = random.Random(8)
    texts = {i: " ".join(made_words(rng)) for i in range(60)} | {100: None, 101: "", 102: " \n", 103: "ab " * 60_000, 104: "x" * 200_000}
    rows = {r.doc_id: r for r in periodic_runs.collapse_runs(documents(list(texts.items())).withColumnRenamed("lang", "runs")).collect()}
    assert set(rows) == set(texts)
    for i, text in texts.items():
        if i == 103:
            assert [tuple(r) for r in rows[i].runs] == [(0, 60_000, 1)] and rows[i].collapsed == "ab"
            continue
        words = (text or "").split()
        runs = plain_runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in rows[i].runs] == runs
        assert rows[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_no_rows(documents):
    assert periodic_runs.collapse_runs(documents([])).count() == 0
