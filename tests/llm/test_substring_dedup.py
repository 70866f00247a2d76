"""Repeated passages against a plain count of all windows."""

import random
import re

from clickwise.llm import blocks, substring_dedup


def brute_force(rows, window):
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first, result = {}, {}
    for i in sorted(split):
        words, gone = split[i], set()
        own = [tuple(words[k : k + window]) for k in range(len(words) - window + 1)]
        for k, w in enumerate(own):
            if first.setdefault(w, i) < i:
                gone.update(range(k, k + window))
        result[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return result


def made_rows(seed, window):
    """Made-up texts that share passages of about a window's length."""
    rng = random.Random(seed)
    shared = [[f"s{p}-{k}" for k in range(3 * window)] for p in range(6)]
    rows = []
    for _ in range(60):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choices(["a", "b", "é", "d", "E"], k=rng.randint(0, window))
            passage = rng.choice(shared)
            start = rng.randrange(window)
            words += passage[start : start + window + rng.randint(-2, window)]
        rows.append("\t ".join(words))
    rows += [None, "", " \n", "x " * (3 * window), "x " * (3 * window), rows[0], rows[0]]
    return list(zip(rng.sample(range(5000), len(rows)), rows))


def check(df, rows, window):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substring_dedup.remove_repeats(df, window).collect()}
    assert got == brute_force(rows, window)


def test_matches_plain_count(documents):
    for window in (10, 50):
        rows = made_rows(window, window)
        check(documents(rows), rows, window)


def test_many_blocks(documents, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 3_000)
    rows = made_rows(4, 11)
    check(documents(rows), rows, 11)


def test_odd_rows(documents):
    assert substring_dedup.remove_repeats(documents([])).count() == 0
    text = "one two three four five six"
    rows = [(2, text), (2, text), (None, text), (5, text)]
    got = substring_dedup.remove_repeats(documents(rows), 4).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in got) == [("2", 0), ("2", 0), ("5", 6), ("None", 6)]
