"""Line dedup against all pairs of lines; language model against plain counts."""

import math
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from clickwise.llm import blocks, language_model, line_dedup, linking


def line_shingles(line, n=line_dedup.SHINGLE):
    return {line[i : i + n] for i in range(max(1, len(line) - n + 1))}


def made_lines(seed):
    """Made-up texts from edited copies of a few lines."""
    rng = random.Random(seed)
    originals = ["".join(rng.choices("abcdeé fgh", k=rng.choice([5, 40, 150, 300]))) for _ in range(25)]
    rows = []
    for _ in range(70):
        lines = []
        for _ in range(rng.randint(1, 6)):
            line = rng.choice(originals)
            at = rng.randrange(len(line))
            lines.append(rng.choice([line, line[:at] + rng.choice("xyz") + line[at + 1 :], "", " "]))
        rows.append("\n".join(lines))
    return list(zip(rng.sample(range(900), len(rows)), rows))


def test_repeated_lines_match_brute_force(documents):
    rows = made_lines(3) + [(1000, None), (1001, ""), (1002, "\n"), (1003, "only here, once"), (1004, "tail\n")]
    lines = [(i, k, x) for i, t in sorted(rows) for k, x in enumerate((t or "").split("\n")) if x.strip()]
    label, sets = list(range(len(lines))), [line_shingles(x) for _, _, x in lines]
    for i in range(len(lines)):
        for j in range(i):
            if label[i] != label[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if c == old else c for c in label]
    gone = {lines[i][:2] for i in range(len(lines)) if label[i] != i}
    got = {r.doc_id: r for r in line_dedup.remove_lines(documents(rows)).collect()}
    assert len(got) == len(rows)
    for doc, text in rows:
        left = None if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if (doc, k) not in gone)
        assert got[doc].text == left, doc
        assert got[doc].n_removed == sum(d == doc for d, _ in gone)
        assert got[doc].lang == "en"


def test_chance_likeness_does_not_chain_lines(documents, monkeypatch):
    # Made-up lines of few words: many are somewhat alike, few are near-duplicates.
    rng = random.Random(12)
    vocabulary = ["".join(rng.choices("abcdefghij", k=9)) for _ in range(20)]
    lines = [" ".join(rng.choices(vocabulary, k=8)) for _ in range(3000)]
    lines += [line + "!" for line in lines[:20]]
    groups = []
    compare = linking.check_tiles
    monkeypatch.setattr(linking, "check_tiles", lambda members, *a: groups.extend(r["count"] for r in members.groupBy("tile").count().collect()) or compare(members, *a))
    got = line_dedup.remove_lines(documents(list(enumerate(lines))))
    assert {r.doc_id for r in got.where("n_removed > 0").collect()} >= set(range(3000, 3020))
    assert max(groups) < 300


def test_lines_of_odd_tables(documents):
    assert line_dedup.remove_lines(documents([])).count() == 0
    rows = [(1, "same line here"), (1, "same line here"), (None, "same line here"), (2, "same line here")]
    got = sorted((str(r.doc_id), r.text) for r in line_dedup.remove_lines(documents(rows)).collect())
    assert got == [("1", "same line here"), ("1", "same line here"), ("2", ""), ("None", "same line here")]


def plain_score(words, others, total, order):
    score = 0.0
    for t in range(len(words)):
        longest, weight = min(order, t + 1), 1.0
        for n in range(longest, 0, -1):
            gram = tuple(words[t - n + 1 : t + 1])
            if others[gram] > 0 or n == 1:
                score += math.log(weight * max(others[gram], 1) / (others[gram[:-1]] if n > 1 else total))
                break
            weight *= language_model.BACKOFF
    return score


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_plain_counts(documents, monkeypatch, order):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2_000)
    rng = random.Random(order)
    rows = [(i, " ".join(rng.choices("a b c d e f g h".split(), weights=range(1, 9), k=rng.randint(0, 60)))) for i in range(120)] + [(500, None)]
    grams = lambda words: Counter(tuple(words[i : i + n]) for n in range(1, order + 1) for i in range(len(words) - n + 1))
    split = {i: re.findall(r"\S+", t or "") for i, t in rows}
    counts = sum((grams(w) for w in split.values()), Counter())
    total = sum(map(len, split.values()))
    got = {r.doc_id: r for r in language_model.score_documents(documents(rows), order).collect()}
    for i, words in split.items():
        own = grams(words)
        expected = plain_score(words, Counter({g: n - own[g] for g, n in counts.items()}), total, order)
        assert got[i].n_words == len(words) and math.isclose(got[i].log_score, expected, abs_tol=1e-6)


def test_longer_context_counts(documents):
    rows = [(1, "a b c"), (2, "x b c a b y"), (3, "a b c"), (4, "x b c")]
    got = {r.doc_id: r.log_score for r in language_model.score_documents(documents(rows)).collect()}
    # "a" 2 of 15 words, "b" after "a" 2 of 2, "c" after "a b" 1 of 2 (after "b" alone, 3 of 4)
    assert math.isclose(got[1], math.log(2 / 15) + math.log(2 / 2) + math.log(1 / 2), abs_tol=1e-6)


def test_no_documents(documents):
    assert language_model.score_documents(documents([])).count() == 0


def test_large_tiles_take_little_memory():
    rng = random.Random(4)
    texts = pa.array([" ".join(rng.choices(["some", "made", "up", "words"], k=40)) for _ in range(45_000)])
    tracemalloc.start()
    try:
        sets, nodes = line_dedup._read_sets(texts)
        assert len(sets) == len(nodes) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 20 * texts.nbytes
    finally:
        tracemalloc.stop()
