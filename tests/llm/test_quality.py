"""Rule filter against a plain Python count; classifier and toxicity on held-out rows."""

import random
import re

import numpy as np
import pytest

from clickwise.llm import quality_model, quality_rules, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), failed


def made_text(rng, size):
    return "".join(rng.choice(["a", "b", "c|", "é", "the "]) + rng.choice([" ", " ", "\n", "\t", ""]) for _ in range(size))


def test_rule_measures_match_plain_counts(documents):
    rng = random.Random(4)
    texts = [None, "", " \n ", "a", "a b c a b c", "x x x x x", "l\nl\n\nl\n m", "\x0b\x0cq\rq"] + [made_text(rng, k) for k in range(5, 300, 9)]
    got = {r.doc_id: r for r in quality_rules.apply_rules(documents(list(enumerate(texts)))).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert tuple(got[i][1:7]) == counts(text), repr(text)
        assert not (got[i].base_failed and got[i].kept)


def test_rules_keep_prose_and_drop_symbols(documents):
    prose = " ".join(f"the word{i} of item{i}" for i in range(40))
    table = " | ".join(f"the{i}" for i in range(90))
    assert [r.kept for r in quality_rules.apply_rules(documents([(1, prose), (2, table)])).orderBy("doc_id").collect()] == [True, False]


def labelled(spark, documents, make, n=400):
    rng = random.Random(2)
    rows = [(i, make(rng, i % 4 == 0)) for i in range(n)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(n)] + [(1, None), (None, 1), (9, 1)], "doc_id long, label int")
    docs = documents(rows + [(n, None), (n + 1, ""), (n + 1, "")])
    fit = labels.where("doc_id < 200 or doc_id is null")
    return docs, fit


def test_pairwise_model_ranks_held_out_texts(spark, documents):
    # Made-up texts: good ones are varied words, bad ones shout.
    make = lambda rng, good: " ".join(rng.choices([f"w{i}" if good else f"W{i}!!" for i in range(99)], k=60))
    docs, fit = labelled(spark, documents, make)
    got = quality_model.score(docs, quality_model.learn(docs, fit)).collect()
    assert len(got) == 403 and all(0 <= r.quality_score <= 1 for r in got)
    assert np.mean([(r.quality_score >= 0.3) == (r.doc_id % 4 == 0) for r in got if 200 <= r.doc_id < 400]) > 0.97


def test_every_labelled_text_takes_part_in_the_fit(spark, documents, monkeypatch):
    # Made-up texts. Only a few good ones, anywhere in the table, use digits.
    monkeypatch.setattr(quality_model, "GROUP_ROWS", 100)
    monkeypatch.setattr(quality_model, "LEAST_OF_LABEL", 10)
    rows = [(i, f"w{'' if i % 4 else 'x'} " * (5 + i % 7) + "7 7 7 7 " * (i == 19_336)) for i in range(20_500)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, label int")
    seen, plain = (quality_model.learn(documents(r), labels) for r in (rows, [(i, t.replace("7 ", "")) for i, t in rows]))
    digits = quality_model.FEATURES.index("digits")
    assert plain.weights[digits] == 0 and seen.weights[digits] > 0


def test_toxic_neighbours_on_held_out_texts(spark, documents):
    # Made-up insults with varying endings among made-up words.
    make = lambda rng, bad: " ".join(rng.choices([f"w{i}" for i in range(99)], k=50) + [rng.choice(["grumbl", "snarko"]) + rng.choice("aeiou")] * bad)
    docs, fit = labelled(spark, documents, make)
    got = toxicity.score(docs, toxicity.learn(docs, fit)).collect()
    assert len(got) == 403 and all(0 <= r.toxicity <= 1 for r in got)
    assert all((r.toxicity >= 0.3) == (r.doc_id % 4 == 0 and r.doc_id < 400) for r in got if r.doc_id >= 200)
    assert all(r.evidence for r in got if r.toxicity >= 0.3)


def test_blocks_give_the_nearest_examples_exactly(spark, documents, monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK", 8)
    monkeypatch.setattr(toxicity, "LEAST_CHI2", 0.0)
    monkeypatch.setattr(toxicity, "LEAST_LIFT", 0.0)
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices([f"{c}{c}{c}{c}" for c in "abcdefghij"], k=rng.randint(1, 9)))) for i in range(150)]
    labels = spark.createDataFrame([(i, rng.randint(0, 1)) for i in range(150)], "doc_id long, label int")
    index = toxicity.learn(documents(rows), labels)
    dense = np.zeros((len(index.ids), len(index.stems)))
    cells = np.repeat(np.arange(index.most.size), np.diff(index.first))
    dense[index.example, cells // index.most.shape[1]] = index.weight
    assert np.allclose((dense**2).sum(axis=1), 1)
    for row in dense[::7]:
        at = np.flatnonzero(row)
        _, close = toxicity.nearest(index, at, row[at], 10)
        assert np.allclose(close, np.sort(dense @ row)[::-1][:10])


@pytest.mark.parametrize("module", [quality_model, toxicity])
def test_no_labels_and_no_rows(spark, documents, module):
    empty = spark.createDataFrame([], "doc_id long, label int")
    docs = documents([(1, "a b"), (2, None)])
    assert module.score(docs, module.learn(docs, empty)).count() == 2
    assert module.score(documents([]), module.learn(documents([]), empty)).count() == 0
