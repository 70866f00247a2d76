"""Word n-gram similarity join against a brute-force comparison of all pairs."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwise.llm import linking, ngram_join


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(rows, n, numerator, denominator):
    sets = [shingles(t, n) for _, t in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both, either = len(sets[i] & sets[j]), len(sets[i] | sets[j])
            if sets[i] and sets[j] and denominator * both >= numerator * either:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    smallest = {}
    for (doc, _), c in zip(rows, label):
        smallest[c] = min(doc, smallest.get(c, doc))
    return {doc: (len(s), smallest[c]) for (doc, _), s, c in zip(rows, sets, label)}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def made_rows(seed=5):
    """Made-up texts: edited copies of a few originals, and odd cases."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([4, 30, 90, 200, 700]))
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(" ".join(copy))
    rows += [None, "", " \n\t", "one", "One", "two words", "two  WORDS", "É é", "é é", "x " * 5000, "x " * 6000]
    return list(zip(rng.sample(range(10_000), len(rows)), rows))


@pytest.mark.parametrize("n, numerator", [(3, 90), (5, 80), (2, 50)])
def test_matches_brute_force(documents, n, numerator):
    rows = made_rows()
    got = result(ngram_join.ngram_components(documents(rows), n, numerator, 100))
    assert got == brute_force(rows, n, numerator, 100)


def test_large_groups_are_compared_block_by_block(documents, monkeypatch):
    monkeypatch.setattr(linking, "TILE_BYTES", 2_000)
    rows = made_rows(8)
    assert result(ngram_join.ngram_components(documents(rows), 3, 80, 100)) == brute_force(rows, 3, 80, 100)


def test_bins_of_a_large_group_stay_small(spark, monkeypatch):
    monkeypatch.setattr(linking, "TILE_BYTES", 2_000)
    members = spark.createDataFrame([(1, f"{k} " * 40) for k in range(400)], "tile long, text string")
    dealt = linking.deal_tiles(members)
    assert dealt.select("text").distinct().count() == 400
    sizes = [sum(map(len, r.texts)) for r in dealt.groupBy("bin").agg(F.collect_list("text").alias("texts")).collect()]
    assert max(sizes) <= 12 * linking.TILE_BYTES


def test_sample_documents(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    assert result(ngram_join.near_duplicate_documents(spark, tables)) == brute_force(rows, 3, 90, 100)


def test_odd_rows(documents):
    assert documents([]).transform(ngram_join.ngram_components).count() == 0
    rows = [(3, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (None, "q"), (1, "q r"), (1, None)]
    got = sorted(map(tuple, ngram_join.ngram_components(documents(rows)).collect()), key=str)
    assert got == sorted([(3, 2, 3), (3, 2, 3), (None, 2, 3), (None, 1, None), (1, 1, 1), (1, 0, 1)], key=str)


def test_similar_sets_share_a_key():
    rng, starts = np.random.default_rng(3), ngram_join.band_starts()
    for size in rng.integers(1, 900, 300):
        base = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2))
        drop = len(base) // 10
        other = np.sort(base[rng.permutation(len(base))[drop:]])
        keys = [set(ngram_join.set_keys(s, starts, 90, 100)) for s in (base, other)]
        assert keys[0] & keys[1]


def test_similar_sets_share_a_key_whatever_is_common():
    rng, starts = np.random.default_rng(4), ngram_join.band_starts()
    for size in rng.integers(1, 900, 300):
        base = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2))
        other = np.sort(base[rng.permutation(len(base))[len(base) // 5 :]])
        common = np.sort(rng.choice(base, rng.integers(0, len(base) + 1), replace=False))
        keys = [set(ngram_join.set_keys(s, starts, 80, 100, common)) for s in (base, other)]
        assert keys[0] & keys[1]


def test_a_shared_line_does_not_make_candidates(spark, documents):
    # Made-up texts of their own words, each with one of a few made-up closing lines.
    rng = random.Random(9)
    closing = [" ".join(f"c{k}x{i}" for i in range(25)) for k in range(3)]
    docs = documents([(i, " ".join([f"d{i}x{k}" for k in range(rng.randint(90, 110))] + [rng.choice(closing)])) for i in range(300)])
    sets = ngram_join.document_sets(docs, 5, 80, 100)
    assert linking.components(linking.shared_keys(sets, "set_id", "keys")).count() < 30


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(8, 50)]
    links = spark.createDataFrame(chain + star + [(3, 3), (None, 5)], "a long, b long")
    groups = {}
    for node, component in linking.components(links).collect():
        groups.setdefault(component, set()).add(node)
    assert sorted(map(sorted, groups.values())) == [list(range(7, 50)), list(range(100, 161))]
