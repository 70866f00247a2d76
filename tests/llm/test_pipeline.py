"""Decontamination, mixing, and the whole pipeline."""

import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from clickwise.llm import decontamination, mixing


def test_edited_items_are_found_and_others_are_not(spark, documents):
    rng = random.Random(5)
    vocabulary = ["the", "of", "and", "to"] * 8 + [f"{a}{b}{c}" for a in "bdfg" for b in "aeio" for c in ("n", "ning", "rtion")]
    text = lambda k: rng.choices(vocabulary, k=k)
    items = {i: text(rng.randint(8, 60)) for i in range(60)}
    rows, planted = [(i, " ".join(text(150))) for i in range(200)], set()
    for k, item in items.items():
        copy = list(item)
        for _ in range(int(len(item) * 0.15)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        rows.append((1000 + k, " ".join([*text(80), *copy, *text(80)])))
        planted.add((1000 + k, k))
    rows += [(3000, None), (3001, ""), (3002, "short one")]
    benchmark = spark.createDataFrame([(k, " ".join(x).capitalize() + ".") for k, x in items.items()] + [(70, None), (71, "short one"), (None, "x")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.find_items(documents(rows), benchmark).collect()}
    assert len(planted & set(found)) >= 0.95 * len(planted)
    assert all(doc >= 1000 for doc, _ in found)
    assert decontamination.find_items(documents([]), benchmark).count() == 0
    assert decontamination.find_items(documents(rows), benchmark.limit(0)).count() == 0


def filled(budget, children):
    """Share a budget by weight, in small steps: {name: (capacity, weight)}."""
    got, left = dict.fromkeys(children, 0.0), min(budget, sum(c for c, _ in children.values()))
    while left > 1e-9:
        open_ = {k: w for k, (c, w) in children.items() if got[k] < c - 1e-12}
        step = min(left, *((children[k][0] - got[k]) * sum(open_.values()) / w for k, w in open_.items()))
        for k, w in open_.items():
            got[k] += step * w / sum(open_.values())
        left -= step
    return got


def test_shortages_go_to_siblings_first(spark):
    rng = random.Random(2)
    leaves = [(a, b, float(rng.choice([3, 10, 50, 400]))) for a in "xyz" for b in "pqrs"] + [(None, "p", 30.0)]
    weights = {"a": {"x": 3.0}, "b": {"q": 0.5}}
    df = spark.createDataFrame(leaves, "a string, b string, capacity double")
    for total in (5, 100, 700, 9999):
        got = {(r.a, r.b): r.budget for r in mixing.share_out(df, ["a", "b"], weights, F.lit(total)).collect()}
        rooms = defaultdict(float)
        for a, _, c in leaves:
            rooms[a] += c
        top = filled(total, {a: (c, weights["a"].get(a, 1.0)) for a, c in rooms.items()})
        for a in rooms:
            own = filled(top[a], {b: (c, weights["b"].get(b, 1.0)) for x, b, c in leaves if x == a})
            assert all(abs(got[a, b] - v) < 1e-6 for b, v in own.items())


def test_selected_tokens_follow_the_weights(documents, monkeypatch):
    monkeypatch.setattr(mixing, "RANGES", 16)
    rows = [(i, "w " * (1 + i % 7)) for i in range(3000)] + [(5000, None), (5001, "")]
    docs = documents(rows).withColumn("source", F.when(F.col("doc_id") < 2400, "big").otherwise("small")).withColumn("size", F.lit("kept"))
    levels = {"source": F.col("source")}
    got = mixing.mix(docs, levels, {"source": {"small": 3.0}}, budget_share=0.5).collect()
    assert set(got[0].asDict()) == {*docs.columns, "epochs"}
    tokens = defaultdict(int)
    for r in got:
        tokens[r.source] += r.epochs * len((r.text or "").split())
    half = sum(len((t or "").split()) for _, t in rows) / 2
    assert half * 0.25 - 8 < tokens["big"] <= half * 0.25 and half * 0.75 - 8 < tokens["small"] <= half * 0.75
    assert {r.doc_id for r in got if r.source == "small"} >= set(range(2400, 3000))
    assert mixing.mix(documents([]), levels).count() == 0


def test_pipeline_keeps_clean_documents_once(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    result = corpus_pipeline.run(spark, tables)
    assert result.columns == [*docs.columns, "epochs"]
    rows = result.collect()
    assert len(rows) > 0.4 * docs.count() and len({r.doc_id for r in rows}) == len(rows)


def test_pipeline_stages_take_odd_rows(spark, documents):
    tables = f"{os.environ['TEST_DATA_DIR']}/odd"
    docs = documents([(1, "a b c d e f"), (1, "a b c d e f"), (2, None), (None, "x y"), (3, ""), (None, None)])
    for docs_in in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs_in, tables)
            assert out.columns[:5] == docs.columns and out.count() <= docs_in.count()


def test_no_column_of_the_input_is_lost(spark, documents):
    tables = f"{os.environ['TEST_DATA_DIR']}/odd"
    own = {c: F.concat(F.lit("own "), F.lit(c)) for c in ("n_lines", "n_removed", "quality_score", "epochs", "toxicity")}
    docs = documents([(1, "The first text has a line.\nAnd another one."), (2, "Another text.\nAnd another one."), (3, None)]).withColumns(own)
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, tables)
        renamed = {"epochs": "epochs_input"} if "mixing" in name else {}
        assert out.columns[: len(docs.columns)] == [renamed.get(c, c) for c in docs.columns]
        for row in out.select([renamed.get(c, c) for c in own]).collect():
            assert list(row) == [f"own {c}" for c in own]
