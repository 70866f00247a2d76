"""Quality classifier: Bradley-Terry scores learned from preference pairs.

Labelled documents form pairs in which the good one is preferred to the bad one. The
chance that a is preferred to b is the logistic function of score(a) - score(b), and
the score is linear in measures of the text; so the fit is a logistic regression on
feature differences. Every labelled document takes part: pairs are drawn within random
groups of documents, and each step of the fit sums over all pairs. The cut between good
and bad is a quantile of the scores of all labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm import linking, words

# Documents of a group within which pairs are drawn. Groups are larger, up to GROUP_LIMIT,
# where one label is so rare that fewer than LEAST_OF_LABEL documents of a group would have it.
GROUP_ROWS = 20_000
GROUP_LIMIT = 500_000
LEAST_OF_LABEL = 50
PAIRS_PER_ROW = 8
RIDGE = 1e-3
# Probability given to a document at the cut.
CUT_SCORE = 0.3

_CLASSES = (b"#*$%&|<>", b"!?", b".,;:", b"0123456789", bytes(range(65, 91)), b"\"'()[]{}=/\\_-+@", b"\n")
FEATURES = (
    "symbols", "exclamations", "stops", "digits", "capitals", "marks", "newlines",
    "word_bytes", "distinct_words", "same_as_previous", "repeated_pairs", "words",
)


class Model(NamedTuple):
    weights: np.ndarray
    cut: float


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def _distinct(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Number of distinct values per owner."""
    both = np.unique(words.mix(values) + owner.astype(np.uint64), return_index=True)[1]
    return np.bincount(owner[both], minlength=n)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of measures per text, each a share or a logarithm; zeros without words."""
    rows = [np.zeros((0, len(FEATURES)))]
    for start, end, found in words.scan_texts(texts):
        n, size = end - start, np.maximum(np.diff(found.bounds), 1)
        kinds = np.zeros(256, np.int8)
        for k, members in enumerate(_CLASSES):
            kinds[list(members)] = k + 1
        kind = kinds[found.data]
        count = np.diff(found.first)
        owner = np.repeat(np.arange(n), count)
        pairs, at = words.ngrams_of_texts(found, 2)
        again = np.zeros(len(found.hashes), bool)
        again[1:] = (found.hashes[1:] == found.hashes[:-1]) & (owner[1:] == owner[:-1])
        some = np.maximum(count, 1)
        shares = [_per_text(kind == k + 1, found.bounds) / size for k in range(len(_CLASSES))]
        rows.append(np.stack([
            *(np.sqrt(s) for s in shares),
            np.log1p(np.bincount(owner, found.ends - found.starts, n) / some),
            _distinct(found.hashes, owner, n) / some,
            np.sqrt(np.bincount(owner, again, n) / some),
            np.sqrt(1 - _distinct(pairs, owner[at], n) / np.maximum(count - 1, 1)) * (count > 1),
            np.log1p(count) / 10,
        ], axis=1))
    return np.concatenate(rows)


def draw_pairs(rows: pa.Table) -> pa.Table:
    """Feature differences of a group's pairs, good minus bad. Every document is in at least
    PAIRS_PER_ROW of them, if the group has both labels."""
    rows = rows.sort_by([("doc_id", "ascending"), ("order", "ascending")])
    features = rows.column("x").combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    good = rows.column("label").to_numpy() == 1
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(better) or not len(worse):
        return pa.table({"apart": pa.array([], pa.list_(pa.float64()))})
    rng = np.random.default_rng(1)
    n = PAIRS_PER_ROW * max(len(better), len(worse))
    drawn = [np.concatenate([rng.permutation(x) for _ in range(-(-n // len(x)))])[:n] for x in (better, worse)]
    apart = features[drawn[0]] - features[drawn[1]]
    return pa.table({"apart": pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * len(FEATURES), apart.ravel())})


def fit_weights(pairs: DataFrame) -> np.ndarray:
    """Bradley-Terry fit by Newton steps on the logistic loss of feature differences. Each
    step takes one small sum from every task."""
    size = len(FEATURES)
    weights = np.zeros(size)
    for _ in range(25):
        def sums(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            n, slope, curve = 0, np.zeros(size), np.zeros((size, size))
            for batch in batches:
                apart = batch.column(0).flatten().to_numpy().reshape(-1, size)
                p = 1 / (1 + np.exp(np.clip(apart @ weights, -30, 30)))  # chance of the wrong order
                n, slope, curve = n + len(p), slope + apart.T @ p, curve + (apart * (p * (1 - p))[:, None]).T @ apart
            yield pa.record_batch([pa.array([[n, *slope, *curve.ravel()]], pa.list_(pa.float64()))], ["sums"])

        total = np.sum([row.sums for row in pairs.mapInArrow(sums, "sums array<double>").collect()] or [np.zeros(1 + size + size**2)], axis=0)
        if not total[0]:
            break
        slope = total[1 : size + 1] / total[0] - RIDGE * weights
        step = np.linalg.solve(total[size + 1 :].reshape(size, size) / total[0] + RIDGE * np.eye(size), slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on all labelled documents (``labels``: doc_id, label 0/1).

    Rows without label or id are left out, and so are ids whose labels disagree.
    """
    known = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(
        F.min("label").cast("int").alias("label"), F.max("label").alias("most")
    ).where("label = most").select("doc_id", "label")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_features(batch.column("text"))
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(FEATURES), rows.ravel())
            yield pa.record_batch([batch.column("doc_id"), lists], ["doc_id", "x"])

    # Measures are joined to the labels, not texts: they are a small part of the texts' size.
    measured = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(measure, "doc_id bigint, x array<double>")
    rows = linking.stored(linking.join_known(measured, known, "doc_id"), "labelled-measures")
    count, good = rows.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    if not good or good == count:
        return Model(np.zeros(len(FEATURES)), 0.0)
    groups = max(1, count // GROUP_LIMIT, min(count // GROUP_ROWS, min(good, count - good) // LEAST_OF_LABEL))
    dealt = rows.select(F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("part"), "doc_id", "label", F.xxhash64("x").alias("order"), "x")
    weights = fit_weights(linking.stored(dealt.groupBy("part").applyInArrow(draw_pairs, "apart array<double>"), "preference-pairs"))
    margin = sum((F.get("x", F.lit(k)) * float(w) for k, w in enumerate(weights)), F.lit(0.0))
    # The quantile is exact up to a millionth of the rows.
    cut = rows.agg(F.percentile_approx(margin, F.lit(1 - good / count), F.lit(1_000_000))).first()[0]
    return Model(weights, float(cut))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """All columns of ``docs`` and ``quality_score``, 0 to 1, higher for better texts;
    CUT_SCORE lies at the model's quantile. Null and empty texts get the score of a text
    without words. An input column of that name comes back as quality_score_input."""
    docs = linking.set_aside(docs, "quality_score")
    shift = np.log(CUT_SCORE / (1 - CUT_SCORE))

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        margin = text_features(texts) @ model.weights - model.cut + shift
        return pa.array(1 / (1 + np.exp(-np.clip(margin, -500, 500))))

    return docs.withColumn("quality_score", quality(F.col("text").cast("string")))


def held_out(doc_id: str | Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that training must not see."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds)) == fold


def learn_from_tables(docs: DataFrame, spark: SparkSession, tables: str) -> Model:
    """Fit on the labelled documents outside the held-out fifth."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    training = labels.where(~held_out("doc_id", 5, 0)).select("doc_id", F.col("quality").alias("label"))
    return learn(docs, training)


def quality_scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, with the held-out fold marked."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    scored = score(docs, learn_from_tables(docs, spark, tables))
    return scored.select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= CUT_SCORE).cast("int").alias("predicted"),
    )
