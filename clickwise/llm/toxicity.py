"""Toxicity by the nearest labelled examples.

A text is a TF-IDF vector over word stems (the first letters of each word, so that
inflected forms agree) that speak for the positive label in the training rows. Its nearest
labelled examples by cosine, found exactly, vote with their closeness as weight. The
examples stand in an inverted index cut into blocks: the largest weight of each stem in
each block bounds the cosine of every example there, and blocks are read from the best
bound down, until no unread block can hold a nearer example.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm import linking, words
from clickwise.llm.quality_model import held_out

# Labelled documents used as examples at most, chosen by a hash of their id.
FIT_ROWS = 20_000
STEM_LETTERS = 4
# Stems kept: texts with them are positive at least this many times as often as texts are
# overall, and by a chi-squared statistic that chance gives to few stems in a million.
LEAST_LIFT = 2.0
LEAST_CHI2 = 30.0
MOST_STEMS = 2_000
NEIGHBOURS = 15
BLOCK = 64
# Votes of the overall rate of positive labels, so that weak evidence moves the score little.
PRIOR_VOTES = 0.5
CUT_SCORE = 0.3


class Index(NamedTuple):
    """Stems are ordered by hash, examples by their strongest stem."""

    stems: np.ndarray
    rarity: np.ndarray  # inverse document frequency of each stem
    first: np.ndarray  # stem x block (and end): its postings' position
    example: np.ndarray  # postings: example and its weight for the stem
    weight: np.ndarray
    most: np.ndarray  # stem x block: largest weight
    ids: np.ndarray  # of the examples
    labels: np.ndarray
    prior: float
    rest: float  # rate of positive labels among texts without any of the stems


def stem_counts(texts: pa.Array, keep: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, stem, count) arrays, slice by slice, sorted; only stems of ``keep`` if given."""
    for start, _, found in words.scan_texts(texts):
        letters = np.flatnonzero((found.data & 0xC0) != 0x80)
        fifth = np.searchsorted(letters, found.starts) + STEM_LETTERS
        ends = np.append(letters, len(found.data))[np.minimum(fifth, len(letters))]
        stems = words.segment_hashes(found.data, found.starts, np.minimum(ends, found.ends), fold_case=True)
        owner = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
        if keep is not None:
            known = np.searchsorted(keep, stems)
            here = keep[np.minimum(known, len(keep) - 1)] == stems if len(keep) else np.zeros(len(stems), bool)
            stems, owner = stems[here], owner[here]
        both, counts = _pairs(owner, stems)
        yield both[0].astype(np.int64) + start, both[1], counts


def _pairs(owner: np.ndarray, stems: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((stems, owner))
    both = np.stack([owner.astype(np.uint64), stems])[:, order]
    new = np.flatnonzero(np.concatenate([[True], (both[:, 1:] != both[:, :-1]).any(axis=0)])[: both.shape[1]])
    return both[:, new], np.diff(np.append(new, both.shape[1]))


def telling_stems(sample: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Stems that speak for the positive label, by hash, with their document counts; number of rows.
    ``sample`` has label and text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(0).to_numpy(zero_copy_only=False)
            for owner, stems, _ in stem_counts(batch.column(1)):
                names, at = np.unique(stems, return_inverse=True)
                yield pa.record_batch(
                    [pa.array(names.view(np.int64)), pa.array(np.bincount(at, minlength=len(names))), pa.array(np.bincount(at, labels[owner], len(names)).astype(np.int64))],
                    ["stem", "n", "positive"],
                )

    rows, positive = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < positive < rows:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), rows
    n, p, both = F.col("n"), F.lit(float(positive)), F.lit(float(rows))
    chi2 = both * (F.col("positive") * both - n * p) ** 2 / (n * (both - n) * p * (both - p))
    counted = sample.select("label", "text").mapInArrow(count, "stem bigint, n bigint, positive bigint")
    best = (
        counted.groupBy("stem").agg(F.sum("n").alias("n"), F.sum("positive").alias("positive"))
        .where((n < both) & (F.col("positive") * both >= LEAST_LIFT * n * p))
        .withColumn("chi2", chi2).where(F.col("chi2") > LEAST_CHI2)
        .orderBy(F.desc("chi2"), "stem").limit(MOST_STEMS).toPandas()
    )
    stems = best["stem"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(stems)
    return stems[order], best["n"].to_numpy()[order], rows


def unit_vectors(texts: pa.Array, stems: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """TF-IDF vectors of length one as (text, stem position, weight), texts in order."""
    parts = list(stem_counts(texts, stems)) or [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    owner, names, counts = (np.concatenate(x) for x in zip(*parts))
    at = np.searchsorted(stems, names)
    weight = (1 + np.log(counts)) * rarity[at]
    norm = np.sqrt(np.bincount(owner, weight**2, len(texts)))
    return owner, at, weight / norm[owner]


def build_index(sample: DataFrame) -> Index:
    """Index the examples: ``sample`` has doc_id, label and text, at most FIT_ROWS rows."""
    stems, seen, rows = telling_stems(sample)
    rarity = np.log(1 + rows / np.maximum(seen, 1))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, at, weight = unit_vectors(batch.column(2), stems, rarity)
            cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(cuts), pa.array(x)) for x in (at.astype(np.int32), weight)]
            yield pa.record_batch([batch.column(0), batch.column(1), *lists], ["doc_id", "label", "at", "weight"])

    found = sample.select("doc_id", "label", "text").mapInArrow(vectors, "doc_id bigint, label int, at array<int>, weight array<double>").toPandas()
    prior = float(found.label.mean()) if len(found) else 0.5
    bare = found["at"].map(len) == 0
    rest = (found.label[bare].sum() + prior) / (bare.sum() + 1)
    found = found[~bare]
    main = [int(a[np.argmax(w)]) for a, w in zip(found["at"], found.weight)]
    found = found.assign(main=main).sort_values(["main", "doc_id"], kind="stable")
    blocks = -(-len(found) // BLOCK)
    example = np.repeat(np.arange(len(found)), found["at"].map(len).to_numpy(int))
    at = np.concatenate([np.zeros(0, int), *found["at"]]).astype(int)
    weight = np.concatenate([np.zeros(0), *found.weight])
    order = np.lexsort((example, at))
    at, example, weight = at[order], example[order], weight[order]
    cell = at * blocks + example // BLOCK
    first = np.searchsorted(cell, np.arange(len(stems) * blocks + 1))
    most = np.zeros(len(stems) * blocks)
    np.maximum.at(most, cell, weight)
    return Index(stems, rarity, first, example, weight, most.reshape(len(stems), blocks), found.doc_id.to_numpy(np.int64), found.label.to_numpy(float), prior, float(rest))


def nearest(index: Index, at: np.ndarray, weight: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
    """The k examples of largest positive cosine and their cosines; ties go to the
    example that stands first in the index."""
    blocks = index.most.shape[1]
    bounds = weight @ index.most[at]
    best, close = np.zeros(0, int), np.zeros(0)
    for block in np.argsort(-bounds, kind="stable"):
        if bounds[block] <= 0 or (len(best) == k and bounds[block] < close[-1] * (1 - 1e-9)):
            break
        sums = np.zeros(BLOCK)
        for stem, w in zip(at, weight):
            a, b = index.first[stem * blocks + block : stem * blocks + block + 2]
            sums[index.example[a:b] - block * BLOCK] += w * index.weight[a:b]
        hits = np.flatnonzero(sums)
        best, close = np.concatenate([best, hits + block * BLOCK]), np.concatenate([close, sums[hits]])
        order = np.lexsort((best, -np.round(close, 9)))[:k]
        best, close = best[order], close[order]
    return best, close


def score(docs: DataFrame, index: Index) -> DataFrame:
    """All columns of ``docs`` with ``toxicity`` (0 to 1) and ``evidence``, the ids of the
    nearest labelled examples. A text without telling stems (null and empty ones too)
    gets the rate of toxic examples among such texts, and no evidence. Input columns of
    these names come back as toxicity_input and evidence_input."""
    docs = linking.set_aside(docs, "toxicity", "evidence")

    @F.arrow_udf("struct<toxicity:double,evidence:array<bigint>>")
    def vote(texts: pa.Array) -> pa.Array:
        owner, at, weight = unit_vectors(texts, index.stems, index.rarity)
        scores, evidence = np.full(len(texts), index.rest), [[]] * len(texts)
        cuts = np.flatnonzero(np.diff(owner)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(owner)]) if len(owner) else ():
            near, close = nearest(index, at[a:b], weight[a:b])
            votes = close / (1 - np.minimum(close, 0.99))
            scores[owner[a]] = (votes @ index.labels[near] + PRIOR_VOTES * index.prior) / (votes.sum() + PRIOR_VOTES)
            evidence[owner[a]] = index.ids[near].tolist()
        return pa.StructArray.from_arrays([pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))], ["toxicity", "evidence"])

    return docs.withColumn("_vote", vote(F.col("text").cast("string"))).select(*docs.columns, "_vote.toxicity", "_vote.evidence")


def learn(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Index:
    """Index at most ``fit_rows`` labelled documents (``labels``: doc_id, label 0/1).
    Rows without label or id are left out, and so are ids whose labels disagree."""
    known = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(
        F.min("label").cast("int").alias("label"), F.max("label").alias("most")
    ).where("label = most")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows).select("doc_id", "label")
    sample = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    return build_index(linking.stored(sample, "toxicity-examples"))


def toxicity_scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, with the held-out fold marked."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    training = labels.where(~held_out("doc_id", 4, 2)).select("doc_id", F.col("toxic").alias("label"))
    return score(docs, learn(docs, training)).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= CUT_SCORE).cast("int").alias("predicted"), "evidence",
    )
