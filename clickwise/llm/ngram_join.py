"""Near-duplicate documents: an exact Jaccard similarity join on word n-grams.

Each document is the set of its distinct word n-grams. Documents whose sets reach the
asked similarity are linked, and linked documents form components.

How it stays exact without comparing all pairs: two sets of similarity t or more, both
at most M large, differ in at most D = 2M (1 - t) / (1 + t) n-grams. Sets are put in
size bands (M is the band's upper end), and the hash space is cut into D + 1 + S ranges,
so two similar sets agree on the whole content of at least S + 1 ranges. Contents are the
keys by which candidates meet. Each set leaves out its S weakest ranges, those with the
fewest uncommon n-grams: both sets rank the ranges they agree on alike, so the strongest
of these is a key of both. Without this, texts that share no more than a licence line or
a greeting would meet, and through them nearly the whole corpus would be one group.

Groups of candidates are then compared in tiles of one size band: bit counts of hashed
bitmaps bound the overlap from above, and sorted arrays are intersected where the bound
leaves it open.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm import linking, words

# A band's upper end is this many times its lower end.
BAND_RATIO = 1.37
LARGEST_SET = 2**40
# S is this share of D + 1, and SPARE_RANGES more.
SPARE_SHARE = 0.4
SPARE_RANGES = 2
# n-grams whose counts are taken together by one task, and the least number of different
# texts among them that makes an n-gram common.
COUNTED_TOGETHER = 4_000_000
COMMON_FROM = 3
# Common n-grams that are told apart from others, at most. Which n-grams count as common
# decides how many candidates there are, never which documents are linked.
MOST_COMMON = 1 << 18


def band_starts() -> np.ndarray:
    """Smallest set size of each band."""
    starts = [1]
    while starts[-1] < LARGEST_SET:
        starts.append(int(starts[-1] * BAND_RATIO) + 1)
    return np.array(starts, np.int64)


def text_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text, A-Z lower-cased. A text of fewer than
    n words has one n-gram, its whole word sequence; one without words has none."""
    for start, end, found in words.scan_texts(texts, fold_case=True):
        grams, at = words.ngrams_of_texts(found, n)
        cuts = np.searchsorted(at, found.first)
        for k in range(end - start):
            if cuts[k] < cuts[k + 1]:
                own = np.sort(grams[cuts[k] : cuts[k + 1]])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
            else:
                short = found.hashes[found.first[k] : found.first[k + 1]]
                yield words.ngram_hashes(short, max(1, len(short)))


def set_name(values: np.ndarray) -> int:
    """One 64-bit name for a set of hashes."""
    total = np.add.reduce(words.mix(values + np.uint64(1)), dtype=np.uint64)
    return int(words.mix(np.array([total], np.uint64)).view(np.int64)[0])


def common_ngrams(docs: DataFrame, n: int) -> np.ndarray:
    """Sorted hashes of n-grams that many different texts hold, counted over all ``docs``."""

    def count(held: dict[int, np.ndarray]) -> pa.RecordBatch:
        grams, texts = np.unique(np.concatenate([np.zeros(0, np.uint64), *held.values()]), return_counts=True)
        some = np.flatnonzero(texts >= COMMON_FROM)
        some = some[np.argsort(-texts[some], kind="stable")[:MOST_COMMON]]
        return pa.record_batch([pa.array(grams[some].view(np.int64)), pa.array(texts[some])], ["gram", "texts"])

    def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in batches:
            for values in text_sets(batch.column(0), n):
                held[set_name(values)] = values
                size += len(values)
                if size >= COUNTED_TOGETHER:
                    yield count(held)
                    held, size = {}, 0
        yield count(held)

    counts = docs.select(F.col("text").cast("string")).mapInArrow(portions, "gram bigint, texts bigint")
    most = counts.groupBy("gram").agg(F.sum("texts").alias("texts")).orderBy(F.desc("texts"), "gram").limit(MOST_COMMON)
    return np.sort(most.select("gram").toArrow().column(0).to_numpy().view(np.uint64))


def set_keys(
    values: np.ndarray, starts: np.ndarray, numerator: int, denominator: int, common: np.ndarray = np.zeros(0, np.uint64)
) -> np.ndarray:
    """Keys of a sorted set: any two similar sets share at least one. ``common`` holds the
    sorted hashes that make a range weak."""
    if not len(values):
        return np.zeros(0, np.uint64)
    own = int(np.searchsorted(starts, len(values), "right")) - 1
    reaches_next = len(values) * denominator >= numerator * starts[own + 1]
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(words.mix(values), out=sums[1:])
    uncommon = np.concatenate([[0], np.cumsum(np.searchsorted(common, values) == np.searchsorted(common, values, "right"))])
    keys = []
    for band in (own, own + 1) if reaches_next else (own,):
        most = int(starts[band + 1]) - 1
        apart = 2 * most * (denominator - numerator) // (denominator + numerator)
        ranges = apart + 1 + (SPARE_RANGES + int(SPARE_SHARE * (apart + 1)) if apart else 0)
        edges = np.linspace(0, 2.0**64, ranges + 1)[1:-1].astype(np.uint64)
        cuts = np.concatenate([[0], np.searchsorted(values, edges), [len(values)]])
        content = sums[cuts[1:]] - sums[cuts[:-1]]
        place = np.arange(ranges, dtype=np.uint64) + np.uint64(band << 40)
        key = words.mix(content ^ words.mix(place))
        strength = uncommon[cuts[1:]] - uncommon[cuts[:-1]]
        keys.append(key[np.lexsort((key, cuts[1:] - cuts[:-1], strength))[ranges - apart - 1 :]])
    return np.concatenate(keys)


def document_sets(docs: DataFrame, n: int, numerator: int, denominator: int) -> DataFrame:
    """doc_id, n_shingles, set_id and keys of every document."""
    starts, common = band_starts(), common_ngrams(docs, n)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, keys = [], [], []
            for values in text_sets(batch.column(1), n):
                sizes.append(len(values))
                names.append(set_name(values))
                keys.append(set_keys(values, starts, numerator, denominator, common))
            counts = np.array([len(k) for k in keys], np.int64)
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), linking.long_lists(np.concatenate([np.zeros(0, np.uint64), *keys]), counts)],
                ["doc_id", "n_shingles", "set_id", "keys"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(sets, "doc_id bigint, n_shingles bigint, set_id bigint, keys array<bigint>")


def size_bands(size: str, numerator: int, denominator: int):
    """Bands in which a set meets others: its own, and the next if that is in reach."""
    width = np.log(denominator / numerator) * 3
    own = F.floor(F.log(F.col(size).cast("double")) / width)
    reach = F.floor(F.log(F.col(size).cast("double") * (denominator / numerator) * (1 + 1e-9)) / width)
    return F.sequence(own, reach)


def ngram_components(
    docs: DataFrame, n: int = 5, numerator: int = 80, denominator: int = 100
) -> DataFrame:
    """Components of documents linked by n-gram similarity numerator / denominator or more.

    Takes ``doc_id`` and ``text`` (other columns are ignored); returns one row per input
    row: doc_id, n_shingles, component_id (smallest doc_id reachable by links, itself
    included). A null or blank text has no n-grams and is linked with nothing. Rows of
    the same text are linked, repeated ids included. A row without doc_id gets the
    component of its text's other rows, or null. An empty table gives an empty result.
    """
    sets = linking.stored(document_sets(docs, n, numerator, denominator), "ngram-sets")
    full = sets.where("n_shingles > 0")
    groups = linking.components(linking.shared_keys(full, "set_id", "keys"))
    one_each = full.where("doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")
    )
    chosen = one_each.join(groups.withColumnRenamed("node", "set_id"), "set_id").select(
        "doc_id", F.explode(size_bands("n_shingles", numerator, denominator)).alias("band"), "component"
    )
    members = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(chosen, "doc_id").select(
        F.xxhash64("component", "band").alias("tile"), "text"
    )
    links = linking.check_tiles(
        linking.stored(members, "ngram-tiles"),
        partial(_read_sets, n=n), numerator, denominator,
    )
    linked = linking.components(links).select(F.col("node").alias("set_id"), F.col("component").alias("linked"))
    rows = sets.drop("keys").join(linked, "set_id", "left").withColumn("linked", F.coalesce("linked", "set_id"))
    smallest = rows.where("n_shingles > 0").groupBy("linked").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "linked", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def _read_sets(texts: pa.Array, n: int) -> tuple[list[np.ndarray], np.ndarray]:
    sets = list(text_sets(texts, n))
    return sets, np.array([set_name(s) for s in sets], np.int64)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents grouped by word-trigram similarity of 0.9 or more."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return ngram_components(docs, n=3, numerator=90, denominator=100)
