"""Prepare a text corpus for training: five filters, each over all that the one before kept.

Every stage is a function of (spark, docs, tables): ``docs`` has the columns of the
documents table (doc_id, text, lang, source, n_chars), ``tables`` is the folder of the
other tables. Each returns the same columns; the last one adds ``epochs``, how often a
document is to be read (an input column of that name becomes epochs_input).
Documents with a null text count as empty ones: the classifier judges them, and the later
stages leave them alone. ``run`` writes every stage's result as Parquet in the shared
scratch folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm import decontamination, line_dedup, linking, mixing, ngram_join, quality_model


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality_model.learn_from_tables(docs, spark, tables)
    scored = quality_model.score(docs, model)
    return linking.original_columns(scored.where(F.col("quality_score") >= quality_model.CUT_SCORE), docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take out lines that stand elsewhere already; a text of nothing else goes."""
    cut = line_dedup.remove_lines(docs)
    left = cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_lines")))
    return linking.original_columns(left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates (five-word
    shingles, similarity 0.8 or more). Rows without id stay."""
    groups = ngram_join.ngram_components(docs.select("doc_id", "text"))
    first = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("_rows")).checkpoint()
    kept = linking.join_known(docs, first, "doc_id")
    nameless = docs.where("doc_id is null")
    result = kept.where("_rows = 1").select(*docs.columns).union(nameless)
    if first.where("_rows > 1").isEmpty():
        return result
    return result.union(kept.where("_rows > 1").select(*docs.columns).dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with a few edits."""
    leaks = decontamination.find_items(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return linking.join_known(docs, leaks.select("doc_id").distinct().checkpoint(), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Choose documents so that domains, languages and sources get their target weights."""
    return mixing.mix(docs, mixing.source_tree(), mixing.WEIGHTS)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = linking.stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
