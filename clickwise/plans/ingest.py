"""Ingest raw click CSV files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise.sources import raw_csv, tables


def ingest_click_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed labelled clicks from the raw files under ``raw/train/``, bound by header
    name, with their 0-based position among valid lines; the table and the
    quarantined lines are written to the shared scratch space and read back."""
    from clickwise.session import scratch_path

    typed, _ = ingest_click_csv_job(spark, tables_dir, scratch_path(spark, "ingest_click_csv"))
    return spark.read.parquet(typed)


def ingest_test_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed unlabelled test clicks from the raw files under ``raw/test/``, written
    with their quarantine to the shared scratch space and read back."""
    from clickwise.session import scratch_path

    typed, _ = ingest_test_csv_job(spark, tables_dir, scratch_path(spark, "ingest_test_csv"))
    return spark.read.parquet(typed)


def infer_csv_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column types of every raw file, inferred from its values."""
    return raw_csv.infer_types(tables.click_csv_lines(spark, tables_dir))


def ingest_click_csv_job(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[str, str]:
    """Write the typed labelled clicks and the quarantined lines below ``out_dir``."""
    good, bad = raw_csv.parse_click_lines(tables.click_csv_lines(spark, tables_dir))
    return raw_csv.write_parsed(good, bad, out_dir, "clicks")


def ingest_test_csv_job(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[str, str]:
    """Write the typed test clicks and the quarantined lines below ``out_dir``."""
    good, bad = raw_csv.parse_test_lines(tables.click_csv_lines(spark, tables_dir))
    return raw_csv.write_parsed(good, bad, out_dir, "test_clicks")
