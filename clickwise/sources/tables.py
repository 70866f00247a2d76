"""Typed readers for the Parquet click tables.

Columns are bound by name against the declared schema (Parquet resolves by name),
so a file may hold extra columns or another column order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise import schema as S


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    declared = S.TABLES[name]
    return spark.read.schema(declared).parquet(table_path(tables_dir, name))


def click_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "click_train")


def click_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "click_test")


def click_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "click_csv_lines")


def round_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "round_scores")


def boost_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "boost_margins")
