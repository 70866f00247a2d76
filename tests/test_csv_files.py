"""Headed CSV files: typed reads bound by name, and inferred reads."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickwise import schema as S
from clickwise.sources import csv_files
from tests.helpers import assert_frames_match


def test_typed_read_binds_by_name_and_round_trips(spark, sf001, scratch_dir):
    train = spark.read.parquet(f"{sf001}/click_train.parquet")
    # Reordered columns, an extra column and labels written as 0.0 / 1.0.
    shuffled = train.select(
        "click_time", "ip", F.lit("x").alias("extra"), "channel", "app", "os", "device",
        "attributed_time", F.col("is_attributed").cast("double").alias("is_attributed"), "row_id")
    path = csv_files.write_csv(shuffled, scratch_dir + "/clicks")
    back = csv_files.read_csv_typed(spark, path, S.CLICK_TRAIN)
    assert back.columns == S.CLICK_TRAIN.fieldNames()
    assert_frames_match(back, train.toPandas(), ["row_id"])


def test_inferred_read_types(spark, scratch_dir):
    # Made-up rows covering ints, a long, a double, a time and text.
    df = spark.createDataFrame(
        [(1, 4294967296, 0.5, "2031-03-06 14:00:00", "n/a")],
        "a int, b long, c double, t string, s string")
    path = csv_files.write_csv(df, scratch_dir + "/inferred")
    types = dict(csv_files.read_csv_inferred(spark, path).dtypes)
    assert types["a"] == "int" and types["b"] == "bigint" and types["c"] == "double"
    assert types["s"] == "string" and types["t"].startswith("timestamp")
