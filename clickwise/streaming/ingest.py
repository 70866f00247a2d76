"""Ingest raw click CSV files as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickwise.sources import raw_csv
from clickwise.streaming.sinks import read_batches, run_to_completion, write_batch

TYPED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("ip", T.LongType()),
    T.StructField("app", T.IntegerType()),
    T.StructField("device", T.IntegerType()),
    T.StructField("os", T.IntegerType()),
    T.StructField("channel", T.IntegerType()),
    T.StructField("click_time", T.TimestampNTZType()),
    T.StructField("attributed_time", T.TimestampNTZType()),
    T.StructField("is_attributed", T.IntegerType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def ingest_csv_stream_job(lines: DataFrame, out_dir: str, checkpoint: str,
                          prefix: str = "raw/train/") -> None:
    """Parse each landed batch of whole files (lines with file_name and line_no) and
    append its typed clicks and quarantined lines. The stream's checkpoint records
    which files were processed, so a restart skips them; each batch's output is
    published once under its batch id."""
    base = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = raw_csv.parse_click_lines(batch, prefix, with_position=False)
        write_batch(good, f"{base}/clicks", batch_id)
        write_batch(bad, f"{base}/quarantine", batch_id)

    run_to_completion(lines, handle, checkpoint)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir.rstrip('/')}/clicks", TYPED_SCHEMA).drop("batch_id")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir.rstrip('/')}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")
