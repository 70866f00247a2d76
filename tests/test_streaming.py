"""Streaming jobs: stopped part-way, restarted from their checkpoints, and compared
with the batch answers."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from clickwise import schema as S
from clickwise.plans import click_columns as C
from clickwise.plans import ingest
from clickwise.streaming import clicks as SC
from clickwise.streaming import ingest as SI
from tests.helpers import assert_frames_match, duck_frame


def land(df, order_col, dest, pieces):
    """Write ``df`` as ``pieces`` files in ``order_col`` order, one write after another
    so that files arrive in order. Returns the piece folders' writer for later use."""
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order_col)))
    for i in range(1, pieces + 1):
        ranked.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.mode("append").parquet(dest)


def stream_of(spark, schema, path):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path)


def _two_phase(spark, df, order_col, scratch, schema, job):
    """Land half the files, run, land the rest, run again from the same checkpoint."""
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    first = df.where(F.col(order_col) <= df.approxQuantile(order_col, [0.5], 0.0)[0])
    rest = df.subtract(first)
    land(first, order_col, landing, 3)
    job(stream_of(spark, schema, landing), out, ckpt)
    land(rest, order_col, landing, 3)
    job(stream_of(spark, schema, landing), out, ckpt)
    return out


def test_stream_click_counts_equal_batch_counts(spark, sf001, scratch_dir):
    train = spark.read.parquet(f"{sf001}/click_train.parquet")
    out = _two_phase(spark, train, "row_id", scratch_dir, S.CLICK_TRAIN, SC.click_counts_job)
    expected = duck_frame(sf001, SC.CLICK_COUNTS_SQL)
    assert_frames_match(SC.read_click_counts(spark, out), expected, ["ip", "hour_start"])


def test_stream_running_counts_equal_batch(spark, odd_dir, scratch_dir):
    train = spark.read.parquet(f"{odd_dir}/click_train.parquet")
    out = _two_phase(spark, train, "row_id", scratch_dir, S.CLICK_TRAIN, SC.running_counts_job)
    assert_frames_match(SC.read_running_counts(spark, out),
                        duck_frame(odd_dir, C.GROUP_RUNNING_COUNT_SQL), ["row_id"])


def test_stream_next_click_gap_equal_batch(spark, odd_dir, scratch_dir):
    train = spark.read.parquet(f"{odd_dir}/click_train.parquet")
    out = _two_phase(spark, train, "row_id", scratch_dir, S.CLICK_TRAIN, SC.next_click_gap_job)
    expected = duck_frame(odd_dir, SC.NEXT_CLICK_GAPS_SQL)
    assert_frames_match(SC.read_next_click_gaps(spark, out), expected, ["row_id"])


def test_stream_hourly_attribution_drops_too_late_rows(spark, odd_dir, scratch_dir):
    train = spark.read.parquet(f"{odd_dir}/click_train.parquet")
    out = _two_phase(spark, train, "row_id", scratch_dir, S.CLICK_TRAIN, SC.hourly_attribution_job)
    assert_frames_match(SC.read_hourly_attribution(spark, out), duck_frame(odd_dir, SC.HOURLY_ATTRIBUTION_SQL),
                        ["hour_start"])
    final = SC.read_hourly_attribution(spark, out, include_open=False).toPandas()
    assert final["hour_start"].is_unique


def test_stream_ingest_csv_each_file_once(spark, odd_dir, scratch_dir):
    lines = spark.read.parquet(f"{odd_dir}/click_csv_lines.parquet")
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    for i, name in enumerate(names):
        lines.where(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(landing)
        if i == 1:
            SI.ingest_csv_stream_job(stream_of(spark, S.CLICK_CSV_LINES, landing), out, ckpt)
    SI.ingest_csv_stream_job(stream_of(spark, S.CLICK_CSV_LINES, landing), out, ckpt)
    SI.ingest_csv_stream_job(stream_of(spark, S.CLICK_CSV_LINES, landing), out, ckpt)
    expected = ingest.ingest_click_csv(spark, odd_dir).drop("position").toPandas()
    assert_frames_match(SI.read_ingested(spark, out), expected, ["file_name", "line_no"])
