"""Streaming jobs over labelled clicks arriving in row_id order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.functions.time import epoch_seconds, hour_start
from clickwise.operators.sequence import BUCKET, prior_aggregates, with_order_buckets
from clickwise.streaming.sinks import batch_writer, read_batch, read_batches, run_to_completion, write_batch

# ------------------------------------------------------------ running counts per hour

CLICK_COUNT_SCHEMA = T.StructType([
    T.StructField("ip", T.LongType()),
    T.StructField("hour_start", T.TimestampNTZType()),
    T.StructField("clicks", T.LongType()),
])


def click_counts_job(clicks: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Keep the click count per (ip, clock hour) in the state store and publish the
    updated counts of each micro-batch."""
    counts = clicks.groupBy("ip", hour_start("click_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("clicks"))
    run_to_completion(counts, batch_writer(out_dir), checkpoint, output_mode="update")


def read_click_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current count per (ip, hour): counts only grow, so the largest published one."""
    rows = read_batches(spark, out_dir, CLICK_COUNT_SCHEMA)
    return rows.groupBy("ip", "hour_start").agg(F.max("clicks").alias("clicks"))


# ------------------------------------------------------- running counts per click

RUNNING_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("prior_ip", T.LongType()),
    T.StructField("prior_ip_device_os", T.LongType()),
])
COUNTED_SCHEMA = T.StructType([
    T.StructField("ip", T.LongType()),
    T.StructField("device", T.IntegerType()),
    T.StructField("os", T.IntegerType()),
    T.StructField("clicks", T.LongType()),
])


def running_counts_job(clicks: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Emit every arriving click once with its counts of earlier clicks from its ip
    and from its (ip, device, os).

    The number of clicks of each (ip, device, os) so far is published with every batch, so
    that a repeated batch starts from the same counts. In the next batch these numbers
    stand before the first click.
    """
    counted_dir = f"{out_dir.rstrip('/')}/_counted"

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = read_batch(batch.sparkSession, counted_dir, COUNTED_SCHEMA, batch_id - 1)
        arrived = with_order_buckets(batch, "row_id").withColumn("clicks", F.lit(1).cast("long"))
        rows = arrived.unionByName(before.withColumns({"row_id": F.lit(None).cast("long"), BUCKET: F.lit(-2)}))
        counts = prior_aggregates(rows, ["ip"], ["row_id"], [("prior_ip", "sum", "clicks")], null_keys=[])
        counts = prior_aggregates(counts, ["ip", "device", "os"], ["row_id"], [("prior_ip_device_os", "sum", "clicks")], null_keys=[])
        write_batch(counts.where("row_id is not null").select(
            "row_id", F.coalesce("prior_ip", F.lit(0)).alias("prior_ip"),
            F.when(F.col("os").isNotNull(), F.coalesce("prior_ip_device_os", F.lit(0))).alias("prior_ip_device_os"),
        ), out_dir, batch_id)
        write_batch(rows.groupBy("ip", "device", "os").agg(F.sum("clicks").alias("clicks")), counted_dir, batch_id)

    run_to_completion(clicks.select("row_id", "ip", "device", "os"), handle, checkpoint)


def read_running_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, RUNNING_SCHEMA).drop("batch_id")


# ---------------------------------------------------------------- next-click gap

GAP_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("ip", T.LongType()),
    T.StructField("app", T.IntegerType()),
    T.StructField("device", T.IntegerType()),
    T.StructField("os", T.IntegerType()),
    T.StructField("epoch", T.LongType()),
    T.StructField("waits", T.BooleanType()),
    T.StructField("gap_seconds", T.LongType()),
])


def next_click_gap_job(clicks: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Emit a click's gap to the next click of the same (ip, app, device, os) as soon
    as that click arrives. The last click of each key, which still ``waits`` for its next
    one, is published with every batch and goes before the clicks of the next batch."""
    keys = ["ip", "app", "device", "os"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        waiting = read_batch(batch.sparkSession, out_dir, GAP_SCHEMA, batch_id - 1).where("waits")
        rows = batch.unionByName(waiting.select(*batch.columns))
        following = Window.partitionBy(*keys).orderBy("row_id")
        write_batch(rows.withColumns({
            "waits": F.lead(F.lit(True)).over(following).isNull(),
            "gap_seconds": F.lead("epoch").over(following) - F.col("epoch"),
        }), out_dir, batch_id)

    keyed = clicks.where(F.col("os").isNotNull()).select("row_id", *keys, epoch_seconds("click_time").alias("epoch"))
    run_to_completion(keyed, handle, checkpoint)


def read_next_click_gaps(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, GAP_SCHEMA).where("not waits").select("row_id", "gap_seconds")


# ------------------------------------------------------ hourly windows, late drops


def _ntz(value):
    """A zone-less timestamp literal (through text, so no time zone applies)."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


WINDOW_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampNTZType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("attributed", T.LongType()),
])
_MAX_SCHEMA = T.StructType([T.StructField("max_time", T.TimestampNTZType())])
ALLOWED_LATENESS_HOURS = 3


def hourly_attribution_job(clicks: DataFrame, out_dir: str, checkpoint: str,
                           lateness_hours: int = ALLOWED_LATENESS_HOURS) -> None:
    """Hourly tumbling-window counts of clicks and attributed clicks on click time.

    A click is too late, and dropped, when it is more than ``lateness_hours`` older
    than the latest click time seen before it (in arrival order, which is row_id
    order; within a batch the running maximum is found by ordered pieces, not in
    one task). A window is final, and published once, when the latest time seen is
    at least ``lateness_hours`` past its end. The small carried state -- the latest
    time and the open windows -- is published with each batch.
    """
    state_dir = f"{out_dir.rstrip('/')}/_state"
    final_dir = f"{out_dir.rstrip('/')}/final"
    lag = F.expr(f"INTERVAL {int(lateness_hours)} HOURS")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = read_batches(spark, state_dir, T.StructType([
            *_MAX_SCHEMA.fields, T.StructField("open", T.ArrayType(WINDOW_SCHEMA))]))
        prev = prev.where(F.col("batch_id") < batch_id).orderBy(F.col("batch_id").desc()).limit(1)
        # At most one row: the state left by the previous batch.
        carried = prev.first()
        carried_max = carried["max_time"] if carried else None
        open_rows = [tuple(w) for w in carried["open"]] if carried and carried["open"] else []

        rows = with_order_buckets(batch.select("row_id", "click_time", "is_attributed"), "row_id")
        rows = prior_aggregates(rows, [], ["row_id"], [("_max_before", "max", "click_time")],
                                null_keys=[])
        before = F.greatest(F.col("_max_before"), _ntz(carried_max))
        kept = rows.where(before.isNull() | (F.col("click_time") >= before - lag))
        counts = kept.groupBy(hour_start("click_time").alias("hour_start")).agg(
            F.count(F.lit(1)).alias("clicks"),
            F.count_if(F.col("is_attributed") == 1).alias("attributed"))
        merged = counts.unionByName(spark.createDataFrame(open_rows, WINDOW_SCHEMA)).groupBy(
            "hour_start").agg(F.sum("clicks").alias("clicks"), F.sum("attributed").alias("attributed"))
        batch_max = batch.agg(F.max("click_time")).first()[0]
        new_max = max(t for t in (carried_max, batch_max) if t is not None) if (
            carried_max or batch_max) else None
        done = F.lit(False) if new_max is None else (
            F.col("hour_start") + F.expr("INTERVAL 1 HOUR") <= _ntz(new_max) - lag)
        merged = merged.withColumn("_final", done).persist()
        write_batch(merged.where("_final").drop("_final"), final_dir, batch_id)
        still_open = [tuple(r) for r in merged.where(~F.col("_final")).drop("_final").collect()]
        merged.unpersist()
        # Open windows span the allowed lateness only: a handful of rows.
        state = spark.createDataFrame([(new_max, still_open)], T.StructType([
            *_MAX_SCHEMA.fields, T.StructField("open", T.ArrayType(WINDOW_SCHEMA))]))
        write_batch(state, state_dir, batch_id)

    run_to_completion(clicks.select("row_id", "click_time", "is_attributed"), handle, checkpoint)


def read_hourly_attribution(spark: SparkSession, out_dir: str, include_open: bool = True) -> DataFrame:
    """Published final windows, plus (by default) the windows still open after the
    last batch, which no later click has closed yet."""
    final = read_batches(spark, f"{out_dir.rstrip('/')}/final", WINDOW_SCHEMA).drop("batch_id")
    if not include_open:
        return final
    st = read_batches(spark, f"{out_dir.rstrip('/')}/_state", T.StructType([
        *_MAX_SCHEMA.fields, T.StructField("open", T.ArrayType(WINDOW_SCHEMA))]))
    last = st.orderBy(F.col("batch_id").desc()).limit(1)
    still = last.select(F.explode("open").alias("w")).select("w.*")
    return final.unionByName(still)



# Plain-SQL statements (DuckDB) of the final results, over a view named click_train; the tests check the streams against them.
CLICK_COUNTS_SQL = """SELECT ip, date_trunc('hour', click_time) AS hour_start,
  count(*) AS clicks FROM click_train GROUP BY 1, 2"""

NEXT_CLICK_GAPS_SQL = """SELECT row_id, lead(ep) OVER (PARTITION BY ip, app, device, os ORDER BY row_id)
  - ep AS gap_seconds
FROM (SELECT *, CAST(floor(epoch(click_time)) AS BIGINT) AS ep FROM click_train WHERE os IS NOT NULL)
QUALIFY gap_seconds IS NOT NULL"""

HOURLY_ATTRIBUTION_SQL = """SELECT date_trunc('hour', click_time) AS hour_start,
  count(*) AS clicks, count(*) FILTER (WHERE is_attributed = 1) AS attributed
FROM (SELECT *, max(click_time) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING
      AND 1 PRECEDING) AS m FROM click_train)
WHERE m IS NULL OR click_time >= m - INTERVAL 3 HOURS GROUP BY 1"""
