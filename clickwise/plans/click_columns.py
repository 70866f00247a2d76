"""Single click features and per-click checks, each keyed by ``row_id``.

Every job reads the labelled clicks and returns one row per click (or one row per
matching click), built from the same operators as the full recipe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.keys import composite_key, hash_bucket as md5_bucket
from clickwise.functions.time import day_of_month, epoch_seconds, hour_of_day
from clickwise.operators.group_stats import GroupStat, add_group_stats
from clickwise.operators.sequence import (
    BUCKET,
    next_value,
    positions,
    previous_value,
    prior_aggregates,
    with_order_buckets,
)
from clickwise.plans.features import NEXT_CLICK_SENTINEL, SEQUENCE_KEYS, first_clicks
from clickwise.sources import tables


def _clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.click_train(spark, tables_dir).withColumns({
        "hour": hour_of_day("click_time"),
        "day": day_of_month("click_time"),
    })


def _one_stat(spark, tables_dir, stat: GroupStat, cast: str) -> DataFrame:
    out = add_group_stats(_clicks(spark, tables_dir), [stat])
    return out.select("row_id", F.col(stat.name).cast(cast).alias(stat.name))


def group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks from the same ip in the same day of month and hour, exact."""
    return _one_stat(spark, tables_dir, GroupStat("clicks", "count", ("ip", "day", "hour")), "long")


def group_count_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct apps clicked by the click's ip, exact."""
    return _one_stat(spark, tables_dir,
                     GroupStat("distinct_apps", "count_distinct", ("ip",), "app"), "long")


def group_count_distinct_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct channels showing the click's app. The app table is tiny, so it is
    attached with a broadcast join planned from its measured size."""
    return _one_stat(spark, tables_dir,
                     GroupStat("distinct_channels", "count_distinct", ("app",), "channel"), "long")


def group_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean click hour of the (ip, app, channel) group."""
    return _one_stat(spark, tables_dir,
                     GroupStat("mean_hour", "mean", ("ip", "app", "channel"), "hour"), "double")


def group_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample variance of click hour in the (ip, app, os) group; 0 for one row."""
    return _one_stat(spark, tables_dir,
                     GroupStat("var_hour", "var", ("ip", "app", "os"), "hour"), "double")


def group_target_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribution rate of the (ip, app, channel) group, the row's own label included."""
    return _one_stat(spark, tables_dir,
                     GroupStat("attrib_mean", "mean", ("ip", "app", "channel"), "is_attributed"),
                     "double")


def leak_free_target_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribution rate of the earlier clicks (smaller row_id) of the (ip, app,
    channel) group; the row's own and later labels are never read."""
    df = with_order_buckets(tables.click_train(spark, tables_dir), "row_id")
    out = prior_aggregates(
        df, ["ip", "app", "channel"], ["row_id"],
        [("_s", "sum", "is_attributed"), ("_n", "count_nonnull", "is_attributed")],
    )
    mean = F.when(F.col("_n") > 0, F.col("_s").cast("double") / F.col("_n"))
    return out.select("row_id", mean.alias("prior_attrib_mean"))


def group_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier clicks in file order from the same ip, and the same ip, device and os."""
    df = with_order_buckets(tables.click_train(spark, tables_dir), "row_id")
    df = prior_aggregates(df, ["ip"], ["row_id"], [("prior_ip", "count", None)])
    df = prior_aggregates(df, ["ip", "device", "os"], ["row_id"],
                          [("prior_ip_device_os", "count", None)])
    return df.select("row_id", F.col("prior_ip").cast("long"),
                     F.col("prior_ip_device_os").cast("long"))


def next_event_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds to the next click in file order with the same ip, app, device and os;
    negative when that click is logged earlier, null when none follows."""
    df = tables.click_train(spark, tables_dir).withColumn("_t", epoch_seconds("click_time"))
    df = next_value(with_order_buckets(df, "row_id"), list(SEQUENCE_KEYS), ["row_id"], "_t", "_next")
    return df.select("row_id", (F.col("_next") - F.col("_t")).alias("gap_seconds"))


def next_click_gap_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds to the next click in file order with the same ip, app, device, os and
    channel: repeats of one ad by one user."""
    df = tables.click_train(spark, tables_dir).withColumn("_t", epoch_seconds("click_time"))
    df = next_value(with_order_buckets(df, "row_id"), [*SEQUENCE_KEYS, "channel"], ["row_id"], "_t", "_next")
    return df.select("row_id", (F.col("_next") - F.col("_t")).alias("gap_seconds"))


def next_event_gap_time_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds to the same key's next click in time order (ties by row_id), so late
    rows take their true place; never negative, null for the last click."""
    df = tables.click_train(spark, tables_dir).withColumn("_t", epoch_seconds("click_time"))
    df = next_value(with_order_buckets(df, "_t"), list(SEQUENCE_KEYS), ["_t", "row_id"], "_t", "_next")
    return df.select("row_id", (F.col("_next") - F.col("_t")).alias("gap_seconds"))


def _next_click(df: DataFrame, keys: list[str]) -> DataFrame:
    df = df.withColumn("_t", epoch_seconds("click_time"))
    df = next_value(df, keys, ["row_id"], "_t", "_next")
    gap = F.coalesce(F.col("_next"), F.lit(NEXT_CLICK_SENTINEL).cast("long")) - F.col("_t")
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    return df.withColumn("nextClick", F.when(null_key, F.lit(None)).otherwise(gap).cast("float"))


def previous_row_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The previous row's (by row_id, whatever its key) next-click gap; 0 for the
    first row and where that gap is null."""
    df = with_order_buckets(tables.click_train(spark, tables_dir), "row_id")
    df = _next_click(df, list(SEQUENCE_KEYS))
    df = previous_value(df, [], ["row_id"], "nextClick", "_prev", null_keys=[])
    return df.select("row_id", F.coalesce(F.col("_prev"), F.lit(0.0)).cast("float")
                     .alias("nextClick_shift"))


def hash_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text key ``ip_app_device_os`` and its stable MD5 bucket among 2^26."""
    df = tables.click_train(spark, tables_dir)
    key = composite_key(*SEQUENCE_KEYS)
    return df.select("row_id", key.alias("category_key"), md5_bucket(key).alias("bucket"))


def bucketed_next_click_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-click gap keyed by hash bucket: keys that share a bucket share one
    sequence, as a fixed-size bucket array would make them."""
    df = tables.click_train(spark, tables_dir)
    df = df.withColumn("_bucket_key", md5_bucket(composite_key(*SEQUENCE_KEYS)))
    df = _next_click(with_order_buckets(df, "row_id"), ["_bucket_key"])
    return df.select("row_id", "nextClick")


def click_time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour, day of month and epoch seconds of the zone-less click time."""
    df = tables.click_train(spark, tables_dir)
    return df.select(
        "row_id",
        hour_of_day("click_time").alias("hour"),
        day_of_month("click_time").alias("day"),
        epoch_seconds("click_time").alias("epoch_seconds"),
    )


def row_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 0-based file position of every click from the order of row_id."""
    return positions(tables.click_train(spark, tables_dir).select("row_id"), "row_id")


def _with_running_max_time(df: DataFrame) -> DataFrame:
    df = with_order_buckets(df, "row_id")
    return prior_aggregates(df, [], ["row_id"], [("max_earlier_time", "max", "click_time")],
                            null_keys=[])


def late_click_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks logged after a later click: click_time before the largest click_time of
    all rows with a smaller row_id, and by how many seconds."""
    df = _with_running_max_time(tables.click_train(spark, tables_dir).select("row_id", "click_time"))
    late = df.where(F.col("click_time") < F.col("max_earlier_time"))
    return late.select(
        "row_id", "click_time", "max_earlier_time",
        (epoch_seconds("max_earlier_time") - epoch_seconds("click_time")).alias("lateness_seconds"),
    )


def class_weighted_rows(spark: SparkSession, tables_dir: str, positive_weight: float = 200.0) -> DataFrame:
    """The training weight of every click: ``positive_weight`` for attributed clicks, 1 otherwise."""
    from clickwise.operators.model import class_weight

    df = tables.click_train(spark, tables_dir)
    return df.select("row_id", "is_attributed",
                     class_weight("is_attributed", positive_weight).alias("weight"))


def preview_head(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` clicks in file order (a top-n by row_id)."""
    return tables.click_train(spark, tables_dir).orderBy("row_id").limit(n)


def first_rows(spark: SparkSession, tables_dir: str, n: int = 10_000) -> DataFrame:
    """Debug read: the first ``n`` clicks in file order, chosen by row_id rank."""
    return first_clicks(tables.click_train(spark, tables_dir), n)


# Data rules the features rely on, in report order.
QUALITY_RULES = (
    "os_null", "channel_null", "ip_out_of_range", "id_out_of_range", "label_invalid",
    "attributed_time_mismatch", "attributed_before_click", "late_row", "repeated_click",
)


def click_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many labelled clicks break each data rule; every rule is reported."""
    df = with_order_buckets(tables.click_train(spark, tables_dir), "row_id")
    df = prior_aggregates(df, [], ["row_id"], [("max_earlier_time", "max", "click_time")],
                          null_keys=[])
    same_cols = ["ip", "app", "device", "os", "channel", "click_time"]
    prev = F.struct(*same_cols)
    df = df.withColumn("_row", prev)
    df = previous_value(df, [], ["row_id"], "_row", "_prev_row", null_keys=[])
    repeated = F.col("_prev_row").isNotNull()
    for c in same_cols:
        repeated = repeated & F.col(f"_row.{c}").eqNullSafe(F.col(f"_prev_row.{c}"))

    def out16(c):
        return (F.col(c) < 0) | (F.col(c) > 65535)

    rules = {
        "os_null": F.col("os").isNull(),
        "channel_null": F.col("channel").isNull(),
        "ip_out_of_range": (F.col("ip") < 0) | (F.col("ip") > 4294967295),
        "id_out_of_range": out16("app") | out16("device") | out16("os") | out16("channel"),
        "label_invalid": ~F.coalesce(F.col("is_attributed").isin(0, 1), F.lit(False)),
        "attributed_time_mismatch": (
            (F.col("attributed_time").isNull() & (F.col("is_attributed") == 1))
            | (F.col("attributed_time").isNotNull() & (F.col("is_attributed") == 0))
        ),
        "attributed_before_click": F.col("attributed_time") < F.col("click_time"),
        "late_row": F.col("click_time") < F.col("max_earlier_time"),
        "repeated_click": repeated,
    }
    counts = df.agg(*[
        F.count_if(F.coalesce(rules[r], F.lit(False))).alias(r) for r in QUALITY_RULES
    ])
    stack = ", ".join(f"'{r}', {r}" for r in QUALITY_RULES)
    return counts.selectExpr(f"stack({len(QUALITY_RULES)}, {stack}) AS (rule, rows)")


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, type, row count and non-null count of every labelled-click column."""
    from clickwise.operators.profile import table_profile as profile

    return profile(tables.click_train(spark, tables_dir))


# Plain-SQL statements (DuckDB) of the jobs above, over a view named click_train; the tests check the jobs against them.
_BASE = """(SELECT *, CAST(hour(click_time) AS INTEGER) AS hour, CAST(day(click_time) AS INTEGER) AS day,
  CAST(floor(epoch(click_time)) AS BIGINT) AS ep FROM click_train)"""

GROUP_COUNT_SQL = f"""SELECT row_id, count(*) OVER (PARTITION BY ip, day, hour) AS clicks FROM {_BASE}"""

GROUP_COUNT_DISTINCT_SQL = """SELECT t.row_id, g.distinct_apps FROM click_train t
LEFT JOIN (SELECT ip, count(DISTINCT app) AS distinct_apps FROM click_train GROUP BY ip) g USING (ip)"""

GROUP_COUNT_DISTINCT_BY_APP_SQL = """SELECT t.row_id, g.distinct_channels FROM click_train t
LEFT JOIN (SELECT app, count(DISTINCT channel) AS distinct_channels FROM click_train GROUP BY app) g
USING (app)"""

GROUP_MEAN_SQL = f"""SELECT row_id, CASE WHEN channel IS NULL THEN NULL ELSE
  avg(hour) OVER (PARTITION BY ip, app, channel) END AS mean_hour FROM {_BASE}"""

GROUP_VARIANCE_SQL = f"""SELECT row_id, CASE WHEN os IS NULL THEN NULL ELSE
  coalesce(var_samp(hour) OVER (PARTITION BY ip, app, os), 0) END AS var_hour FROM {_BASE}"""

GROUP_TARGET_MEAN_SQL = """SELECT row_id, CASE WHEN channel IS NULL THEN NULL ELSE
  avg(is_attributed) OVER (PARTITION BY ip, app, channel) END AS attrib_mean FROM click_train"""

LEAK_FREE_TARGET_MEAN_SQL = """SELECT row_id, CASE WHEN channel IS NULL THEN NULL ELSE
  avg(is_attributed) OVER (PARTITION BY ip, app, channel ORDER BY row_id
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS prior_attrib_mean FROM click_train"""

GROUP_RUNNING_COUNT_SQL = """SELECT row_id,
  row_number() OVER (PARTITION BY ip ORDER BY row_id) - 1 AS prior_ip,
  CASE WHEN os IS NULL THEN NULL ELSE
    row_number() OVER (PARTITION BY ip, device, os ORDER BY row_id) - 1 END AS prior_ip_device_os
FROM click_train"""

NEXT_EVENT_GAP_SQL = f"""SELECT row_id, CASE WHEN os IS NULL THEN NULL ELSE
  lead(ep) OVER (PARTITION BY ip, app, device, os ORDER BY row_id) - ep END AS gap_seconds
FROM {_BASE}"""

NEXT_CLICK_GAP_BY_CHANNEL_SQL = f"""SELECT row_id, CASE WHEN os IS NULL OR channel IS NULL THEN NULL ELSE
  lead(ep) OVER (PARTITION BY ip, app, device, os, channel ORDER BY row_id) - ep END AS gap_seconds
FROM {_BASE}"""

NEXT_EVENT_GAP_TIME_ORDERED_SQL = f"""SELECT row_id, CASE WHEN os IS NULL THEN NULL ELSE
  lead(ep) OVER (PARTITION BY ip, app, device, os ORDER BY click_time, row_id) - ep END AS gap_seconds
FROM {_BASE}"""

PREVIOUS_ROW_VALUE_SQL = f"""SELECT row_id,
  CAST(coalesce(lag(nc) OVER (ORDER BY row_id), 0) AS FLOAT) AS nextClick_shift
FROM (SELECT row_id, CAST(CASE WHEN os IS NULL THEN NULL ELSE
  coalesce(lead(ep) OVER (PARTITION BY ip, app, device, os ORDER BY row_id), 3000000000) - ep END
  AS FLOAT) AS nc FROM {_BASE})"""

HASH_BUCKET_SQL = """SELECT row_id, k AS category_key,
  CAST(('0x' || substr(md5(k), 1, 8))::BIGINT % 67108864 AS BIGINT) AS bucket
FROM (SELECT row_id, CAST(ip AS VARCHAR) || '_' || CAST(app AS VARCHAR) || '_' ||
  CAST(device AS VARCHAR) || '_' || CAST(os AS VARCHAR) AS k FROM click_train)"""

BUCKETED_NEXT_CLICK_GAP_SQL = f"""SELECT row_id, CAST(CASE WHEN bk IS NULL THEN NULL ELSE
  coalesce(lead(ep) OVER (PARTITION BY bk ORDER BY row_id), 3000000000) - ep END AS FLOAT) AS nextClick
FROM (SELECT row_id, ep, CAST(('0x' || substr(md5(CAST(ip AS VARCHAR) || '_' || CAST(app AS VARCHAR)
  || '_' || CAST(device AS VARCHAR) || '_' || CAST(os AS VARCHAR)), 1, 8))::BIGINT % 67108864 AS BIGINT)
  AS bk FROM {_BASE})"""

CLICK_TIME_PARTS_SQL = f"""SELECT row_id, hour, day, ep AS epoch_seconds FROM {_BASE}"""

ROW_POSITIONS_SQL = """SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS position FROM click_train"""

LATE_CLICK_ROWS_SQL = """SELECT row_id, click_time, m AS max_earlier_time,
  CAST(floor(epoch(m)) - floor(epoch(click_time)) AS BIGINT) AS lateness_seconds
FROM (SELECT row_id, click_time, max(click_time) OVER (ORDER BY row_id
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM click_train)
WHERE click_time < m"""

CLASS_WEIGHTED_ROWS_SQL = """SELECT row_id, is_attributed,
  CASE WHEN is_attributed = 1 THEN 200.0 ELSE 1.0 END::DOUBLE AS weight FROM click_train"""

PREVIEW_HEAD_SQL = """SELECT * FROM click_train ORDER BY row_id LIMIT 5"""

FIRST_ROWS_SQL = """SELECT * FROM click_train ORDER BY row_id LIMIT 10000"""

TABLE_PROFILE_SQL = """SELECT CAST(column_index AS INTEGER) AS column_index, column_name, data_type,
  CAST(rows AS BIGINT) AS rows, CAST(non_null AS BIGINT) AS non_null FROM (
  SELECT 0 AS column_index, 'row_id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(row_id) AS non_null FROM click_train
  UNION ALL SELECT 1, 'ip', 'bigint', count(*), count(ip) FROM click_train
  UNION ALL SELECT 2, 'app', 'int', count(*), count(app) FROM click_train
  UNION ALL SELECT 3, 'device', 'int', count(*), count(device) FROM click_train
  UNION ALL SELECT 4, 'os', 'int', count(*), count(os) FROM click_train
  UNION ALL SELECT 5, 'channel', 'int', count(*), count(channel) FROM click_train
  UNION ALL SELECT 6, 'click_time', 'timestamp_ntz', count(*), count(click_time) FROM click_train
  UNION ALL SELECT 7, 'attributed_time', 'timestamp_ntz', count(*), count(attributed_time) FROM click_train
  UNION ALL SELECT 8, 'is_attributed', 'int', count(*), count(is_attributed) FROM click_train)"""

CLICK_QUALITY_REPORT_SQL = """WITH t AS (
  SELECT *, max(click_time) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
    lag(ip) OVER w AS p_ip, lag(app) OVER w AS p_app, lag(device) OVER w AS p_device,
    lag(os) OVER w AS p_os, lag(channel) OVER w AS p_channel, lag(click_time) OVER w AS p_time,
    row_number() OVER w AS rn
  FROM click_train WINDOW w AS (ORDER BY row_id)),
c AS (SELECT
  count(*) FILTER (WHERE os IS NULL) AS os_null,
  count(*) FILTER (WHERE channel IS NULL) AS channel_null,
  count(*) FILTER (WHERE ip < 0 OR ip > 4294967295) AS ip_out_of_range,
  count(*) FILTER (WHERE app < 0 OR app > 65535 OR device < 0 OR device > 65535
                   OR os < 0 OR os > 65535 OR channel < 0 OR channel > 65535) AS id_out_of_range,
  count(*) FILTER (WHERE is_attributed IS NULL OR is_attributed NOT IN (0, 1)) AS label_invalid,
  count(*) FILTER (WHERE (attributed_time IS NULL AND is_attributed = 1)
                      OR (attributed_time IS NOT NULL AND is_attributed = 0)) AS attributed_time_mismatch,
  count(*) FILTER (WHERE attributed_time < click_time) AS attributed_before_click,
  count(*) FILTER (WHERE click_time < m) AS late_row,
  count(*) FILTER (WHERE rn > 1 AND ip IS NOT DISTINCT FROM p_ip AND app IS NOT DISTINCT FROM p_app
    AND device IS NOT DISTINCT FROM p_device AND os IS NOT DISTINCT FROM p_os
    AND channel IS NOT DISTINCT FROM p_channel AND click_time IS NOT DISTINCT FROM p_time) AS repeated_click
  FROM t)
SELECT rule, CAST(rows AS BIGINT) AS rows FROM (UNPIVOT c ON os_null, channel_null, ip_out_of_range,
  id_out_of_range, label_invalid, attributed_time_mismatch, attributed_before_click, late_row,
  repeated_click INTO NAME rule VALUE rows)"""
