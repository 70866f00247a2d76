"""The click feature recipe: 21 columns added to every click.

Per click: ``hour`` and ``day`` of month; distinct counts X0, X2-X6, X8; running
counts X1 and X7 (earlier clicks in file order); row counts ``ip_tcount``,
``ip_app_count``, ``ip_app_os_count``; sample variances (``ip_tchan_count`` is a
variance despite its name); means of hour and of the label over (ip, app,
channel); ``nextClick``, seconds to the next click of the same (ip, app, device,
os) in file order, or ``3000000000`` minus the click's time when none follows; and
``nextClick_shift``, the previous row's ``nextClick`` across the whole table.

Counts are narrowed the way unsigned 8-, 16- and 32-bit columns narrow, wrapping
on overflow, unless ``wrap=False``. Fractions are ``float``. A null key makes the
features keyed on it null.

All keys but one begin with the ip, so the rows are shuffled by ip once and every group
statistic, running count and gap is a window over them. Ips with more rows than one task
should order are few; their rows take another way: group tables with partial aggregates
(``operators.group_stats``), and sequences cut into order ranges (``operators.sequence``).
A second shuffle by order range gives each row the gap of the row before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.functions.numeric import nan_to_null, wrap_unsigned
from clickwise.functions.time import day_of_month, epoch_seconds, hour_of_day
from clickwise.operators.group_stats import GroupStat, add_group_stats, group_tables
from clickwise.operators.sequence import (
    BUCKET,
    frequent_values,
    next_value,
    order_ranges,
    previous_in_table,
    prior_aggregates,
)
from clickwise.operators.stored_stats import merge_stats, partial_stats, with_stored_stats
from clickwise.session import bucket_count, rows_per_bucket, shuffle_partitions, stored, task_count
from clickwise.sources import tables

# Clicks that one task sorts by ip at a time, about, and the most of one ip: a dozen windows
# follow each other there, and several of their sorts are in memory together.
ROWS_PER_SORT = 200_000
# Clicks with all their features that one task sorts by position, about.
ROWS_PER_RANGE = 500_000

# Value assumed for "the next click" when a key has no later click, in epoch seconds.
NEXT_CLICK_SENTINEL = 3_000_000_000

# Group statistics of the recipe: name, kind, group keys, value column.
GROUP_STATS = (
    GroupStat("X0", "count_distinct", ("ip",), "channel"),
    GroupStat("X2", "count_distinct", ("ip", "day"), "hour"),
    GroupStat("X3", "count_distinct", ("ip",), "app"),
    GroupStat("X4", "count_distinct", ("ip", "app"), "os"),
    GroupStat("X5", "count_distinct", ("ip",), "device"),
    GroupStat("X6", "count_distinct", ("app",), "channel"),
    GroupStat("X8", "count_distinct", ("ip", "device", "os"), "app"),
    GroupStat("ip_tcount", "count", ("ip", "day", "hour")),
    GroupStat("ip_app_count", "count", ("ip", "app")),
    GroupStat("ip_app_os_count", "count", ("ip", "app", "os")),
    GroupStat("ip_tchan_count", "var", ("ip", "day", "channel"), "hour"),
    GroupStat("ip_app_os_var", "var", ("ip", "app", "os"), "hour"),
    GroupStat("ip_app_channel_var_day", "var", ("ip", "app", "channel"), "day"),
    GroupStat("ip_app_channel_mean_hour", "mean", ("ip", "app", "channel"), "hour"),
    GroupStat("ip_app_channel_mean_attrib", "mean", ("ip", "app", "channel"), "is_attributed"),
)

# Running counts of earlier clicks: name and group keys.
RUNNING_COUNTS = (("X1", ("ip", "device", "os")), ("X7", ("ip",)))

# Key of a next-click sequence.
SEQUENCE_KEYS = ("ip", "app", "device", "os")

# Unsigned width each count is narrowed to.
COUNT_BITS = {
    "X0": 8, "X1": 32, "X2": 8, "X3": 8, "X4": 8, "X5": 16, "X6": 32, "X7": 32, "X8": 32,
    "ip_tcount": 16, "ip_app_count": 16, "ip_app_os_count": 16,
}

FRACTIONS = (
    "ip_tchan_count",
    "ip_app_os_var",
    "ip_app_channel_var_day",
    "ip_app_channel_mean_hour",
    "ip_app_channel_mean_attrib",
)

FEATURES = (
    "hour", "day", "X0", "X1", "X2", "X3", "X4", "X5", "X6", "X7", "X8",
    "ip_tcount", "ip_app_count", "ip_app_os_count", *FRACTIONS, "nextClick", "nextClick_shift",
)


def _whole_ips(rows: DataFrame, prefix: list[str], order_col: str, label: str, leak_free: bool, tasks: int) -> DataFrame:
    """The ip-keyed columns by windows over rows that are shuffled by ip once, to ``tasks``
    tasks. Columns of one key share a window. Windows of coarser keys come first and use a
    sorting by the finer keys after them: Spark moves a coarser window that comes later below
    the finer ones, and then their sorts carry its sets of distinct values in every row."""
    ip = [*prefix, "ip"]
    number = lambda c: nan_to_null(F.col(c)).cast("double")

    def add(df: DataFrame, keys: tuple[str, ...], ordered: bool = False, **columns) -> DataFrame:
        window = Window.partitionBy(*ip, *keys)
        window = window.orderBy(order_col) if ordered else window
        known = F.lit(True)
        for k in ("ip", *keys):
            known = known & F.col(k).isNotNull()
        return df.withColumns({name: F.when(known, column(window)) for name, column in columns.items()})

    whole = lambda w: w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    count = lambda w: F.count(F.lit(1)).over(whole(w))
    distinct = lambda c: lambda w: F.size(F.collect_set(c).over(whole(w))).cast("long")
    variance = lambda c: lambda w: F.coalesce(F.var_samp(number(c)).over(whole(w)), F.lit(0.0))
    mean = lambda c, frame=whole: lambda w: F.avg(number(c)).over(frame(w))
    earlier = lambda w: F.row_number().over(w) - 1

    # With their number given, Spark does not merge partitions by the few bytes of the ids.
    out = rows.repartition(tasks, *ip)
    out = add(out, (), True, X0=distinct("channel"), X3=distinct("app"), X5=distinct("device"), X7=earlier)
    out = out.sortWithinPartitions(*ip, "app", "os", "device", order_col)
    out = add(out, ("app",), X4=distinct("os"), ip_app_count=count)
    out = add(out, ("app", "os"), ip_app_os_count=count, ip_app_os_var=variance("hour"))
    out = add(out, ("app", "os", "device"), True, _next_epoch=lambda w: F.lead("_epoch").over(w))
    out = add(out, ("device", "os"), True, X1=earlier, X8=distinct("app"))
    out = add(out, ("app", "channel"), leak_free, ip_app_channel_var_day=variance("day"), ip_app_channel_mean_hour=mean("hour"),
              ip_app_channel_mean_attrib=mean(label, before if leak_free else whole))
    out = out.sortWithinPartitions(*ip, "day", "hour")
    out = add(out, ("day",), X2=lambda w: F.bit_count(F.bit_or(F.expr("shiftleft(1, hour)")).over(w)).cast("long"))
    out = add(out, ("day", "hour"), ip_tcount=count)
    return add(out, ("day", "channel"), ip_tchan_count=variance("hour"))


def _split_ips(rows: DataFrame, prefix: list[str], order_col: str, label: str, leak_free: bool) -> DataFrame:
    """The same columns for ips of any size: groups are aggregated before they are shuffled,
    sequences are cut into order ranges."""
    tasks = task_count(rows.sparkSession, rows.count(), ROWS_PER_SORT)
    stats = [s for s in GROUP_STATS if s.keys[0] == "ip" and s.name != "ip_app_channel_mean_attrib"]
    channel = ("ip", "app", "channel")
    if not leak_free:
        stats.append(GroupStat("ip_app_channel_mean_attrib", "mean", channel, label))
    out = add_group_stats(rows, [s.with_prefix(prefix) for s in stats], tasks)
    for name, keys in RUNNING_COUNTS:
        out = prior_aggregates(out, [*prefix, *keys], [order_col], [(name, "count", None)], tasks=tasks)
    if leak_free:
        sums = [("_label_sum", "sum", label), ("_label_n", "count_nonnull", label)]
        out = prior_aggregates(out, [*prefix, *channel], [order_col], sums, tasks=tasks)
        mean = F.when(F.col("_label_n") > 0, F.col("_label_sum") / F.col("_label_n"))
        out = out.withColumn("ip_app_channel_mean_attrib", mean).drop("_label_sum", "_label_n")
    return next_value(out, [*prefix, *SEQUENCE_KEYS], [order_col], "_epoch", "_next_epoch", tasks=tasks)


def _typed(df: DataFrame, wrap: bool, exact: bool) -> DataFrame:
    """Gaps from ``_epoch`` and ``_next_epoch``, and all features in their final types."""
    known = F.lit(True)
    for k in SEQUENCE_KEYS:
        known = known & F.col(k).isNotNull()
    gap = F.coalesce(F.col("_next_epoch"), F.lit(NEXT_CLICK_SENTINEL).cast("long")) - F.col("_epoch")
    gap = F.when(known, gap)
    typed = {"hour": F.col("hour").cast("int"), "day": F.col("day").cast("int"),
             "nextClick": gap if exact else gap.cast("float")}
    for name, bits in COUNT_BITS.items():
        c = F.col(name).cast("long")
        typed[name] = wrap_unsigned(c, bits) if wrap and not exact else c
    for name in FRACTIONS:
        c = F.col(name).cast("double")
        typed[name] = c if exact else c.cast("float")
    return df.withColumns(typed).drop("_epoch", "_next_epoch")


def add_click_features(
    df: DataFrame,
    *,
    order_col: str = "row_id",
    partition: Sequence[str] = (),
    label_col: str = "is_attributed",
    wrap: bool = True,
    leak_free: bool = False,
    exact: bool = False,
    buckets: int | None = None,
    rows: int | None = None,
    dense: bool = False,
) -> DataFrame:
    """Add the recipe's features to ``df`` (which needs the ids, ``click_time`` and
    ``order_col``; ``label_col`` may be absent, giving a null target mean).

    ``partition`` prefixes every key, so each partition value (a round) is
    featurized alone and no sequence crosses it. ``leak_free`` replaces the target
    mean with the mean label of earlier rows of the group only. ``exact`` keeps
    counts unwrapped, gaps as whole seconds and fractions as double. ``rows`` saves
    counting ``df``; ``dense`` says that ``order_col`` holds positions from 0 on.
    """
    prefix = list(partition)
    if label_col not in df.columns:
        df = df.withColumn(label_col, F.lit(None).cast("int"))
    rows = df.count() if rows is None else rows
    base = _with_time_parts(df)
    buckets = buckets or bucket_count(df.sparkSession, rows, min(ROWS_PER_RANGE, rows_per_bucket(df.sparkSession)))
    staged, ends_range = order_ranges(base, order_col, buckets, rows, dense)
    frequent = frequent_values(df, "ip", rows, ROWS_PER_SORT)
    is_frequent = F.coalesce(F.col("ip").isin(frequent), F.lit(False))
    tasks = max(shuffle_partitions(df.sparkSession), rows // ROWS_PER_SORT)
    out = _whole_ips(staged.where(~is_frequent) if frequent else staged, prefix, order_col, label_col, leak_free, tasks)
    if frequent:
        # Each group table and each sequence reads these rows again, so they are written once.
        apart = stored(staged.where(is_frequent), "frequent-ips")
        out = out.unionByName(_split_ips(apart, prefix, order_col, label_col, leak_free))
    # Apps are 16-bit numbers, which bounds this table.
    channels = group_tables(base, [s.with_prefix(prefix) for s in GROUP_STATS if s.name == "X6"])
    for keys, table in channels.items():
        out = out.join(F.broadcast(table), list(keys), "left")

    out = _typed(out, wrap, exact)
    out = previous_in_table(out, prefix, order_col, "nextClick", "nextClick_shift", ends_range,
                            tasks=task_count(df.sparkSession, rows, ROWS_PER_SORT))
    return out.withColumn("nextClick_shift", F.coalesce("nextClick_shift", F.lit(0).cast("long" if exact else "float"))).drop(BUCKET)


# What is kept of earlier clicks, so that arriving ones get their features from it.
KEPT_STATS = (*GROUP_STATS, *(GroupStat(name, "count", keys) for name, keys in RUNNING_COUNTS))


def _with_time_parts(clicks: DataFrame) -> DataFrame:
    return clicks.withColumns({
        "hour": hour_of_day("click_time"),
        "day": day_of_month("click_time"),
        "_epoch": epoch_seconds("click_time"),
    })


def keep_clicks(clicks: DataFrame, kept: DataFrame | None = None, partition: Sequence[str] = ()) -> DataFrame:
    """The partial statistics (``KEPT_STATS``) of ``clicks`` and of all clicks behind ``kept``.
    Clicks have their ``hour`` and ``day`` or a ``click_time``, and ``is_attributed`` if known."""
    stats = [s.with_prefix(partition) for s in KEPT_STATS]
    if "is_attributed" not in clicks.columns:
        clicks = clicks.withColumn("is_attributed", F.lit(None).cast("int"))
    added = partial_stats(clicks if "hour" in clicks.columns else _with_time_parts(clicks), stats)
    return added if kept is None else merge_stats(kept, added, stats)


def add_arriving_features(clicks: DataFrame, kept: DataFrame, *, order_col: str, partition: Sequence[str] = ()) -> DataFrame:
    """The recipe's features of newly arrived ``clicks``.

    ``kept`` (from :func:`keep_clicks`) covers all earlier clicks and the arrived ones, as
    if all stood in one table with the arrived ones at its end. Next clicks are looked for
    among the arrived ones only; the first of these has no previous row, so its
    ``nextClick_shift`` is 0.
    """
    prefix = list(partition)
    rows = _with_time_parts(clicks)
    out = with_stored_stats(rows, kept, [s.with_prefix(prefix) for s in KEPT_STATS])
    earlier = {}
    for name, keys in RUNNING_COUNTS:
        backwards = Window.partitionBy(*prefix, *keys).orderBy(F.col(order_col).desc())
        earlier[name] = F.col(name) - F.row_number().over(backwards)
    following = Window.partitionBy(*prefix, *SEQUENCE_KEYS).orderBy(order_col)
    out = _typed(out.withColumns({**earlier, "_next_epoch": F.lead("_epoch").over(following)}), True, False)
    before = F.lag("nextClick").over(Window.partitionBy(*prefix).orderBy(order_col))
    return out.withColumn("nextClick_shift", F.coalesce(before, F.lit(0).cast("float")))


def updated_group_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group statistics of every labelled click, kept day by day: the clicks of each date are
    added to the stored statistics of the dates before, whose clicks are not read again.
    Clicks without a time are added first."""
    clicks = tables.click_train(spark, tables_dir)
    rows = _with_time_parts(clicks).withColumn("_date", F.to_date("click_time"))
    kept = None
    # One step per date, as a daily job would run them.
    for date in sorted((r[0] for r in rows.select("_date").distinct().collect()), key=str):
        added = partial_stats(rows.where(F.col("_date").eqNullSafe(F.lit(date))), GROUP_STATS)
        kept = stored(added if kept is None else merge_stats(kept, added, GROUP_STATS), "daily-stats")
    names = [s.name for s in GROUP_STATS]
    if kept is None:
        kept = partial_stats(rows, GROUP_STATS)
    return with_stored_stats(rows, kept, GROUP_STATS).select("row_id", *names)


def _features_of(df: DataFrame, **kw) -> DataFrame:
    return add_click_features(df, **kw).select("row_id", *FEATURES)


def click_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 21 features for every labelled click, keyed by ``row_id``; ``click_time``
    is dropped."""
    return _features_of(tables.click_train(spark, tables_dir))


def click_features_unwrapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The features with exact counts instead of counts wrapped to narrow widths."""
    return _features_of(tables.click_train(spark, tables_dir), wrap=False)


def click_features_leak_free(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The features with a target mean over earlier clicks' labels only, so a row's
    own label never leaks into its features."""
    return _features_of(tables.click_train(spark, tables_dir), leak_free=True)


def first_clicks(df: DataFrame, n: int, order_col: str = "row_id") -> DataFrame:
    """The first ``n`` rows by ``order_col`` (all rows if fewer), independent of storage
    order. Each task keeps its own first ``n``, so the table is never sorted whole."""
    return df.orderBy(order_col).limit(n)


def preview_first_rows_features(spark: SparkSession, tables_dir: str, n: int = 10_000) -> DataFrame:
    """Feature preview on the first ``n`` labelled clicks with the label withheld: the
    features are computed over those rows alone, so the target mean is null."""
    head = first_clicks(tables.click_train(spark, tables_dir), n).drop("is_attributed")
    return _features_of(head)


def _recipe_sql(wrap: bool = True, leak_free: bool = False, source: str = "click_train",
                part: str = "", order: str = "row_id", keep: str = "b.row_id",
                exact: bool = False) -> str:
    """The recipe in plain SQL (DuckDB dialect) with whole-group windows; used to
    check the distributed plan on small tables. ``part`` prefixes every key,
    ``order`` is the file-order column and ``keep`` the leading output columns."""
    p = f"{part}, " if part else ""
    bp = f"b.{part}, " if part else ""

    def w(expr: str, bits: int) -> str:
        return f"({expr}) % {1 << bits}" if wrap and not exact else expr

    def f(expr: str) -> str:
        return expr if exact else f"CAST({expr} AS FLOAT)"

    if leak_free:
        frame = (f"OVER (PARTITION BY {bp}b.ip, b.app, b.channel ORDER BY b.{order} "
                 "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")
        attrib = (f"CASE WHEN b.channel IS NULL THEN NULL ELSE sum(b.is_attributed) {frame} / "
                  f"nullif(count(b.is_attributed) {frame}, 0) END")
    else:
        attrib = "g_iac.m_attr"
    lag_over = f"OVER (PARTITION BY {part} ORDER BY {order})" if part else f"OVER (ORDER BY {order})"
    return f"""
WITH b AS (
  SELECT *, CAST(hour(click_time) AS INTEGER) AS hour, CAST(day(click_time) AS INTEGER) AS day,
         CAST(floor(epoch(click_time)) AS BIGINT) AS ep
  FROM {source}),
g_ip AS (SELECT {p}ip, count(DISTINCT channel) AS X0, count(DISTINCT app) AS X3,
                count(DISTINCT device) AS X5 FROM b WHERE ip IS NOT NULL GROUP BY {p}ip),
g_ip_day AS (SELECT {p}ip, day, count(DISTINCT hour) AS X2 FROM b GROUP BY {p}ip, day),
g_ip_app AS (SELECT {p}ip, app, count(DISTINCT os) AS X4, count(*) AS c FROM b GROUP BY {p}ip, app),
g_app AS (SELECT {p}app, count(DISTINCT channel) AS X6 FROM b GROUP BY {p}app),
g_ido AS (SELECT {p}ip, device, os, count(DISTINCT app) AS X8 FROM b
          WHERE os IS NOT NULL GROUP BY {p}ip, device, os),
g_idh AS (SELECT {p}ip, day, hour, count(*) AS c FROM b GROUP BY {p}ip, day, hour),
g_iao AS (SELECT {p}ip, app, os, count(*) AS c, coalesce(var_samp(hour), 0) AS v FROM b
          WHERE os IS NOT NULL GROUP BY {p}ip, app, os),
g_idc AS (SELECT {p}ip, day, channel, coalesce(var_samp(hour), 0) AS v FROM b
          WHERE channel IS NOT NULL GROUP BY {p}ip, day, channel),
g_iac AS (SELECT {p}ip, app, channel, coalesce(var_samp(day), 0) AS v_day, avg(hour) AS m_hour,
                 avg(is_attributed) AS m_attr FROM b WHERE channel IS NOT NULL
          GROUP BY {p}ip, app, channel),
seq AS (
  SELECT {bp}b.{order},
    CASE WHEN b.os IS NULL THEN NULL
         ELSE row_number() OVER (PARTITION BY {bp}b.ip, b.device, b.os ORDER BY b.{order}) - 1 END AS X1,
    row_number() OVER (PARTITION BY {bp}b.ip ORDER BY b.{order}) - 1 AS X7,
    CASE WHEN b.os IS NULL THEN NULL
         ELSE coalesce(lead(b.ep) OVER (PARTITION BY {bp}b.ip, b.app, b.device, b.os ORDER BY b.{order}),
                       3000000000) - b.ep END AS nc,
    {attrib} AS m_attr
  FROM b LEFT JOIN g_iac USING ({p}ip, app, channel)),
seq2 AS (
  SELECT *, coalesce(lag({f('nc')}) {lag_over}, 0) AS ncs FROM seq)
SELECT {keep}, b.hour, b.day,
  CAST({w('g_ip.X0', 8)} AS BIGINT) AS X0, CAST(seq2.X1 AS BIGINT) AS X1,
  CAST({w('g_ip_day.X2', 8)} AS BIGINT) AS X2, CAST({w('g_ip.X3', 8)} AS BIGINT) AS X3,
  CAST({w('g_ip_app.X4', 8)} AS BIGINT) AS X4, CAST({w('g_ip.X5', 16)} AS BIGINT) AS X5,
  CAST(g_app.X6 AS BIGINT) AS X6, CAST(seq2.X7 AS BIGINT) AS X7, CAST(g_ido.X8 AS BIGINT) AS X8,
  CAST({w('g_idh.c', 16)} AS BIGINT) AS ip_tcount,
  CAST({w('g_ip_app.c', 16)} AS BIGINT) AS ip_app_count,
  CAST({w('g_iao.c', 16)} AS BIGINT) AS ip_app_os_count,
  {f('g_idc.v')} AS ip_tchan_count, {f('g_iao.v')} AS ip_app_os_var,
  {f('g_iac.v_day')} AS ip_app_channel_var_day,
  {f('g_iac.m_hour')} AS ip_app_channel_mean_hour,
  {f('seq2.m_attr')} AS ip_app_channel_mean_attrib,
  {f('seq2.nc')} AS nextClick, {f('seq2.ncs')} AS nextClick_shift
FROM b
JOIN seq2 USING ({p}{order})
LEFT JOIN g_ip USING ({p}ip)
LEFT JOIN g_ip_day USING ({p}ip, day)
LEFT JOIN g_ip_app USING ({p}ip, app)
LEFT JOIN g_app USING ({p}app)
LEFT JOIN g_ido USING ({p}ip, device, os)
LEFT JOIN g_idh USING ({p}ip, day, hour)
LEFT JOIN g_iao USING ({p}ip, app, os)
LEFT JOIN g_idc USING ({p}ip, day, channel)
LEFT JOIN g_iac USING ({p}ip, app, channel)
"""


# Plain-SQL statement (DuckDB) of click_features, click_features_unwrapped and click_features_leak_free.
CLICK_FEATURES_SQL = _recipe_sql()
CLICK_FEATURES_UNWRAPPED_SQL = _recipe_sql(wrap=False)
CLICK_FEATURES_LEAK_FREE_SQL = _recipe_sql(leak_free=True)
UPDATED_GROUP_STATS_SQL = f"SELECT row_id, {', '.join(s.name for s in GROUP_STATS)} FROM ({CLICK_FEATURES_UNWRAPPED_SQL})"


def feature_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest value of every new feature before narrowing: exact counts, whole
    second gaps, double fractions. The overflow check for the narrow widths."""
    from clickwise.operators.profile import column_maxima

    feats = add_click_features(tables.click_train(spark, tables_dir), exact=True)
    return column_maxima(feats, FEATURES)


# Plain-SQL statement (DuckDB) of feature_max.
FEATURE_MAX_SQL = (
    "WITH f AS (" + _recipe_sql(exact=True) + ") SELECT feature, CAST(max_value AS DOUBLE) AS max_value "
    "FROM (UNPIVOT (SELECT " + ", ".join(f"CAST(max({c}) AS DOUBLE) AS {c}" for c in FEATURES)
    + " FROM f) ON " + ", ".join(FEATURES) + " INTO NAME feature VALUE max_value)"
)

# Plain-SQL statement (DuckDB) of preview_first_rows_features: the recipe over the first 10,000
# clicks by row_id, label withheld.
PREVIEW_FIRST_ROWS_FEATURES_SQL = _recipe_sql(
    source="(SELECT * EXCLUDE (is_attributed), CAST(NULL AS INTEGER) AS is_attributed "
           "FROM click_train ORDER BY row_id LIMIT 10000)"
)
