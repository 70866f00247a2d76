"""Ordered operators over event sequences that stay safe when one key is huge.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one task;
a key holding a third of the table would then hold a third of the table in one
task. Instead, the order column is cut into value ranges ("buckets") from
approximate quantiles. Each operator

1. works inside each (key, bucket) piece with a window -- a piece is at most one
   bucket's share of the rows;
2. reduces every piece to one summary row (count, sum, first or last value);
3. carries values across pieces with a window over the summaries of a key, which
   has at most one row per bucket;
4. joins the carried values back on (key, bucket), the same columns the rows are
   already partitioned by, so the rows are not shuffled a second time.

With no key at all the summaries are one row per bucket. The same steps run at every
size; only the number of buckets follows the number of rows.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.session import bucket_count, rows_per_bucket, task_count

BUCKET = "_order_bucket"
# Rows of an ordered range when whole rows are numbered, about, and of the task that sorts it.
ROWS_PER_RANGE = 1_000_000


def spread(df: DataFrame, keys: Sequence[str], tasks: int | None) -> DataFrame:
    """``df`` shuffled by ``keys`` to ``tasks`` tasks, which the windows and joins on these keys
    then keep. With None they shuffle it themselves, to the session's number of tasks."""
    return df if tasks is None else df.repartition(tasks, *keys)


def order_bounds(df: DataFrame, order_col: str, buckets: int) -> list[float]:
    """Inner boundaries splitting the values of ``order_col`` into ``buckets`` ranges."""
    probs = [i / buckets for i in range(1, buckets)]
    err = 1.0 / (4 * buckets)
    qs = df.approxQuantile(order_col, probs, err)
    return sorted({float(q) for q in qs if q is not None})


def order_ranges(
    df: DataFrame,
    order_col: str,
    buckets: int | None = None,
    rows: int | None = None,
    dense: bool = False,
    out: str = BUCKET,
) -> tuple[DataFrame, Column]:
    """Add ``out``: the index of the value range of ``order_col`` holding the row. Also
    returns a condition that holds for the last row of each range but the last.

    Ranges are contiguous in order, so range order is row order. Their number follows
    the session's sizing rule (``session.bucket_count``) from ``rows`` (counted if not
    given). ``dense`` says that the values are positions from 0 on, so that ranges are
    plain arithmetic; otherwise they are cut at quantiles.
    """
    if buckets is None:
        rows = df.count() if rows is None else rows
        buckets = bucket_count(df.sparkSession, rows)
    if dense:
        width = max(1, -(-(rows or 0) // buckets))
        position = F.col(order_col)
        return df.withColumn(out, F.floor(position / width).cast("int")), F.pmod(position + 1, F.lit(width)) == 0
    bounds = order_bounds(df, order_col, buckets)
    tmp = f"{out}_value"
    # A bound is the largest value of its range. The largest double keeps the list long
    # enough for a table without rows.
    splits = [float("-inf"), *(math.nextafter(b, math.inf) for b in bounds), sys.float_info.max, float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep")
    staged = df.withColumn(tmp, F.col(order_col).cast("double"))
    bucket = F.coalesce(F.col(out).cast("int"), F.lit(-1))
    return bucketizer.transform(staged).withColumn(out, bucket).drop(tmp), F.col(order_col).cast("double").isin(bounds)


def with_order_buckets(
    df: DataFrame,
    order_col: str,
    buckets: int | None = None,
    rows: int | None = None,
    out: str = BUCKET,
) -> DataFrame:
    """:func:`order_ranges` without the condition."""
    return order_ranges(df, order_col, buckets, rows, out=out)[0]


def _any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def _mask_null_keys(expr: Column, null_keys: Sequence[str]) -> Column:
    if not null_keys:
        return expr
    return F.when(_any_null(null_keys), F.lit(None)).otherwise(expr)


def _add(a: Column, b: Column) -> Column:
    """Null-aware sum of two partial sums: null only if both are null."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def prior_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: Sequence[tuple[str, str, str | None]],
    null_keys: Sequence[str] | None = None,
    bucket: str = BUCKET,
    tasks: int | None = None,
) -> DataFrame:
    """Aggregates over the earlier rows of each row's key group, in ``order_by`` order.

    ``aggs`` holds ``(output, kind, column)`` with kind ``count`` (earlier rows),
    ``count_nonnull``, ``sum`` or ``max`` of ``column``. The row itself is never
    included. Rows with a null in ``null_keys`` (default: ``keys``) get null.
    ``df`` must carry ``bucket`` from :func:`with_order_buckets` on the first
    ``order_by`` column. ``tasks`` share the rows (see :func:`spread`).
    """
    keys = list(keys)
    null_keys = keys if null_keys is None else list(null_keys)
    part = [*keys, bucket]
    w_local = (
        Window.partitionBy(*part).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    )
    w_carry = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)

    local_cols, summary_aggs, carry_cols = {}, [], []
    for out, kind, col in aggs:
        lname, sname, cname = f"_{out}_local", f"_{out}_piece", f"_{out}_carry"
        if kind == "count":
            local_cols[lname] = F.count(F.lit(1)).over(w_local)
            summary_aggs.append(F.count(F.lit(1)).alias(sname))
            carry_cols.append(F.sum(sname).over(w_carry).alias(cname))
        elif kind == "count_nonnull":
            local_cols[lname] = F.count(col).over(w_local)
            summary_aggs.append(F.count(col).alias(sname))
            carry_cols.append(F.sum(sname).over(w_carry).alias(cname))
        elif kind == "sum":
            local_cols[lname] = F.sum(col).over(w_local)
            summary_aggs.append(F.sum(col).alias(sname))
            carry_cols.append(F.sum(sname).over(w_carry).alias(cname))
        elif kind == "max":
            local_cols[lname] = F.max(col).over(w_local)
            summary_aggs.append(F.max(col).alias(sname))
            carry_cols.append(F.max(sname).over(w_carry).alias(cname))
        else:
            raise ValueError(f"unknown prior aggregate kind {kind!r}")

    local = spread(df, part, tasks).withColumns(local_cols)
    # Summaries come from the windowed rows, which are already partitioned by
    # (key, bucket): the aggregate needs no further shuffle of the rows.
    carry = local.groupBy(*part).agg(*summary_aggs).select(*part, *carry_cols)
    joined = local.join(carry, part, "left")

    results = {}
    for out, kind, _ in aggs:
        lcol, ccol = F.col(f"_{out}_local"), F.col(f"_{out}_carry")
        if kind in ("count", "count_nonnull"):
            value = lcol + F.coalesce(ccol, F.lit(0))
        elif kind == "sum":
            value = _add(lcol, ccol)
        else:
            value = F.greatest(lcol, ccol)
        results[out] = _mask_null_keys(value, null_keys)
    drop = [c for out, _, _ in aggs for c in (f"_{out}_local", f"_{out}_carry")]
    return joined.withColumns(results).drop(*drop)


def _neighbour_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    out: str,
    direction: str,
    null_keys: Sequence[str] | None,
    bucket: str,
    tasks: int | None = None,
) -> DataFrame:
    keys = list(keys)
    null_keys = keys if null_keys is None else list(null_keys)
    step = F.lead if direction == "next" else F.lag
    part = [*keys, bucket]
    w_local = Window.partitionBy(*part).orderBy(*order_by)
    w_carry = Window.partitionBy(*keys).orderBy(bucket)
    order_struct = F.struct(*order_by)
    pick = F.min_by if direction == "next" else F.max_by
    has, loc = f"_{out}_has", f"_{out}_local"
    edge, carry = f"_{out}_edge", f"_{out}_carry"

    local = spread(df, part, tasks).withColumns({
        has: step(F.lit(True)).over(w_local),
        loc: step(F.col(value)).over(w_local),
    })
    summary = (
        local.groupBy(*part)
        .agg(pick(F.col(value), order_struct).alias(edge))
        .select(*part, step(F.col(edge)).over(w_carry).alias(carry))
    )
    joined = local.join(summary, part, "left")
    result = F.when(F.col(has).isNotNull(), F.col(loc)).otherwise(F.col(carry))
    return joined.withColumn(out, _mask_null_keys(result, null_keys)).drop(has, loc, carry)


def next_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    out: str,
    null_keys: Sequence[str] | None = None,
    bucket: str = BUCKET,
    tasks: int | None = None,
) -> DataFrame:
    """``value`` of the next row of the same key group in ``order_by`` order; null if none.
    ``tasks`` share the rows (see :func:`spread`)."""
    return _neighbour_value(df, keys, order_by, value, out, "next", null_keys, bucket, tasks)


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    out: str,
    null_keys: Sequence[str] | None = None,
    bucket: str = BUCKET,
) -> DataFrame:
    """``value`` of the previous row of the same key group; null for the first row."""
    return _neighbour_value(df, keys, order_by, value, out, "previous", null_keys, bucket)


def previous_in_table(df: DataFrame, keys: Sequence[str], order_col: str, value: str, out: str,
                      ends_range: Column, bucket: str = BUCKET, tasks: int | None = None) -> DataFrame:
    """``value`` of the row before, whatever its group, within few ``keys`` such as rounds.

    ``df`` and ``ends_range`` come from :func:`order_ranges`. The last row of each range is
    also sent to the next one, where it goes before the first row, so the rows are
    shuffled once, to ``tasks`` tasks (see :func:`spread`), and no range waits for another.
    """
    ahead = F.explode(F.when(ends_range, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
    sent = df.withColumn("_ahead", ahead).withColumn(bucket, F.col(bucket) + F.col("_ahead"))
    order = Window.partitionBy(*keys, bucket).orderBy(order_col)
    return spread(sent, [*keys, bucket], tasks).withColumn(out, F.lag(value).over(order)).where("_ahead = 0").drop("_ahead")


def frequent_values(df: DataFrame, key: str, rows: int, most: int) -> list:
    """Values of ``key`` that hold more than ``most`` rows or, in a small table, more than an
    ordered piece (``session.bucket_count``). There are fewer of them than ``rows / most``
    or than pieces."""
    most = min(most, rows / bucket_count(df.sparkSession, rows))
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n"))
    return [row[0] for row in counts.where(F.col("n") > most).select(key).collect()]


def positions(
    df: DataFrame,
    order_col: str,
    out: str = "position",
    keys: Sequence[str] = (),
    buckets: int | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Dense 0-based rank of each row by ``order_col`` (within ``keys`` if given).

    Ties in ``order_col`` are not ranked apart; pass a unique column. ``rows``, an
    upper bound on the rows of ``df``, saves counting it.
    """
    staged, tasks = df, None
    if BUCKET not in df.columns:
        spark = df.sparkSession
        rows = df.count() if rows is None else rows
        buckets = buckets or bucket_count(spark, rows, min(ROWS_PER_RANGE, rows_per_bucket(spark)))
        staged = with_order_buckets(df, order_col, buckets)
        tasks = task_count(spark, rows, ROWS_PER_RANGE)
    ranked = prior_aggregates(staged, keys, [order_col], [(out, "count", None)], null_keys=[], tasks=tasks)
    ranked = ranked.withColumn(out, F.col(out).cast("long"))
    return ranked if BUCKET in df.columns else ranked.drop(BUCKET)
