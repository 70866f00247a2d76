"""Table profiles and column maxima, each one aggregate pass returned as rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: column_index, column_name, data_type, rows, non_null."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    parts = ", ".join(
        f"{i}, '{f.name}', '{f.dataType.simpleString()}', _nn{i}" for i, f in enumerate(fields)
    )
    return counts.selectExpr(
        f"stack({len(fields)}, {parts}) AS (column_index, column_name, data_type, non_null)",
        "_rows AS rows",
    ).select(
        F.col("column_index").cast("int"), "column_name", "data_type",
        F.col("rows").cast("long"), F.col("non_null").cast("long"),
    )


def column_maxima(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """The largest non-null value of each column as double, one row per column
    (and per ``by`` group): ``feature``, ``max_value``."""
    by = list(by)
    agg = df.groupBy(*by).agg(*[F.max(F.col(c)).cast("double").alias(c) for c in columns])
    parts = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.selectExpr(*by, f"stack({len(columns)}, {parts}) AS (feature, max_value)")
