"""Headed CSV files read straight from storage.

``read_csv_typed`` reads every column as text, keeps the declared columns by
header name (whatever their order; extra columns are ignored) and casts them:
integer columns go through double so labels written ``1.0`` read as 1, and values
that do not parse become null. ``read_csv_inferred`` lets Spark infer the types. ``read_lines``
gives the raw lines with their numbers, for the parser in ``raw_csv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.session import stored

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _cast(col: str, dtype: T.DataType):
    c = F.col(f"`{col}`")
    if isinstance(dtype, _INTEGRAL):
        # "1.0" is a whole number too, but large integers must not pass through double.
        number = c.try_cast("double")
        whole = F.when(number == F.floor(number), number).try_cast(dtype)
        return F.coalesce(c.try_cast(dtype), whole).alias(col)
    return c.try_cast(dtype).alias(col)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType,
                   required: bool = False) -> DataFrame:
    """The declared columns of headed CSV files, bound by header name. Columns the
    files lack are null unless ``required``, which raises instead."""
    raw = spark.read.option("header", True).option("mode", "PERMISSIVE").csv(path)
    present = set(raw.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(_cast(f.name, f.dataType))
        elif required:
            raise ValueError(f"column {f.name!r} missing from {path}")
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV files with column types inferred from the values."""
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .option("preferDate", False).csv(path))


def write_csv(df: DataFrame, path: str) -> str:
    """Headed CSV files without an index column; never replaces an existing folder."""
    df.write.mode("errorifexists").option("header", True).csv(path)
    return path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files below ``path`` as it stands: ``file_name`` (the full
    path), ``line_no`` from 1 and ``line``.

    Large files are read in splits by many tasks. Lines are first numbered within their
    split; the sizes of the splits before it, one row per split, give the rest.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    split = ["file_name", "_start"]
    rows = stored(text.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line")), "csv-lines")
    before = Window.partitionBy("file_name").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*split).agg(F.count("*").alias("_n"), F.min("_id").alias("_first")).select(
        *split, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"))
    number = F.col("_earlier") + F.col("_id") - F.col("_first") + 1
    return rows.join(sizes, split).select("file_name", number.alias("line_no"), "line")
