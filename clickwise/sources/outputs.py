"""Partitioned outputs that are published only when complete.

A job writes its rows once, partitioned, into a fresh attempt folder
``<out>/_attempts/<attempt>/<col>=<value>/...``; only after that write has
finished does it record, in ``<out>/_commits``, which output parts the attempt
completed. Readers look at the commit records alone and read, for each part, the
newest attempt that completed it. So:

* a reader never sees a part of an attempt that stopped before completing it;
* a rerun replaces earlier outputs (its attempt is newer) instead of appending;
* a restarted job can skip the parts that are already committed.

Nothing is deleted: superseded or aborted attempts stay on disk, unread.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.session import path_exists

COMMITS = "_commits"
ATTEMPTS = "_attempts"


def new_attempt_id() -> str:
    """Attempt ids sort by start time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _commit_schema(part_cols: Sequence[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType(
        [T.StructField(name, dtype) for name, dtype in part_cols]
        + [T.StructField("attempt", T.StringType())]
    )


def write_attempt(df: DataFrame, out_dir: str, attempt: str, partition_by: Sequence[str]) -> str:
    path = f"{out_dir.rstrip('/')}/{ATTEMPTS}/{attempt}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return path


def publish(spark: SparkSession, out_dir: str, attempt: str,
            part_cols: Sequence[tuple[str, T.DataType]], parts: Sequence[tuple]) -> None:
    """Record that ``attempt`` completed ``parts`` (tuples of partition values)."""
    rows = [(*p, attempt) for p in parts]
    records = spark.createDataFrame(rows, _commit_schema(part_cols)).coalesce(1)
    records.write.mode("errorifexists").json(f"{out_dir.rstrip('/')}/{COMMITS}/{attempt}")


def committed_parts(spark: SparkSession, out_dir: str,
                    part_cols: Sequence[tuple[str, T.DataType]]) -> dict[tuple, str]:
    """For each committed part, the newest attempt that completed it."""
    commits = f"{out_dir.rstrip('/')}/{COMMITS}"
    if not path_exists(spark, commits):
        return {}
    names = [n for n, _ in part_cols]
    records = (
        spark.read.schema(_commit_schema(part_cols)).option("recursiveFileLookup", "true")
        .json(commits)
        .groupBy(*names).agg(F.max("attempt").alias("attempt"))
    )
    # One record per output part: a handful of rows.
    return {tuple(r[n] for n in names): r["attempt"] for r in records.collect()}


def read_committed(spark: SparkSession, out_dir: str,
                   part_cols: Sequence[tuple[str, T.DataType]], schema: T.StructType,
                   where: dict | None = None) -> DataFrame:
    """The rows of every committed part (optionally only parts matching ``where``),
    columns in ``schema`` order."""
    names = [n for n, _ in part_cols]
    frames = []
    for part, attempt in sorted(committed_parts(spark, out_dir, part_cols).items()):
        values = dict(zip(names, part))
        if where and any(values[k] != v for k, v in where.items()):
            continue
        base = f"{out_dir.rstrip('/')}/{ATTEMPTS}/{attempt}"
        path = base + "/" + "/".join(f"{n}={values[n]}" for n in names)
        if not path_exists(spark, path):
            continue
        data_schema = T.StructType([f for f in schema.fields if f.name not in names])
        frame = spark.read.schema(data_schema).parquet(path).withColumns({
            n: F.lit(values[n]).cast(dtype) for n, dtype in part_cols
        })
        frames.append(frame.select(*schema.fieldNames()))
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
