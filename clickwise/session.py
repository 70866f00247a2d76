"""Session-level helpers: sizing knobs and the shared scratch location."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

# Largest number of rows one ordered piece of a sequence may hold (see
# operators.sequence); the session setting ``spark.clickwise.rowsPerBucket``
# overrides it.
ROWS_PER_BUCKET = 5_000_000
ROWS_PER_BUCKET_CONF = "spark.clickwise.rowsPerBucket"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def rows_per_bucket(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_BUCKET_CONF, str(ROWS_PER_BUCKET)))


def bucket_count(spark: SparkSession, rows: int, per_bucket: int | None = None) -> int:
    """Number of order-range buckets for a table of ``rows`` rows.

    Enough that none holds more than about ``per_bucket`` rows, and at least one per
    shuffle partition.
    """
    per_bucket = per_bucket or rows_per_bucket(spark)
    return max(math.ceil(rows / per_bucket), shuffle_partitions(spark), 2)


def task_count(spark: SparkSession, rows: int, per_task: int) -> int | None:
    """Tasks for a shuffle of ``rows`` rows, so that each gets about ``per_task``; None if the
    session's own number is enough."""
    tasks = rows // per_task
    return tasks if tasks > shuffle_partitions(spark) else None


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, taken from ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder below the shared scratch location."""
    return f"{checkpoint_root(spark)}/clickwise/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared scratch space and read it back, so that what follows
    does not compute it again. Whoever runs the cluster clears that space."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system of ``path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)
