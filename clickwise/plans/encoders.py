"""Categorical encoders of the click ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators.encoding import (
    apply_one_hot,
    capped_index,
    encode_capped,
    fit_one_hot,
    frequency_counts,
    load_vocabulary,
    save_vocabulary,
    top_values,
)
from clickwise.schema import ID_COLUMNS
from clickwise.session import scratch_path
from clickwise.sources import tables

# Values ranked by frequency per feature before the rest share one index.
KEPT_CATEGORIES = 99


def fit_one_hot_encoder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-hot vocabulary of ip, app, device, os and channel learned from the
    unlabelled test clicks, saved to the shared scratch space and loaded back."""
    path = fit_one_hot_encoder_job(spark, tables_dir, scratch_path(spark, "one_hot_vocabulary"))
    return load_vocabulary(spark, path)


def fit_one_hot_encoder_job(spark: SparkSession, tables_dir: str, path: str) -> str:
    """Fit the vocabulary and save it at ``path`` for later jobs."""
    return save_vocabulary(fit_one_hot(tables.click_test(spark, tables_dir), ID_COLUMNS), path)


def encoder_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, save to the shared scratch space, and load the vocabulary back."""
    return fit_one_hot_encoder(spark, tables_dir)


def one_hot_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled click encoded with the vocabulary of the test clicks; unseen
    values are counted and ignored."""
    vocab = fit_one_hot_encoder(spark, tables_dir)
    return apply_one_hot(tables.click_train(spark, tables_dir), vocab, ID_COLUMNS, "row_id")


def categorical_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency index of every id value of the labelled clicks, all but the 99 most
    frequent per column pooled at index 99."""
    return capped_index(tables.click_train(spark, tables_dir), ID_COLUMNS, KEPT_CATEGORIES)


def categorical_encode_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled click's ids mapped to their capped frequency index."""
    train = tables.click_train(spark, tables_dir)
    # At most 99 rows per column, computed once for the five lookups.
    top = top_values(frequency_counts(train, ID_COLUMNS), KEPT_CATEGORIES).checkpoint()
    encoded = encode_capped(train.select("row_id", *ID_COLUMNS), top, ID_COLUMNS, KEPT_CATEGORIES)
    return encoded.select("row_id", *[F.col(f"{f}_index") for f in ID_COLUMNS])


# Plain-SQL statements (DuckDB) of the encoder jobs, used by the tests.
_PAIRS = """(SELECT 'ip' AS feature, CAST(ip AS BIGINT) AS value FROM {t}
  UNION ALL SELECT 'app', CAST(app AS BIGINT) FROM {t}
  UNION ALL SELECT 'device', CAST(device AS BIGINT) FROM {t}
  UNION ALL SELECT 'os', CAST(os AS BIGINT) FROM {t}
  UNION ALL SELECT 'channel', CAST(channel AS BIGINT) FROM {t})"""

FIT_ONE_HOT_ENCODER_SQL = f"""WITH v AS (SELECT DISTINCT feature, value FROM {_PAIRS.format(t='click_test')}
    WHERE value IS NOT NULL),
  s AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS slot FROM v),
  n AS (SELECT feature, count(*) AS c,
        list_position(['ip', 'app', 'device', 'os', 'channel'], feature) AS o FROM v GROUP BY feature),
  off AS (SELECT feature, coalesce(sum(c) OVER (ORDER BY o ROWS BETWEEN UNBOUNDED PRECEDING
          AND 1 PRECEDING), 0) AS off FROM n)
SELECT feature, value, CAST(slot AS INTEGER) AS slot, CAST(slot + off AS INTEGER) AS "column"
FROM s JOIN off USING (feature)"""

ONE_HOT_APPLY_SQL = f"""WITH vocab AS ({FIT_ONE_HOT_ENCODER_SQL}),
  p AS (SELECT row_id, 'ip' AS feature, CAST(ip AS BIGINT) AS value FROM click_train
        UNION ALL SELECT row_id, 'app', app FROM click_train
        UNION ALL SELECT row_id, 'device', device FROM click_train
        UNION ALL SELECT row_id, 'os', os FROM click_train
        UNION ALL SELECT row_id, 'channel', channel FROM click_train)
SELECT row_id, CAST(coalesce(list_sort(list("column") FILTER (WHERE "column" IS NOT NULL)), [])
         AS INTEGER[]) AS active_columns,
  CAST(count(*) FILTER (WHERE value IS NOT NULL AND "column" IS NULL) AS INTEGER) AS unknown_features
FROM p LEFT JOIN vocab USING (feature, value) GROUP BY row_id"""

CATEGORICAL_INDEX_SQL = f"""SELECT feature, value, CAST(rows AS BIGINT) AS rows,
  CAST(CASE WHEN rk <= 99 THEN rk - 1 ELSE 99 END AS INTEGER) AS "index"
FROM (SELECT feature, value, count(*) AS rows,
        row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) AS rk
      FROM {_PAIRS.format(t='click_train')} WHERE value IS NOT NULL GROUP BY feature, value)"""

CATEGORICAL_ENCODE_ROWS_SQL = f"""WITH ix AS ({CATEGORICAL_INDEX_SQL})
SELECT t.row_id,
  (SELECT "index" FROM ix WHERE feature = 'ip' AND value = t.ip) AS ip_index,
  (SELECT "index" FROM ix WHERE feature = 'app' AND value = t.app) AS app_index,
  (SELECT "index" FROM ix WHERE feature = 'device' AND value = t.device) AS device_index,
  (SELECT "index" FROM ix WHERE feature = 'os' AND value = t.os) AS os_index,
  (SELECT "index" FROM ix WHERE feature = 'channel' AND value = t.channel) AS channel_index
FROM click_train t"""
