"""Hand-made rows with known features, wrapping, time zones and empty input."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from clickwise import schema as S
from clickwise.plans.features import FEATURES, add_click_features

T = dt.datetime
# Made-up clicks: tied times, a group of one, a negative gap, a late row, a new day,
# and rows without labels.
GOLDEN_ROWS = [
    (0, 1, 3, 1, 13, 100, T(2017, 11, 6, 14, 0, 0), None, 0),
    (1, 1, 3, 1, 13, 100, T(2017, 11, 6, 14, 0, 0), None, 1),
    (2, 2, 3, 1, 19, 200, T(2017, 11, 6, 14, 0, 5), None, 0),
    (3, 1, 3, 1, 13, 200, T(2017, 11, 6, 16, 0, 0), None, 0),
    (4, 1, 9, 2, 13, 100, T(2017, 11, 6, 16, 30, 0), None, 0),
    (5, 1, 3, 1, 13, 100, T(2017, 11, 6, 15, 0, 0), None, None),
    (6, 1, 3, 1, 13, 100, T(2017, 11, 7, 4, 0, 0), None, None),
    (7, 3, 9, 1, 19, 300, T(2017, 11, 7, 4, 0, 1), None, None),
]

# Expected features of the rows above, one list per feature in row order.
GOLDEN = {
    "hour": [14, 14, 14, 16, 16, 15, 4, 4],
    "day": [6, 6, 6, 6, 6, 6, 7, 7],
    "X0": [2, 2, 1, 2, 2, 2, 2, 1],
    "X1": [0, 1, 0, 2, 0, 3, 4, 0],
    "X2": [3, 3, 1, 3, 3, 3, 1, 1],
    "X3": [2, 2, 1, 2, 2, 2, 2, 1],
    "X4": [1, 1, 1, 1, 1, 1, 1, 1],
    "X5": [2, 2, 1, 2, 2, 2, 2, 1],
    "X6": [2, 2, 2, 2, 2, 2, 2, 2],
    "X7": [0, 1, 0, 2, 3, 4, 5, 0],
    "X8": [1, 1, 1, 1, 1, 1, 1, 1],
    "ip_tcount": [2, 2, 1, 2, 2, 1, 1, 1],
    "ip_app_count": [5, 5, 1, 5, 1, 5, 5, 1],
    "ip_app_os_count": [5, 5, 1, 5, 1, 5, 5, 1],
    "ip_tchan_count": [0.916667, 0.916667, 0, 0, 0.916667, 0.916667, 0, 0],
    "ip_app_os_var": [23.8, 23.8, 0, 23.8, 0, 23.8, 23.8, 0],
    "ip_app_channel_var_day": [0.25, 0.25, 0, 0, 0, 0.25, 0.25, 0],
    "ip_app_channel_mean_hour": [11.75, 11.75, 14, 16, 16, 11.75, 11.75, 4],
    "ip_app_channel_mean_attrib": [0.5, 0.5, 0, 0, 0, 0.5, 0.5, None],
    "nextClick": [0, 7200, 1490023168, -3600, 1490014208, 46800, 1489972736, 1489972736],
    "nextClick_shift": [0, 0, 7200, 1490023168, -3600, 1490014208, 46800, 1489972736],
}


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=1e-5, abs_tol=1e-5)


@pytest.mark.parametrize("rows_per_bucket", ["2", "1000"])
def test_golden_rows(spark, rows_per_bucket):
    key = "spark.clickwise.rowsPerBucket"
    old = spark.conf.get(key)
    spark.conf.set(key, rows_per_bucket)
    try:
        df = spark.createDataFrame(GOLDEN_ROWS, S.CLICK_TRAIN)
        got = add_click_features(df).orderBy("row_id").toPandas()
    finally:
        spark.conf.set(key, old)
    for name, expected in GOLDEN.items():
        values = [None if v != v else v for v in got[name].tolist()]
        assert all(_close(a, b) for a, b in zip(values, expected)), (name, values, expected)


def test_counts_wrap_like_narrow_unsigned_columns(spark):
    # Made-up clicks: one ip on 300 apps, all in one hour.
    rows = [(i, 7, i, 1, 1, 1, T(2031, 3, 6, 14, 0, 0), None, 0) for i in range(300)]
    df = spark.createDataFrame(rows, S.CLICK_TRAIN)
    wrapped = add_click_features(df).select("X3").distinct().collect()
    exact = add_click_features(df, wrap=False).select("X3").distinct().collect()
    assert [r.X3 for r in wrapped] == [300 % 256] and [r.X3 for r in exact] == [300]


def test_time_parts_ignore_the_session_zone(spark):
    from clickwise.functions.time import epoch_seconds, hour_of_day

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # A wall-clock time inside a daylight-saving gap of that zone.
        df = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:30:00' AS t")
        row = df.select(hour_of_day("t").alias("h"), epoch_seconds("t").alias("e")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (row.h, row.e) == (2, 1710037800)


def test_empty_table_keeps_the_schema(spark):
    df = spark.createDataFrame([], S.CLICK_TRAIN)
    out = add_click_features(df)
    assert out.count() == 0
    assert set(FEATURES) <= set(out.columns)
