"""The feature recipe against its plain-SQL statement, on sample tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from clickwise.operators import sequence
from clickwise.plans import features as FP
from tests.helpers import assert_frames_match, duck_frame


@pytest.mark.parametrize(
    "job,sql",
    [
        (FP.click_features, FP.CLICK_FEATURES_SQL),
        (FP.click_features_unwrapped, FP.CLICK_FEATURES_UNWRAPPED_SQL),
        (FP.click_features_leak_free, FP.CLICK_FEATURES_LEAK_FREE_SQL),
        (FP.preview_first_rows_features, FP.PREVIEW_FIRST_ROWS_FEATURES_SQL),
    ],
)
def test_recipe_matches_sql(spark, sf001, job, sql):
    assert_frames_match(job(spark, sf001), duck_frame(sf001, sql), ["row_id"])


def test_recipe_on_odd_rows(spark, odd_dir):
    assert_frames_match(FP.click_features(spark, odd_dir), duck_frame(odd_dir, FP.CLICK_FEATURES_SQL),
                        ["row_id"])


@pytest.mark.parametrize("job,sql", [(FP.click_features, FP.CLICK_FEATURES_SQL),
                                     (FP.click_features_leak_free, FP.CLICK_FEATURES_LEAK_FREE_SQL)])
def test_frequent_ips_match_sql(spark, sf001, job, sql):
    # Small pieces make many ips too frequent for one task.
    key = "spark.clickwise.rowsPerBucket"
    old = spark.conf.get(key)
    spark.conf.set(key, "100")
    try:
        assert_frames_match(job(spark, sf001), duck_frame(sf001, sql), ["row_id"])
    finally:
        spark.conf.set(key, old)


def test_rows_are_shuffled_twice(spark, sf001):
    """Once by ip and once by order range; the third shuffle is that of the apps' table."""
    adaptive = "spark.sql.adaptive.enabled"
    spark.conf.set(adaptive, "false")
    try:
        plan = FP.click_features(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(adaptive, "true")
    assert plan.count("Exchange hashpartitioning") == 3 and plan.count("FileScan") == 2, plan


def test_windows_sort_a_bounded_number_of_clicks(spark, monkeypatch):
    monkeypatch.setattr(FP, "ROWS_PER_SORT", 100)
    ids = {c: F.col("row_id") % 50 for c in ("ip", "app", "device", "os", "channel")}
    clicks = spark.range(3000).withColumnRenamed("id", "row_id").withColumns({**ids, "click_time": F.timestamp_seconds("row_id")})
    plan = FP.add_click_features(clicks)._jdf.queryExecution().toString()
    assert re.search(r"hashpartitioning\(ip#\d+L?, 30\), REPARTITION_BY_NUM", plan)


def test_no_task_sorts_all_clicks_of_a_frequent_ip(spark, monkeypatch):
    """However few tasks there are, an ip with more clicks than one should sort is split."""
    monkeypatch.setattr(FP, "ROWS_PER_SORT", 100)
    split, split_ips = [], FP._split_ips
    monkeypatch.setattr(FP, "_split_ips", lambda rows, *a: split.extend(r[0] for r in rows.select("ip").distinct().collect()) or split_ips(rows, *a))
    ids = {c: F.lit(1) for c in ("app", "device", "os", "channel")}
    ip = F.when(F.col("row_id") < 150, -1).otherwise(F.col("row_id"))
    clicks = spark.range(3000).withColumnRenamed("id", "row_id").withColumns({**ids, "ip": ip, "click_time": F.timestamp_seconds("row_id")})
    FP.add_click_features(clicks)
    assert split == [-1]


def test_sorts_between_windows_carry_no_sets(spark, sf001):
    """A set of an ip's apps in each of its rows makes them many times as wide."""
    plan = FP.click_features(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "collect_set" in plan
    assert not re.search(r"[\[,] ?_we\d+#\d+L?[,\]]", plan)


@pytest.mark.parametrize("job,sql", [(FP.click_features_unwrapped, FP.CLICK_FEATURES_UNWRAPPED_SQL),
                                     (FP.click_features_leak_free, FP.CLICK_FEATURES_LEAK_FREE_SQL)])
def test_more_clicks_are_shared_by_more_tasks(spark, sf001, monkeypatch, job, sql):
    """The session's number of shuffle partitions does not bound the tasks that sort the clicks."""
    monkeypatch.setattr(FP, "ROWS_PER_SORT", 50)
    features = job(spark, sf001)
    assert_frames_match(features, duck_frame(sf001, sql), ["row_id"])
    assert features.rdd.getNumPartitions() == spark.read.parquet(f"{sf001}/click_train.parquet").count() // 50


def test_positions_are_found_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sequence, "ROWS_PER_RANGE", 100)
    ranked = sequence.positions(spark.range(0, 9000, 3, 5), "id")
    assert ranked.where("position * 3 = id").count() == 3000
    assert "30), REPARTITION_BY_NUM" in ranked._jdf.queryExecution().toString()
