"""Plan shape: the feature jobs stay in the JVM and push scans down."""

from __future__ import annotations

from clickwise.plans import click_columns as C
from clickwise.plans import features as FP
from clickwise.plans import rounds as R

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plans_have_no_python(spark, sf001):
    for df in (FP.click_features(spark, sf001), R.build_rounds_frame(spark, sf001),
               C.group_running_count(spark, sf001)):
        plan = _plan(df)
        assert not any(n in plan for n in PYTHON_NODES), plan


def test_ordered_features_never_gather_all_rows(spark, sf001):
    """Only summaries (one row per order range) may meet in a single partition."""
    for job in (C.row_positions, C.previous_row_value, C.late_click_rows):
        for part in _plan(job(spark, sf001)).split("Exchange SinglePartition")[1:]:
            assert "Aggregate" in part.splitlines()[1]


def test_single_feature_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(C.group_count_distinct(spark, sf001))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert schemas and all("click_time" not in s and "attributed_time" not in s for s in schemas)
