"""Single-feature jobs against their SQL statements, on sample and odd tables."""

from __future__ import annotations

import pytest

from clickwise.plans import click_columns as C
from clickwise.plans import features as FP
from tests.helpers import assert_frames_match, duck_frame

CASES = [
    (C.group_count, C.GROUP_COUNT_SQL, ["row_id"]),
    (C.group_count_distinct, C.GROUP_COUNT_DISTINCT_SQL, ["row_id"]),
    (C.group_count_distinct_by_app, C.GROUP_COUNT_DISTINCT_BY_APP_SQL, ["row_id"]),
    (C.group_mean, C.GROUP_MEAN_SQL, ["row_id"]),
    (C.group_variance, C.GROUP_VARIANCE_SQL, ["row_id"]),
    (C.group_target_mean, C.GROUP_TARGET_MEAN_SQL, ["row_id"]),
    (C.leak_free_target_mean, C.LEAK_FREE_TARGET_MEAN_SQL, ["row_id"]),
    (C.group_running_count, C.GROUP_RUNNING_COUNT_SQL, ["row_id"]),
    (C.next_event_gap, C.NEXT_EVENT_GAP_SQL, ["row_id"]),
    (C.next_click_gap_by_channel, C.NEXT_CLICK_GAP_BY_CHANNEL_SQL, ["row_id"]),
    (C.next_event_gap_time_ordered, C.NEXT_EVENT_GAP_TIME_ORDERED_SQL, ["row_id"]),
    (C.previous_row_value, C.PREVIOUS_ROW_VALUE_SQL, ["row_id"]),
    (C.hash_bucket, C.HASH_BUCKET_SQL, ["row_id"]),
    (C.bucketed_next_click_gap, C.BUCKETED_NEXT_CLICK_GAP_SQL, ["row_id"]),
    (C.click_time_parts, C.CLICK_TIME_PARTS_SQL, ["row_id"]),
    (C.row_positions, C.ROW_POSITIONS_SQL, ["row_id"]),
    (C.late_click_rows, C.LATE_CLICK_ROWS_SQL, ["row_id"]),
    (C.class_weighted_rows, C.CLASS_WEIGHTED_ROWS_SQL, ["row_id"]),
    (C.preview_head, C.PREVIEW_HEAD_SQL, ["row_id"]),
    (C.first_rows, C.FIRST_ROWS_SQL, ["row_id"]),
    (C.table_profile, C.TABLE_PROFILE_SQL, ["column_index"]),
    (C.click_quality_report, C.CLICK_QUALITY_REPORT_SQL, ["rule"]),
    (FP.feature_max, FP.FEATURE_MAX_SQL, ["feature"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd_dir, job, sql, key):
    assert_frames_match(job(spark, odd_dir), duck_frame(odd_dir, sql), key)
