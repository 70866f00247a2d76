"""Group statistics that grow with new clicks, and scores of clicks as they arrive."""

from __future__ import annotations

from pathlib import Path
from clickwise.plans import features as FP
from tests.helpers import assert_frames_match, duck_frame


def test_added_days_equal_one_run(spark, odd_dir):
    assert_frames_match(FP.updated_group_stats(spark, odd_dir), duck_frame(odd_dir, FP.UPDATED_GROUP_STATS_SQL), ["row_id"])
