"""Encoders against SQL, plus the save-and-load round trip."""

from __future__ import annotations

import pytest
from clickwise.plans import encoders as E
from tests.helpers import assert_frames_match, duck_frame

CASES = [
    (E.fit_one_hot_encoder, E.FIT_ONE_HOT_ENCODER_SQL, ["feature", "value"]),
    (E.one_hot_apply, E.ONE_HOT_APPLY_SQL, ["row_id"]),
    (E.categorical_index, E.CATEGORICAL_INDEX_SQL, ["feature", "value"]),
    (E.categorical_encode_rows, E.CATEGORICAL_ENCODE_ROWS_SQL, ["row_id"]),
    (E.encoder_roundtrip, E.FIT_ONE_HOT_ENCODER_SQL, ["feature", "value"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_encoder_job_matches_sql(spark, odd_dir, job, sql, key):
    assert_frames_match(job(spark, odd_dir), duck_frame(odd_dir, sql), key)
