"""Rounds: cutting, union, splits, features per round, and the written outputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickwise.plans import rounds as R
from tests.helpers import assert_frames_match, duck_frame

CASES = [
    (R.round_chunks, R.ROUND_CHUNKS_SQL, ["row_id"]),
    (R.holdout_rows, R.HOLDOUT_ROWS_SQL, ["row_id"]),
    (R.round_inputs_union, R.ROUND_INPUTS_UNION_SQL, ["round", "seq"]),
    (R.split_labels, R.SPLIT_LABELS_SQL, ["round", "seq"]),
    (R.round_split_summary, R.ROUND_SPLIT_SUMMARY_SQL, ["round", "split", "source"]),
    (R.build_rounds_frame, R.BUILD_ROUNDS_SQL, ["round", "source", "row_id", "click_id"]),
    (R.round_feature_max, R.ROUND_FEATURE_MAX_SQL, ["round", "feature"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_round_job_matches_sql(spark, sf001, job, sql, key):
    assert_frames_match(job(spark, sf001), duck_frame(sf001, sql), key)


def test_build_rounds_on_odd_rows(spark, odd_dir):
    assert_frames_match(R.build_rounds_frame(spark, odd_dir), duck_frame(odd_dir, R.BUILD_ROUNDS_SQL),
                        ["round", "source", "row_id", "click_id"])


def test_written_rounds_equal_plan_and_rerun_replaces(spark, sf001, scratch_dir):
    out = scratch_dir + "/rounds"
    first = R.build_rounds_job(spark, sf001, out)
    expected = duck_frame(sf001, R.BUILD_ROUNDS_SQL)
    assert_frames_match(first, expected, ["round", "source", "row_id", "click_id"])
    again = R.build_rounds_job(spark, sf001, out)
    assert again.count() == len(expected)
    train1 = R.read_rounds(spark, out, again.schema, split="train", round_no=1)
    assert train1.where(F.col("split") != "train").count() == 0
    assert train1.count() == int(((expected["round"] == 1) & (expected["split"] == "train")).sum())


def test_resume_after_stop_keeps_finished_and_ignores_aborted(spark, sf001, scratch_dir):
    from clickwise.sources.outputs import new_attempt_id, write_attempt

    out = scratch_dir + "/resume"
    frame = R.build_rounds_frame(spark, sf001)
    # First run stops after publishing two outputs.
    R.write_rounds(frame.where((F.col("round") == 1) & F.col("split").isin("train", "val")), out,
                   [(1, "train"), (1, "val")])
    kept = R.read_rounds(spark, out, frame.schema).toPandas()
    # A second attempt writes everything but stops before publishing anything.
    write_attempt(frame.where(F.col("round") == 2), out, new_attempt_id(), ["round", "split"])
    resumed = R.resume_build_rounds_job(spark, sf001, out)
    assert_frames_match(resumed, duck_frame(sf001, R.BUILD_ROUNDS_SQL),
                        ["round", "source", "row_id", "click_id"])
    # Resuming a finished build changes nothing.
    again = R.resume_build_rounds_job(spark, sf001, out).toPandas()
    assert len(again) == resumed.count()
    assert len(kept) == int(((again["round"] == 1) & again["split"].isin(["train", "val"])).sum())


def test_stop_after_first_round_keeps_its_files(spark, sf001, scratch_dir, monkeypatch):
    def no_features(rows, n_rows, leak_free_train_labels=False):
        # Made up for the test: rows without features.
        return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                             for f in R.output_schema()])

    monkeypatch.setattr(R, "round_features", no_features)
    out = scratch_dir + "/stopped"
    write = R.write_rounds

    def write_first_only(df, out_dir, parts):
        if parts[0][0] > 1:
            raise RuntimeError("stopped")
        return write(df, out_dir, parts)

    monkeypatch.setattr(R, "write_rounds", write_first_only)
    with pytest.raises(RuntimeError, match="stopped"):
        R.resume_build_rounds_job(spark, sf001, out)
    first = R.read_rounds(spark, out, R.output_schema())
    assert {r["round"] for r in first.select("round").distinct().collect()} == {1}
    monkeypatch.setattr(R, "write_rounds", write)
    resumed = R.resume_build_rounds_job(spark, sf001, out)
    assert set(first.inputFiles()) < set(resumed.inputFiles())
    assert {r["round"] for r in resumed.select("round").distinct().collect()} == {1, 2, 3}


def test_processed_split_profile_laws(spark, sf001):
    prof = R.processed_split_profile(spark, sf001).toPandas().set_index("column_name")
    assert list(prof.index) == R.OUTPUT_COLUMNS
    assert prof.loc["click_id", "non_null"] == 0
    assert prof.loc["is_attributed", "non_null"] == prof.loc["is_attributed", "rows"]
    assert set(prof["data_type"]) <= {"int", "bigint", "float", "string"}
