"""Rounds built from CSV files: against the plain-SQL rounds, and for other file cuts."""

from __future__ import annotations

from pathlib import Path

import duckdb

from clickwise.plans import rounds as R
from clickwise.sources import csv_files
from tests.helpers import assert_frames_match


def write_files(lines, folder: Path, pieces: int) -> None:
    """Write each file of a table of lines as ``pieces`` files with the same header."""
    for (name,), own in lines.sort_values("line_no").groupby(["file_name"]):
        header, *rows = own["line"]
        size = -(-len(rows) // pieces)
        for k in range(pieces):
            path = folder / f"{name}.{k}"
            path.parent.mkdir(parents=True, exist_ok=True)
            part = rows[k * size : (k + 1) * size]
            path.write_bytes("".join(f"{line}\n" for line in [header, *part]).encode())


def test_rounds_from_csv(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/click_csv_lines.parquet").toPandas()
    results = []
    for pieces in (1, 3):
        base = tmp_path / str(pieces)
        write_files(lines, base, pieces)
        built = R.rounds_from_csv_job(spark, str(base / "raw/train"), str(base / "raw/test"), str(base / "out"))
        results.append(built.toPandas().sort_values(["round", "seq"]).reset_index(drop=True))
    assert len(results[0]) and results[0].equals(results[1])
    con = duckdb.connect()
    out = tmp_path / "1/out"
    con.execute(f"CREATE VIEW click_train AS SELECT * FROM '{out}/clicks/*.parquet'")
    con.execute(f"CREATE VIEW click_test AS SELECT * REPLACE (position AS click_id) FROM '{out}/test_clicks/*.parquet'")
    expected = con.execute(R.BUILD_ROUNDS_SQL).fetchdf()
    ids = {r.position: r.click_id for r in spark.read.parquet(f"{out}/test_clicks").collect()}
    order = expected.assign(rank=expected["source"].map({"chunk": 0, "holdout": 1, "test": 2})).sort_values(["round", "rank", "row_id", "click_id"])
    expected = order.drop(columns="rank").assign(click_id=order["click_id"].map(ids), seq=order.groupby("round").cumcount())
    expected = expected[list(results[0].columns)]
    assert_frames_match(built, expected, ["round", "seq"])
    assert spark.read.parquet(f"{out}/clicks_quarantine").count() > 0


def test_lines_are_numbered_across_splits(spark, tmp_path):
    # Made-up lines, some blank, in files that are read in many splits.
    texts = {f"f{k}": [f"{k} {i}" * (i % 5) for i in range(900)] for k in range(3)}
    for name, rows in texts.items():
        (tmp_path / name).write_text("\n".join(rows) + "\n")
    key = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(key)
    spark.conf.set(key, "700")
    try:
        got = csv_files.read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set(key, old)
    assert len(got) == 2700
    assert all(texts[r.file_name[-2:]][r.line_no - 1] == r.line for r in got)
