"""Raw CSV ingestion against a line-by-line Python parser of the same rules."""

from __future__ import annotations

import csv
import datetime as dt
import re

import pandas as pd
import pytest

from clickwise.plans import ingest
from clickwise.sources import raw_csv
from tests.helpers import assert_frames_match

TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$")


def _time(v):
    m = TIME.match(v)
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups()))
    except ValueError:
        return None


def _uint(v, top, digits):
    if not re.fullmatch(r"[0-9]{1,%d}" % digits, v):
        return None
    n = int(v)
    return n if n <= top else None


def _files(lines: pd.DataFrame, prefix: str):
    for name, g in lines[lines.file_name.str.startswith(prefix)].groupby("file_name"):
        rows = []
        for no, text in sorted(zip(g.line_no, g.line)):
            if text.endswith("\r"):
                text = text[:-1]
            if text != "":
                rows.append((no, text, next(csv.reader([text]))))
        yield name, rows


def line_parser(lines: pd.DataFrame, prefix: str, labelled: bool):
    good, bad = [], []
    for name, rows in _files(lines, prefix):
        header = next((f for no, _, f in rows if no == 1), None)
        for no, text, fields in rows:
            if no == 1:
                continue
            row = dict(zip(header, fields)) if header else {}
            ok = header is not None and len(fields) == len(header)
            rec = {"file_name": name, "line_no": no}
            if not labelled:
                rec["click_id"] = _uint(row.get("click_id", ""), 4294967295, 10)
                ok = ok and rec["click_id"] is not None
            rec["ip"] = _uint(row.get("ip", ""), 4294967295, 10)
            for c in ("app", "device"):
                rec[c] = _uint(row.get(c, ""), 65535, 5)
                ok = ok and rec[c] is not None
            for c in ("os", "channel"):
                v = row.get(c)
                rec[c] = None if v == "" or v is None else _uint(v, 65535, 5)
                ok = ok and v is not None and (v == "" or rec[c] is not None)
            rec["click_time"] = _time(row.get("click_time", ""))
            ok = ok and rec["ip"] is not None and rec["click_time"] is not None
            if labelled:
                at = row.get("attributed_time")
                rec["attributed_time"] = None if not at else _time(at)
                ok = ok and (not at or rec["attributed_time"] is not None)
                lab = row.get("is_attributed")
                rec["is_attributed"] = {"0": 0, "0.0": 0, "1": 1, "1.0": 1}.get(lab)
                ok = ok and rec["is_attributed"] is not None
            (good if ok else bad).append(rec if ok else {"file_name": name, "line_no": no})
    return good, bad


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_ingest_click_csv_matches_line_parser(spark, request, which):
    d = request.getfixturevalue(which)
    lines = spark.read.parquet(f"{d}/click_csv_lines.parquet").toPandas()
    good, bad = line_parser(lines, "raw/train/", labelled=True)
    exp = pd.DataFrame(good).sort_values(["file_name", "line_no"]).reset_index(drop=True)
    exp.insert(2, "position", range(len(exp)))
    exp = exp[["file_name", "line_no", "position", "ip", "app", "device", "os", "channel",
               "click_time", "attributed_time", "is_attributed"]]
    assert_frames_match(ingest.ingest_click_csv(spark, d), exp, ["file_name", "line_no"])
    _, q = raw_csv.parse_click_lines(spark.read.parquet(f"{d}/click_csv_lines.parquet"))
    got_bad = sorted((r.file_name, r.line_no) for r in q.collect())
    assert got_bad == sorted((b["file_name"], b["line_no"]) for b in bad)


def test_ingest_test_csv_matches_line_parser(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/click_csv_lines.parquet").toPandas()
    good, _ = line_parser(lines, "raw/test/", labelled=False)
    exp = pd.DataFrame(good)[["file_name", "line_no", "click_id", "ip", "app", "device", "os",
                              "channel", "click_time"]]
    assert_frames_match(ingest.ingest_test_csv(spark, odd_dir), exp, ["file_name", "line_no"])


def _infer(values):
    def fits_int(v, lo, hi):
        return re.fullmatch(r"[+-]?[0-9]+", v) is not None and lo <= int(v) <= hi

    vals = [v for v in values if v != ""]
    if not vals:
        return "string"
    if all(fits_int(v, -2**31, 2**31 - 1) for v in vals):
        return "int"
    if all(fits_int(v, -2**63, 2**63 - 1) for v in vals):
        return "long"
    if all(re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in vals):
        return "double"
    if all(_time(v) is not None for v in vals):
        return "timestamp"
    return "string"


def test_infer_csv_schema_matches_line_parser(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/click_csv_lines.parquet").toPandas()
    exp = []
    for name, rows in _files(lines, ""):
        header = next(f for no, _, f in rows if no == 1)
        data = [f for no, _, f in rows if no > 1 and len(f) == len(header)]
        for i, col in enumerate(header):
            exp.append((name, i, col, _infer([f[i] for f in data])))
    expected = pd.DataFrame(exp, columns=["file_name", "column_index", "column_name", "inferred_type"])
    assert_frames_match(ingest.infer_csv_schema(spark, odd_dir), expected, ["file_name", "column_index"])


def test_quoted_fields_and_reordered_header(spark):
    # Made-up lines: a reordered header, an extra quoted column with a comma and
    # doubled quotes, a label written 1.0, a carriage return and a blank line.
    lines = spark.createDataFrame([
        ("raw/train/a.csv", 1, 'click_time,ip,agent,app,device,os,channel,is_attributed'),
        ("raw/train/a.csv", 2, '2031-03-06 14:00:00,7,"x, ""y""",3,1,,5,1.0\r'),
        ("raw/train/a.csv", 3, ''),
        ("raw/train/a.csv", 4, '2031-02-30 14:00:00,7,z,3,1,2,5,0'),
    ], "file_name string, line_no long, line string")
    good, bad = raw_csv.parse_click_lines(lines)
    rows = good.collect()
    assert len(rows) == 1 and rows[0].ip == 7 and rows[0].os is None and rows[0].is_attributed == 1
    assert [r.line_no for r in bad.collect()] == [4]


def test_stray_marks_in_lines(spark):
    # Made-up lines: one or two carriage returns, and a quote that is never closed.
    header = "ip,app,device,os,channel,click_time,attributed_time,is_attributed,user_agent"
    good = "1,2,3,4,5,2031-03-06 14:00:00,,0"
    lines = [header, f'{good},"a, ""b"""\r', f"{good},x\r\r", f'{good},5" screen', f"1\r,{good[2:]},x"]
    rows = [("raw/train/a.csv", i + 1, x) for i, x in enumerate(lines)]
    rows += [("raw/train/only-header.csv", 1, "ip,app"), ("raw/train/cr.csv", 1, "is_attributed"),
             ("raw/train/cr.csv", 2, "0\r\r")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    typed, rejected = raw_csv.parse_click_lines(df.where("file_name like '%a.csv'"), with_position=False)
    assert sorted(r.line_no for r in typed.collect()) == [2, 3, 4]
    assert [r.line_no for r in rejected.collect()] == [5]
    kinds = {(r.file_name[10:], r.column_name): r.inferred_type for r in raw_csv.infer_types(df).collect()}
    assert kinds["only-header.csv", "ip"] == "string"
    assert kinds["cr.csv", "is_attributed"] == "string"


def test_each_field_is_looked_up_once(spark):
    """A field's text is used by many expressions; looking it up for each made parsing slow."""
    lines = spark.createDataFrame([("raw/train/a.csv", 1, "ip,app")], "file_name string, line_no long, line string")
    good, _ = raw_csv.parse_click_lines(lines, with_position=False)
    plan = good._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_position") == len(raw_csv.CLICK_RULES)
