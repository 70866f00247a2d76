"""Raw click CSV text, one row per line, parsed into typed click tables.

Files arrive from collectors with their own header and column order, some with
extra columns, labels written ``0.0``/``1.0`` and dirty lines. The parser works on
a table of lines (``file_name``, ``line_no``, ``line``) so that every step is a
DataFrame operation spread over all files and lines:

* one trailing carriage return is dropped and blank lines are skipped;
* fields split on commas outside double quotes; a quoted field is unquoted and
  doubled quotes become one; values are never trimmed;
* each file's header (line 1) binds fields to columns by name, so column order and
  extra columns do not matter;
* a data line is valid when its field count equals the header's and every bound
  value passes its column's rule; invalid non-blank lines go to quarantine with
  their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.operators.sequence import positions

# A field and the comma before it, read from left to right: commas inside double quotes
# belong to the field, and an unclosed quote reaches to the end of the line.
FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
MAX_UINT32 = 4294967295
MAX_UINT16 = 65535


def _unquote(f: Column) -> Column:
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(f)


def split_fields(line: Column) -> Column:
    """CSV fields of a line, unquoted."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))
    return F.transform(fields, _unquote)


def prepared_lines(lines: DataFrame, prefix: str | None = None) -> DataFrame:
    """Lines of the files below ``prefix`` with the carriage return dropped, blank
    lines removed and ``fields`` split."""
    if prefix is not None:
        lines = lines.where(F.col("file_name").startswith(prefix))
    text = F.regexp_replace(F.col("line"), "\r\\z", "")
    return (
        lines.withColumn("_text", text)
        .where(F.col("_text") != "")
        .withColumn("fields", split_fields(F.col("_text")))
    )


def bind_by_header(prepared: DataFrame) -> DataFrame:
    """Data lines with their file's ``header`` array attached (one row per file on
    the header side, joined by file name)."""
    headers = prepared.where(F.col("line_no") == 1).select(
        "file_name", F.col("fields").alias("header")
    )
    data = prepared.where(F.col("line_no") > 1)
    return data.join(headers, "file_name", "left")


def field(name: str) -> Column:
    """The value bound to column ``name`` by the header; null if the header lacks it or the
    line ends before it."""
    return F.get("fields", F.array_position("header", F.lit(name)).cast("int") - 1)


def _unsigned(v: Column, digits: int, top: int) -> Column:
    ok = v.rlike(f"^[0-9]{{1,{digits}}}\\z")
    n = F.when(ok, v).cast("long")
    return F.when(n <= top, n)


def parse_uint32(v: Column) -> Column:
    """Plain decimal 0 to 4294967295 as long, else null."""
    return _unsigned(v, 10, MAX_UINT32)


def parse_uint16(v: Column) -> Column:
    """Plain decimal 0 to 65535 as int, else null."""
    return _unsigned(v, 5, MAX_UINT16).cast("int")


def parse_time(v: Column) -> Column:
    """A real ``YYYY-MM-DD HH:MM:SS`` time as timestamp_ntz, else null."""
    return F.when(v.rlike(TIME_PATTERN), v).try_cast("timestamp_ntz")


def parse_label(v: Column) -> Column:
    return (
        F.when(v.isin("0", "0.0"), F.lit(0)).when(v.isin("1", "1.0"), F.lit(1)).cast("int")
    )


# Column rules: name -> (parser, required). Optional columns may be empty (null).
CLICK_RULES = {
    "ip": (parse_uint32, "required"),
    "app": (parse_uint16, "required"),
    "device": (parse_uint16, "required"),
    "os": (parse_uint16, "empty_ok"),
    "channel": (parse_uint16, "empty_ok"),
    "click_time": (parse_time, "required"),
    "attributed_time": (parse_time, "empty_or_absent_ok"),
    "is_attributed": (parse_label, "required"),
}

TEST_RULES = {
    "click_id": (parse_uint32, "required"),
    "ip": (parse_uint32, "required"),
    "app": (parse_uint16, "required"),
    "device": (parse_uint16, "required"),
    "os": (parse_uint16, "empty_ok"),
    "channel": (parse_uint16, "empty_ok"),
    "click_time": (parse_time, "required"),
}


def typed_lines(bound: DataFrame, rules: dict) -> DataFrame:
    """Typed values and a ``valid`` flag for every bound data line."""
    # Spark copies the expression of a plain column to each of its uses, and a rule uses its
    # text many times. What a generator returns is computed once.
    texts = {name: f"_{name}_text" for name in rules}
    found = F.struct(*[field(name).alias(text) for name, text in texts.items()])
    bound = bound.select("*", F.inline(F.array(found)))
    valid = F.size("fields") == F.size("header")
    typed = {}
    for name, (parse, kind) in rules.items():
        raw = F.col(texts[name])
        value = parse(raw)
        typed[name] = value
        if kind == "required":
            ok = value.isNotNull()
        elif kind == "empty_ok":
            ok = (raw == "") | value.isNotNull()
        else:
            ok = raw.isNull() | (raw == "") | value.isNotNull()
        valid = valid & F.coalesce(ok, F.lit(False))
    return bound.withColumns(typed).withColumn("valid", F.coalesce(valid, F.lit(False))).drop(*texts.values())


def quarantine(typed: DataFrame) -> DataFrame:
    """Invalid non-blank data lines with their original text."""
    return typed.where(~F.col("valid")).select("file_name", "line_no", "line")


def with_global_position(df: DataFrame, out: str = "position", rows: int | None = None) -> DataFrame:
    """0-based rank by (file_name, line_no): per-file rank plus the sizes of the files
    before it. The per-file table has one row per file. ``rows`` bounds the rows."""
    within = positions(df, "line_no", out="_in_file", keys=["file_name"], rows=rows)
    sizes = df.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file_name", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return within.join(offsets, "file_name").withColumn(
        out, (F.col("_off") + F.col("_in_file")).cast("long")
    ).drop("_off", "_in_file")


CLICK_COLUMNS = ["ip", "app", "device", "os", "channel", "click_time", "attributed_time",
                 "is_attributed"]
TEST_COLUMNS = ["click_id", "ip", "app", "device", "os", "channel", "click_time"]


def parse_click_lines(lines: DataFrame, prefix: str = "raw/train/",
                      with_position: bool = True) -> tuple[DataFrame, DataFrame]:
    """Labelled click lines -> (typed clicks, quarantine)."""
    typed = typed_lines(bind_by_header(prepared_lines(lines, prefix)), CLICK_RULES)
    good = typed.where(F.col("valid")).select("file_name", "line_no", *CLICK_COLUMNS)
    if with_position:
        good = with_global_position(good, rows=lines.count()).select(
            "file_name", "line_no", "position", *CLICK_COLUMNS)
    return good, quarantine(typed)


def parse_test_lines(lines: DataFrame, prefix: str = "raw/test/") -> tuple[DataFrame, DataFrame]:
    """Unlabelled test click lines -> (typed test clicks, quarantine)."""
    typed = typed_lines(bind_by_header(prepared_lines(lines, prefix)), TEST_RULES)
    good = typed.where(F.col("valid")).select("file_name", "line_no", *TEST_COLUMNS)
    return good, quarantine(typed)


_INT = r"^[+-]?[0-9]+\z"
_DOUBLE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INFERRED_TYPES = ("int", "long", "double", "timestamp", "string")


def infer_types(lines: DataFrame, prefix: str | None = None) -> DataFrame:
    """Per file and header column, the first of int, long, double, timestamp and
    string that every non-empty value of well-formed data lines fits."""
    prepared = prepared_lines(lines, prefix)
    bound = bind_by_header(prepared)
    good = bound.where(F.size("fields") == F.size("header"))
    values = good.select("file_name", F.posexplode("fields").alias("column_index", "v")).where(
        F.col("v") != ""
    )
    as_long = F.when(F.col("v").rlike(_INT), F.col("v")).try_cast("long")
    fits = values.select(
        "file_name", "column_index",
        (as_long.isNotNull() & as_long.between(-(2 ** 31), 2 ** 31 - 1)).alias("is_int"),
        as_long.isNotNull().alias("is_long"),
        F.col("v").rlike(_DOUBLE).alias("is_double"),
        parse_time(F.col("v")).isNotNull().alias("is_time"),
    )
    per_col = fits.groupBy("file_name", "column_index").agg(
        F.bool_and("is_int").alias("i"), F.bool_and("is_long").alias("l"),
        F.bool_and("is_double").alias("d"), F.bool_and("is_time").alias("t"),
    )
    names = prepared.where(F.col("line_no") == 1).select(
        "file_name", F.posexplode("fields").alias("column_index", "column_name")
    )
    kind = (
        F.when(F.col("i"), "int").when(F.col("l"), "long").when(F.col("d"), "double")
        .when(F.col("t"), "timestamp").otherwise("string")
    )
    return names.join(per_col, ["file_name", "column_index"], "left").select(
        "file_name", F.col("column_index").cast("int"), "column_name", kind.alias("inferred_type")
    )


def write_parsed(good: DataFrame, bad: DataFrame, out_dir: str, name: str) -> tuple[str, str]:
    """Write the typed table and its quarantine below ``out_dir`` (never replacing)."""
    base = out_dir.rstrip("/")
    good.write.mode("errorifexists").parquet(f"{base}/{name}")
    bad.write.mode("errorifexists").parquet(f"{base}/{name}_quarantine")
    return f"{base}/{name}", f"{base}/{name}_quarantine"

