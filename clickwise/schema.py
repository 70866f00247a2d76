"""Declared schemas of the click tables.

Ids are unsigned 32-bit in the source system: ``ip`` and ``click_id`` are held as
``long`` and the 16-bit ids (``app``, ``device``, ``os``, ``channel``) as ``int``.
Times are zone-less.
"""

from pyspark.sql import types as T

CLICK_TRAIN = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("ip", T.LongType()),
    T.StructField("app", T.IntegerType()),
    T.StructField("device", T.IntegerType()),
    T.StructField("os", T.IntegerType()),
    T.StructField("channel", T.IntegerType()),
    T.StructField("click_time", T.TimestampNTZType()),
    T.StructField("attributed_time", T.TimestampNTZType()),
    T.StructField("is_attributed", T.IntegerType()),
])

CLICK_TEST = T.StructType([
    T.StructField("click_id", T.LongType()),
    T.StructField("ip", T.LongType()),
    T.StructField("app", T.IntegerType()),
    T.StructField("device", T.IntegerType()),
    T.StructField("os", T.IntegerType()),
    T.StructField("channel", T.IntegerType()),
    T.StructField("click_time", T.TimestampNTZType()),
])

CLICK_CSV_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

ROUND_SCORES = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("click_id", T.LongType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])

BOOST_MARGINS = T.StructType([
    T.StructField("round", T.IntegerType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("margins", T.ArrayType(T.FloatType())),
])

TABLES = {
    "click_train": CLICK_TRAIN,
    "click_test": CLICK_TEST,
    "click_csv_lines": CLICK_CSV_LINES,
    "round_scores": ROUND_SCORES,
    "boost_margins": BOOST_MARGINS,
}

# The id columns shared by labelled and unlabelled clicks.
ID_COLUMNS = ["ip", "app", "device", "os", "channel"]
