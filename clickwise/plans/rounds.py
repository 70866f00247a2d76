"""Training rounds: cut the labelled clicks into three chunks, append the shared
unlabelled rows, featurize each round alone, split and write.

With ``n`` labelled clicks ranked by row_id (position 0 to n-1), ``c = n div 4``
and ``v = n div 20``:

* round r's chunk is positions [(r-1)c, rc), with labels;
* the holdout is positions [3c-1, 3c-1+v), label withheld (it overlaps the last
  chunk row of round 3 by design; ``source`` tells the copies apart);
* every unlabelled test click joins every round.

Within a round rows are ordered chunk, holdout, test (each by row_id or click_id);
``seq`` is the 0-based place in that order and stands for file order in the
features. The first c-v chunk rows are ``train``, the other chunk rows ``val``,
holdout and test rows ``test``; only labelled chunk rows reach train or val.

``round`` prefixes every group and sequence key, so rounds never mix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators.sequence import positions
from clickwise.plans.features import FEATURES, add_click_features
from clickwise.session import scratch_path
from clickwise.sources import csv_files, raw_csv, tables

ROUNDS = (1, 2, 3)
SPLITS = ("train", "val", "test")
ID_COLS = ["ip", "app", "device", "os", "channel"]
OUTPUT_COLUMNS = [
    "round", "split", "source", "row_id", "click_id", *ID_COLS, "is_attributed", *FEATURES,
]


def output_schema():
    """Declared schema of the written rounds, in ``OUTPUT_COLUMNS`` order."""
    from pyspark.sql import types as T

    types = {
        "round": T.IntegerType(), "split": T.StringType(), "source": T.StringType(),
        "row_id": T.LongType(), "click_id": T.LongType(), "ip": T.LongType(),
        "is_attributed": T.IntegerType(), "hour": T.IntegerType(), "day": T.IntegerType(),
        "nextClick": T.FloatType(), "nextClick_shift": T.FloatType(),
    }
    for c in ("app", "device", "os", "channel"):
        types[c] = T.IntegerType()
    for c in FEATURES:
        types.setdefault(c, T.FloatType() if c.startswith("ip_app_channel_") or c.endswith("_var")
                         or c == "ip_tchan_count" else T.LongType())
    return T.StructType([T.StructField(c, types[c]) for c in OUTPUT_COLUMNS])


@dataclass(frozen=True)
class RoundSizes:
    """Chunk size ``c``, validation and holdout size ``v``, and the holdout's first
    position, all derived from the number of labelled clicks ``n``."""

    n: int

    @property
    def chunk(self) -> int:
        return self.n // 4

    @property
    def val(self) -> int:
        return self.n // 20

    @property
    def holdout_start(self) -> int:
        return 3 * self.chunk - 1

    @property
    def holdout_rows(self) -> int:
        lo, hi = max(0, self.holdout_start), min(self.n, self.holdout_start + self.val)
        return max(0, hi - lo)


def _ranked_train(train: DataFrame) -> DataFrame:
    return positions(train, "row_id")


def chunk_rows(ranked: DataFrame, sizes: RoundSizes) -> DataFrame:
    """Rows of the three chunks with ``round`` and ``position``."""
    c = sizes.chunk
    if c == 0:
        return ranked.where(F.lit(False)).withColumn("round", F.lit(1))
    return ranked.where(F.col("position") < 3 * c).withColumn(
        "round", (F.floor(F.col("position") / c) + 1).cast("int")
    )


def holdout_slice(ranked: DataFrame, sizes: RoundSizes) -> DataFrame:
    """The holdout row range, label withheld."""
    lo = sizes.holdout_start
    return ranked.where(
        (F.col("position") >= lo) & (F.col("position") < lo + sizes.val)
    ).drop("is_attributed", "attributed_time")


def round_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each of the first three chunks of labelled clicks, as rounds 1 to 3."""
    train = tables.click_train(spark, tables_dir)
    sizes = RoundSizes(train.count())
    return chunk_rows(_ranked_train(train), sizes).select("row_id", "position", "round")


def holdout_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unlabelled holdout: a row range of the labelled clicks at a fixed offset."""
    train = tables.click_train(spark, tables_dir)
    sizes = RoundSizes(train.count())
    return holdout_slice(_ranked_train(train), sizes).select(
        "row_id", "position", *ID_COLS, "click_time"
    )


def union_round_inputs(train: DataFrame, test: DataFrame, sizes: RoundSizes | None = None,
                       test_order: str = "click_id") -> DataFrame:
    """All rounds' rows: chunk, holdout and test, matched by column name, with
    ``round``, ``source`` and the in-round sequence number ``seq``. Test clicks stand in
    the order of ``test_order``, a unique column."""
    sizes = sizes or RoundSizes(train.count())
    ranked = _ranked_train(train)
    c = sizes.chunk
    rounds = F.explode(F.array(*[F.lit(r) for r in ROUNDS]))
    chunk = chunk_rows(ranked, sizes).withColumns({
        "source": F.lit("chunk"),
        "seq": F.col("position") - (F.col("round") - 1) * c,
    })
    holdout = holdout_slice(ranked, sizes).withColumns({
        "source": F.lit("holdout"),
        "seq": F.col("position") - max(0, sizes.holdout_start) + c,
        "round": rounds,
    })
    test_ranked = positions(test, test_order, out="_test_pos").withColumns({
        "source": F.lit("test"),
        "seq": F.col("_test_pos") + c + sizes.holdout_rows,
        "round": rounds,
    })
    cols = ["round", "source", "seq", "row_id", "click_id", *ID_COLS, "click_time", "is_attributed"]
    unioned = (
        chunk.unionByName(holdout, allowMissingColumns=True)
        .unionByName(test_ranked, allowMissingColumns=True)
    )
    return unioned.select(
        F.col("round").cast("int"), "source", F.col("seq").cast("long"),
        F.col("row_id").cast("long"), F.col("click_id").cast("long"),
        *ID_COLS, "click_time", F.col("is_attributed").cast("int"),
    ).select(*cols)


def with_split(rows: DataFrame, sizes: RoundSizes) -> DataFrame:
    train_rows = sizes.chunk - sizes.val
    split = (
        F.when((F.col("source") == "chunk") & (F.col("seq") < train_rows), F.lit("train"))
        .when(F.col("source") == "chunk", F.lit("val"))
        .otherwise(F.lit("test"))
    )
    return rows.withColumn("split", split)


def round_inputs_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each round's chunk followed by the holdout and test clicks, with ``seq``."""
    return union_round_inputs(tables.click_train(spark, tables_dir),
                              tables.click_test(spark, tables_dir))


def split_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """train, val or test for every round row by its position."""
    train = tables.click_train(spark, tables_dir)
    sizes = RoundSizes(train.count())
    rows = with_split(union_round_inputs(train, tables.click_test(spark, tables_dir), sizes), sizes)
    return rows.select("round", "seq", "source", "row_id", "click_id", "split")


def round_rows(train: DataFrame, test: DataFrame, test_order: str = "click_id") -> tuple[DataFrame, int]:
    """Every round's rows with ``seq`` and ``split``, and their number per round. Ranking the
    clicks takes several passes, so the rows are written to the shared scratch space once
    and each round is read from there."""
    sizes = RoundSizes(train.count())
    rows = with_split(union_round_inputs(train, test, sizes, test_order), sizes)
    path = scratch_path(train.sparkSession, "round-rows")
    rows.write.partitionBy("round").parquet(path)
    stored = train.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    return stored, sizes.chunk + sizes.holdout_rows + test.count()


def round_features(rows: DataFrame, n_rows: int, *, leak_free_train_labels: bool = False,
                   exact: bool = False) -> DataFrame:
    """The recipe's features of ``rows`` (from :func:`round_rows`, ``n_rows`` of them),
    each round alone.

    With ``leak_free_train_labels`` the target mean averages only the train-split
    labels of earlier rows of the round, so no val or test label and no row's own
    label reaches a feature.
    """
    label = "is_attributed"
    if leak_free_train_labels:
        label = "_train_label"
        rows = rows.withColumn(label, F.when(F.col("split") == "train", F.col("is_attributed")))
    feats = add_click_features(rows, order_col="seq", partition=["round"], label_col=label,
                               leak_free=leak_free_train_labels, exact=exact, rows=n_rows, dense=True)
    return feats.select(*OUTPUT_COLUMNS, "seq")


def featurized_rounds(
    train: DataFrame,
    test: DataFrame,
    *,
    leak_free_train_labels: bool = False,
    exact: bool = False,
    rounds: tuple[int, ...] = ROUNDS,
) -> DataFrame:
    """Every round's rows with split and the recipe's features, computed per round."""
    rows, per_round = round_rows(train, test)
    if tuple(rounds) != ROUNDS:
        rows = rows.where(F.col("round").isin(*rounds))
    return round_features(rows, per_round * len(rounds), exact=exact,
                          leak_free_train_labels=leak_free_train_labels)


def build_rounds_frame(spark: SparkSession, tables_dir: str,
                       leak_free_train_labels: bool = False) -> DataFrame:
    """The rounds with features, without writing them."""
    return featurized_rounds(
        tables.click_train(spark, tables_dir), tables.click_test(spark, tables_dir),
        leak_free_train_labels=leak_free_train_labels,
    ).select(*OUTPUT_COLUMNS)


def round_split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, labelled rows and positives per round, split and source: the check
    that train and val hold only labelled chunk rows."""
    train = tables.click_train(spark, tables_dir)
    sizes = RoundSizes(train.count())
    rows = with_split(union_round_inputs(train, tables.click_test(spark, tables_dir), sizes), sizes)
    return rows.groupBy("round", "split", "source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("is_attributed").alias("labelled"),
        F.count_if(F.col("is_attributed") == 1).alias("positives"),
    )


def processed_split_profile(spark: SparkSession, tables_dir: str, round_no: int = 1,
                            split: str = "train") -> DataFrame:
    """Columns, types, row count and non-null counts of one built split."""
    from clickwise.operators.profile import table_profile

    train = tables.click_train(spark, tables_dir)
    test = tables.click_test(spark, tables_dir)
    built = featurized_rounds(train, test, rounds=(round_no,)).where(F.col("split") == split)
    return table_profile(built.select(*OUTPUT_COLUMNS))


# New features whose maxima are reported per round while building.
ROUND_MAX_FEATURES = [
    "X0", "X1", "X2", "X3", "X4", "X5", "X6", "X7", "X8",
    "ip_tcount", "ip_app_count", "ip_app_os_count",
    "ip_tchan_count", "ip_app_os_var", "ip_app_channel_var_day",
    "ip_app_channel_mean_hour", "ip_app_channel_mean_attrib",
]


def round_feature_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round, the largest value of each new feature before narrowing."""
    from clickwise.operators.profile import column_maxima

    feats = featurized_rounds(tables.click_train(spark, tables_dir),
                              tables.click_test(spark, tables_dir), exact=True)
    return column_maxima(feats, ROUND_MAX_FEATURES, by=["round"]).select(
        F.col("round").cast("int"), "feature", "max_value"
    )


def _part_cols():
    """Partition columns of the written rounds: one output per (round, split)."""
    from pyspark.sql import types as T

    return [("round", T.IntegerType()), ("split", T.StringType())]


def write_rounds(df: DataFrame, out_dir: str, parts: list[tuple[int, str]]) -> str:
    """Write ``df`` (rounds with features) as one attempt and publish ``parts``."""
    from clickwise.sources.outputs import new_attempt_id, publish, write_attempt

    attempt = new_attempt_id()
    write_attempt(df, out_dir, attempt, ["round", "split"])
    publish(df.sparkSession, out_dir, attempt, _part_cols(), parts)
    return attempt


def read_rounds(spark: SparkSession, out_dir: str, schema, split: str | None = None,
                round_no: int | None = None) -> DataFrame:
    """Committed round outputs, optionally one split or round."""
    from clickwise.sources.outputs import read_committed

    where = {}
    if split is not None:
        where["split"] = split
    if round_no is not None:
        where["round"] = round_no
    return read_committed(spark, out_dir, _part_cols(), schema, where or None)


def build_rounds_job(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Build all rounds and write nine outputs, one per (round, split); a rerun
    replaces the earlier outputs. Returns the written rows, read back."""
    df = build_rounds_frame(spark, tables_dir)
    write_rounds(df, output_dir, [(r, s) for r in ROUNDS for s in SPLITS])
    return read_rounds(spark, output_dir, df.schema)


def resume_build_rounds_job(spark: SparkSession, tables_dir: str, output_dir: str,
                            leak_free_train_labels: bool = False) -> DataFrame:
    """Finish a build that stopped part-way: committed outputs are kept as they are, and
    each missing round is computed, written and published before the next begins, so
    another stop loses one round at most. Rows of attempts that never committed are
    never read."""
    from clickwise.sources.outputs import committed_parts

    done = set(committed_parts(spark, output_dir, _part_cols()))
    missing = {r: [s for s in SPLITS if (r, s) not in done] for r in ROUNDS}
    if any(missing.values()):
        rows, per_round = round_rows(tables.click_train(spark, tables_dir),
                                     tables.click_test(spark, tables_dir))
    for r, splits in missing.items():
        if splits:
            todo = round_features(rows.where(F.col("round") == r), per_round,
                                  leak_free_train_labels=leak_free_train_labels)
            write_rounds(todo.select(*OUTPUT_COLUMNS).where(F.col("split").isin(splits)),
                         output_dir, [(r, s) for s in splits])
    return read_rounds(spark, output_dir, output_schema())


def build_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`build_rounds_job` into a fresh folder of the shared scratch space."""
    return build_rounds_job(spark, tables_dir, scratch_path(spark, "build_rounds"))


def build_rounds_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`resume_build_rounds_job` into a fresh folder of the shared scratch space."""
    return resume_build_rounds_job(spark, tables_dir, scratch_path(spark, "build_rounds_resume"))


def rounds_from_csv_job(spark: SparkSession, train_files: str, test_files: str, output_dir: str) -> DataFrame:
    """The whole build from headed CSV files (folders of labelled and of test clicks).

    Below ``output_dir`` it writes the typed clicks with their ``row_id`` (the rank among all
    valid lines by file name and line), the typed test clicks, the quarantined lines of both,
    and ``rounds``, one output per round and split. Returns the rounds with ``seq``. How the
    lines are spread over files does not matter as long as their order stays.
    """
    lines = csv_files.read_lines(spark, train_files)
    good, bad = raw_csv.parse_click_lines(lines, prefix=None)
    clicks, _ = raw_csv.write_parsed(good.withColumnRenamed("position", "row_id"), bad, output_dir, "clicks")
    lines = csv_files.read_lines(spark, test_files)
    good, bad = raw_csv.parse_test_lines(lines, prefix=None)
    tests, _ = raw_csv.write_parsed(raw_csv.with_global_position(good, rows=lines.count()), bad, output_dir, "test_clicks")
    rows, per_round = round_rows(spark.read.parquet(clicks), spark.read.parquet(tests), test_order="position")
    features = round_features(rows, per_round * len(ROUNDS)).select("round", "seq", *OUTPUT_COLUMNS[1:])
    out = f"{output_dir.rstrip('/')}/rounds"
    write_rounds(features, out, [(r, s) for r in ROUNDS for s in SPLITS])
    return read_rounds(spark, out, features.schema)


# Plain-SQL statements (DuckDB) of the round jobs, over views click_train and click_test; the tests check the jobs against them.
_ROUND_ROWS = """
  SELECT round, source, seq, row_id, click_id, ip, app, device, os, channel, click_time, is_attributed,
    CASE WHEN source = 'chunk' AND seq < c - v THEN 'train' WHEN source = 'chunk' THEN 'val'
         ELSE 'test' END AS split
  FROM (
    SELECT CAST(position // c + 1 AS INTEGER) AS round, 'chunk' AS source,
      position - (position // c) * c AS seq, row_id, CAST(NULL AS BIGINT) AS click_id,
      ip, app, device, os, channel, click_time, is_attributed, c, v
    FROM (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS position FROM click_train) p,
         (SELECT count(*) // 4 AS c, count(*) // 20 AS v FROM click_train) sz
    WHERE position < 3 * c
    UNION ALL
    SELECT r.round, 'holdout', position - (3 * c - 1) + c, row_id, CAST(NULL AS BIGINT),
      ip, app, device, os, channel, click_time, CAST(NULL AS INTEGER), c, v
    FROM (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS position FROM click_train) p,
         (SELECT count(*) // 4 AS c, count(*) // 20 AS v FROM click_train) sz,
         (SELECT unnest([1, 2, 3]) AS round) r
    WHERE position >= 3 * c - 1 AND position < 3 * c - 1 + v
    UNION ALL
    SELECT r.round, 'test', tp + c + v, CAST(NULL AS BIGINT), click_id,
      ip, app, device, os, channel, click_time, CAST(NULL AS INTEGER), c, v
    FROM (SELECT *, row_number() OVER (ORDER BY click_id) - 1 AS tp FROM click_test) t,
         (SELECT count(*) // 4 AS c, count(*) // 20 AS v FROM click_train) sz,
         (SELECT unnest([1, 2, 3]) AS round) r)"""

ROUND_CHUNKS_SQL = """SELECT row_id, position, CAST(position // c + 1 AS INTEGER) AS round
FROM (SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS position FROM click_train) p,
     (SELECT count(*) // 4 AS c FROM click_train) sz
WHERE position < 3 * c"""

HOLDOUT_ROWS_SQL = """SELECT row_id, position, ip, app, device, os, channel, click_time
FROM (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS position FROM click_train) p,
     (SELECT count(*) // 4 AS c, count(*) // 20 AS v FROM click_train) sz
WHERE position >= 3 * c - 1 AND position < 3 * c - 1 + v"""

ROUND_INPUTS_UNION_SQL = f"""SELECT round, source, seq, row_id, click_id, ip, app, device, os,
  channel, click_time, is_attributed FROM ({_ROUND_ROWS})"""

SPLIT_LABELS_SQL = f"""SELECT round, seq, source, row_id, click_id, split FROM ({_ROUND_ROWS})"""

ROUND_SPLIT_SUMMARY_SQL = f"""SELECT round, split, source, count(*) AS rows,
  count(is_attributed) AS labelled, count(*) FILTER (WHERE is_attributed = 1) AS positives
FROM ({_ROUND_ROWS}) GROUP BY round, split, source"""


def _rounds_sql(exact: bool = False) -> str:
    from clickwise.plans.features import _recipe_sql

    return _recipe_sql(
        source=f"({_ROUND_ROWS})", part="round", order="seq", exact=exact,
        keep="b.round, b.split, b.source, b.row_id, b.click_id, b.ip, b.app, b.device, b.os, "
             "b.channel, b.is_attributed",
    )


BUILD_ROUNDS_SQL = _rounds_sql()

ROUND_FEATURE_MAX_SQL = (
    "WITH f AS (" + _rounds_sql(exact=True) + ") SELECT CAST(round AS INTEGER) AS round, feature, "
    "CAST(max_value AS DOUBLE) AS max_value FROM (UNPIVOT (SELECT round, "
    + ", ".join(f"CAST(max({c}) AS DOUBLE) AS {c}" for c in ROUND_MAX_FEATURES)
    + " FROM f GROUP BY round) ON " + ", ".join(ROUND_MAX_FEATURES)
    + " INTO NAME feature VALUE max_value)"
)
