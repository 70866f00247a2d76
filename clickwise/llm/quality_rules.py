"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every measure and every rule is a built-in SQL expression over the row's own text, so
the filter is one pass over the documents without shuffles or user functions. Work per
text is n log n in its words, also for very long ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "das dem den der des die ein eine im ist mit nicht sich und von zu "
    "au aux dans de du elle en est et la le les par pas pour que qui sur un une "
    "como con del el es las lo los no para por se su y"
).split()


class Rule(NamedTuple):
    """A document is kept if low <= measure <= high; None leaves a side open."""

    measure: str
    low: float | None
    high: float | None


RULES = (
    Rule("mean_word_chars", 1.5, 20.0),
    Rule("symbols_per_word", None, 0.2),
    Rule("stop_word_share", 0.04, None),
    Rule("dup_line_share", None, 0.5),
)


def words_of(text: Column) -> Column:
    """Words of a text; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANK + "+"), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """Number of words inside 3-word windows that occur at least twice."""
    count = F.size(words) - 2
    windows = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    hashed = lambda all_words: F.transform(
        windows, lambda i: F.struct(F.xxhash64(F.get(all_words, i), F.get(all_words, i + 1), F.get(all_words, i + 2)).alias("h"), i.alias("i"))
    )
    # Equal windows are neighbours once sorted; their positions, in order, cover up to
    # three words each, less where the next one starts earlier.
    same = lambda s, k, d: F.coalesce(F.get(s, k + d)["h"] == F.get(s, k)["h"], F.lit(False))
    positions = lambda s: F.array_sort(
        F.transform(F.filter(windows, lambda k: same(s, k, -1) | same(s, k, 1)), lambda k: F.get(s, k)["i"])
    )
    covered = lambda p: F.aggregate(
        p, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")),
        lambda acc: acc["n"],
    )
    return _let(words, lambda w: _let(F.sort_array(hashed(w)), lambda s: covered(positions(s))))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def compile_rules(rules: Sequence[Rule]) -> Column:
    """One boolean over the measures; a measure that is null (no words) fails its rule."""
    checks = [
        F.col(r.measure) >= r.low if side == "low" else F.col(r.measure) <= r.high
        for r in rules for side in ("low", "high") if getattr(r, side) is not None
    ]
    verdict = F.lit(True)
    for check in checks:
        verdict = verdict & F.coalesce(check, F.lit(False))
    return verdict


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Judge every document.

    Takes ``doc_id`` and ``text``; returns one row per input row with doc_id, n_words,
    word_chars (characters in words), n_symbols, n_dup_lines (lines with a word that
    equal an earlier line of the text), n_repeat_words, base_failed (fewer than 50
    words, or more than half of them repeated), kept, and the measures of the rules.
    A null, empty or blank text has no words and is not kept.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    bare = lambda w: F.lower(F.regexp_replace(w, "[.,]+$", ""))
    counted = docs.select(F.col("doc_id"), text.alias("text"), words_of(text).alias("words")).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS + "+", ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size(lines).alias("n_lines"),
        F.size(F.filter("words", lambda w: F.length(w).between(1, 6) & bare(w).isin(*STOP_WORDS))).alias("n_stop_words"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    words = F.nullif(F.col("n_words"), F.lit(0))
    measured = counted.withColumns({
        "base_failed": failed,
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_share": F.col("n_stop_words") / words,
        "dup_line_share": F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0)),
    })
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & compile_rules(rules)).alias("kept"),
        "mean_word_chars", "symbols_per_word", "stop_word_share", "dup_line_share",
    )


def rule_filtered_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and rule verdict of every document."""
    return apply_rules(spark.read.parquet(f"{tables}/documents.parquet"))
