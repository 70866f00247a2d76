"""Mix sources to target weights under a token budget.

Sources form a tree (domain, language, source). Each node's budget is shared among its
children by weight; a child that cannot use its share (it has only so many tokens, read
so many times at most) leaves the rest to its siblings, and only what a whole family
cannot use goes to the relatives one level up. A leaf then takes its documents in a
seeded order: whole passes first, and the beginning of one more pass for the remainder.

Everything is joins, aggregates and windows over built-in expressions. Only sums per
leaf and order range are shuffled, not texts, so one source may hold most of the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm import linking

LEVELS = ("domain", "lang", "source")
MAX_EPOCHS = 4
# Order ranges per leaf: only documents of the range in which a budget ends are ranked.
RANGES = 4096
# Leaves up to this number are broadcast to the documents; more are joined by shuffle.
BROADCAST_LEAVES = 100_000


def token_count(text: Column) -> Column:
    """Number of words separated by ASCII blanks."""
    return F.size(F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")).cast("long")


def share_out(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], total: Column) -> DataFrame:
    """Add ``budget`` to the leaves: ``capacity`` bounds each, ``total`` is the sum.

    ``weights`` gives, per level, the weight of values; others weigh 1. Among children
    in the order of capacity per weight, the level to which all are filled is the
    largest of (budget - smaller capacities) / (weights not yet full).
    """
    spent = leaves.withColumn("budget", F.least(total, F.sum("capacity").over(Window.partitionBy())))
    for depth, level in enumerate(levels):
        above, node = list(levels[:depth]), list(levels[: depth + 1])
        known = weights.get(level, {})
        weight = F.coalesce(*(F.when(F.col(level) == k, F.lit(float(w))) for k, w in known.items()), F.lit(1.0))
        children = spent.groupBy(*node).agg(F.first("budget").alias("_family"), F.sum("capacity").alias("_room")).withColumn("_weight", weight)
        order = Window.partitionBy(*above).orderBy(F.col("_room") / F.col("_weight"), level)
        before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
        filled = (F.col("_family") - F.coalesce(F.sum("_room").over(before), F.lit(0))) / F.sum("_weight").over(after)
        children = children.withColumn("_filled", filled).withColumn(
            "_share", F.least("_room", F.max("_filled").over(Window.partitionBy(*above)) * F.col("_weight"))
        )
        spent = _join(spent.drop("budget"), children.select(*node, F.col("_share").alias("budget")), node)
    return spent


def _join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on keys where null equals null; keeps the left keys."""
    names = {k: f"_right_{i}" for i, k in enumerate(keys)}
    right = right.withColumnsRenamed(names)
    condition = F.lit(True)
    for k, other in names.items():
        condition = condition & left[k].eqNullSafe(right[other])
    return left.join(right, condition).drop(*names.values())


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]] | None = None,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 1,
) -> DataFrame:
    """Select documents so that tokens follow the target weights.

    ``levels`` names the tree's levels from the root down, each with its expression. The
    budget is ``budget_share`` of all tokens in ``docs``. Returns the columns of ``docs``
    and ``epochs``, how many times the document is to be read (1 or more); documents
    that are not selected are absent. Null level values form a node of their own.
    Documents without words cost nothing and follow the same order. Rows that repeat a
    doc_id stand at one place of the order and are taken or left together. An input column
    named epochs comes back as epochs_input.
    """
    docs = linking.set_aside(docs, "epochs")
    names = [f"_level_{i}" for i in range(len(levels))]
    keyed = docs.withColumns(dict(zip(names, (c.cast("string") for c in levels.values()))))
    keyed = keyed.withColumn("_order", F.xxhash64(F.lit(seed), F.col("doc_id").cast("string")))
    keyed = keyed.withColumn("_range", F.shiftright("_order", 64 - RANGES.bit_length() + 1))
    named = dict(zip(names, (dict(weights or {}).get(level, {}) for level in levels)))

    tokens = token_count(F.col("text").cast("string")).alias("_tokens")
    ranges = keyed.select(*names, "_range", tokens).groupBy(*names, "_range").agg(F.sum("_tokens").alias("_tokens"))
    leaves = ranges.groupBy(*names).agg(F.sum("_tokens").alias("size")).withColumn("capacity", F.col("size") * max_epochs)
    total = F.sum("size").over(Window.partitionBy()) * budget_share
    shares = share_out(leaves, names, named, total)
    whole = F.floor(F.col("budget") / F.greatest("size", F.lit(1)) + 1e-9)
    plan = shares.select(*names, whole.alias("_whole"), (F.col("budget") - whole * F.col("size")).alias("_rest"))

    # The range in which the last, partial pass ends; all earlier ranges are in it.
    upto = F.sum("_tokens").over(Window.partitionBy(*names).orderBy("_range"))
    ends = (
        _join(ranges.withColumn("_upto", upto), plan, names).where("_upto > _rest")
        .groupBy(*names).agg(F.min(F.struct("_range", (F.col("_rest") - F.col("_upto") + F.col("_tokens")).alias("_left"))).alias("_end"))
        .select(*names, "_end.*")
    )
    last = _join(keyed.select(*names, "_range", "_order", "text"), ends.withColumnRenamed("_range", "_last"), names).where("_range = _last")
    within = F.sum("_tokens").over(Window.partitionBy(*names).orderBy("_order"))
    cuts = last.select(*names, "_order", "_left", tokens).withColumn("_within", within).where("_within <= _left").groupBy(*names).agg(F.max("_order").alias("_cut"))
    cuts = _join(ends, plan, names).join(cuts.withColumnsRenamed({n: f"{n}c" for n in names}), [F.col(n).eqNullSafe(F.col(f"{n}c")) for n in names], "left").select(*names, "_whole", F.col("_range").alias("_last"), "_cut")
    cuts = cuts.checkpoint()
    small = cuts.count() <= BROADCAST_LEAVES
    partial = (F.col("_range") < F.col("_last")) | F.coalesce((F.col("_range") == F.col("_last")) & (F.col("_order") <= F.col("_cut")), F.lit(False))
    return (
        _join(keyed, F.broadcast(cuts) if small else cuts, names)
        .withColumn("epochs", (F.col("_whole") + partial.cast("int")).cast("int"))
        .where("epochs > 0").select(*docs.columns, "epochs")
    )


def source_tree() -> dict[str, Column]:
    """Levels of the documents table: sources are grouped into four domains by name."""
    domain = F.concat(F.lit("domain"), F.pmod(F.crc32("source"), F.lit(4)))
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


# Target weights: English twice as much as each other language.
WEIGHTS = {"lang": {"en": 2.0}}


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents chosen for a budget as large as the corpus, at the target weights."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return mix(docs, source_tree(), WEIGHTS).select("doc_id", "lang", "source", "epochs")
