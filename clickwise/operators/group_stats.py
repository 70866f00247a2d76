"""Per-row group statistics: every row keeps its place and gains its group's value.

Each statistic is an aggregate over the rows sharing its key columns, written back
onto every row of the group. Aggregates combine partially before the shuffle, so
a key holding a large share of the table costs one pre-aggregated row per map
task, never the whole group in one task.

The statistics of one key set are joined to the rows together. The joins are ordinary
equi-joins that Spark plans as broadcast or sort-merge from runtime sizes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions.numeric import nan_to_null
from clickwise.operators.sequence import spread

KINDS = ("count", "count_distinct", "mean", "var")


@dataclass(frozen=True)
class GroupStat:
    """One statistic: ``name`` = ``kind`` of ``value`` over rows with equal ``keys``.

    ``count`` counts rows; ``count_distinct`` counts distinct non-null values, for
    columns such as ids and hours whose distinct values fit in one row;
    ``mean`` averages non-null values (null if none); ``var`` is the sample
    variance of non-null values, 0 with fewer than two. A null key gives null.
    """

    name: str
    kind: str
    keys: tuple[str, ...]
    value: str | None = None

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown statistic kind {self.kind!r}")
        if self.kind != "count" and not self.value:
            raise ValueError(f"{self.kind} needs a value column")

    def with_prefix(self, prefix: Sequence[str]) -> GroupStat:
        return GroupStat(self.name, self.kind, (*prefix, *self.keys), self.value)


def _aggregate(stat: GroupStat) -> Column:
    if stat.kind == "count":
        expr = F.count(F.lit(1))
    elif stat.kind == "count_distinct":
        # Sets merge before and after one shuffle; count_distinct would need two.
        expr = F.size(F.collect_set(F.col(stat.value))).cast("long")
    elif stat.kind == "mean":
        expr = F.avg(nan_to_null(F.col(stat.value)).cast("double"))
    else:
        expr = F.coalesce(
            F.var_samp(nan_to_null(F.col(stat.value)).cast("double")), F.lit(0.0)
        )
    return expr.alias(stat.name)


def group_tables(df: DataFrame, stats: Sequence[GroupStat]) -> dict[tuple[str, ...], DataFrame]:
    """One table per distinct key set: the keys and that key set's statistics."""
    by_keys: dict[tuple[str, ...], list[GroupStat]] = {}
    for s in stats:
        by_keys.setdefault(tuple(s.keys), []).append(s)
    tables = {}
    for keys, group in by_keys.items():
        not_null = F.lit(True)
        for k in keys:
            not_null = not_null & F.col(k).isNotNull()
        tables[keys] = df.where(not_null).groupBy(*keys).agg(*[_aggregate(s) for s in group])
    return tables


def add_group_stats(df: DataFrame, stats: Sequence[GroupStat], tasks: int | None = None) -> DataFrame:
    """Add one column per statistic to every row of ``df``. ``tasks`` share the rows of a
    sort-merge join, which follow the group table's partitions."""
    names = [s.name for s in stats]
    clash = [n for n in names if n in df.columns]
    if clash or len(set(names)) != len(names):
        raise ValueError(f"statistic names clash with columns or each other: {clash or names}")
    out = df
    for keys, table in group_tables(df, stats).items():
        out = out.join(spread(table, keys, tasks), list(keys), "left")
    return out.select(*df.columns, *names)
