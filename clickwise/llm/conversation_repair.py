"""Repair the structure of conversations: blank, repeated, broken-off and misplaced turns.

After the repair, a conversation is an optional system turn and then user and assistant
turns by turns, ending with the assistant. Which turns are deleted, relabelled or inserted
is the cheapest choice (see ``turn_edits``). The search sees one letter per turn; texts
stay in their rows and are joined to the edits by turn.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.llm import linking, turn_edits

BLANKS = " \t\n\v\f\r"
LEGAL_PAIRS = ("su", "ua", "au")
FAULTS = ("blank", "duplicate", "truncated")


def mark_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, role and text of every row, its ``number`` in the conversation (from
    0, by turn, nulls first, then role and text), and its first ``fault``: ``blank``,
    ``duplicate`` (role and text seen earlier), ``truncated`` (no full stop at the end) or
    null. Null roles and texts are empty."""
    kept = conversations.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    numbered = kept.repartition("conv_id").withColumn("number", F.row_number().over(order) - 1)
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("number")) > 1
    end = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(end == "", "blank").when(seen, "duplicate").when(~F.substring(end, -1, 1).isin(".", "!", "?"), "truncated")
    return numbered.withColumn("fault", fault)


def audit(turns: DataFrame) -> DataFrame:
    """One row per conversation of marked turns: ``gaps`` (turn numbers missing between the
    first and the last), rows per fault, ``illegal`` (neighbours whose roles may not follow
    each other), ``cost`` and letters of the cheapest ``edits``, and ``result``: for every
    turn after them, the old number (null if inserted) and the new role (null if kept)."""
    initial = F.substring("role", 1, 1)
    order = Window.partitionBy("conv_id").orderBy("number")
    pair = F.concat(F.lag("initial").over(order), "initial")
    code = (
        F.when(F.col("fault").isin("blank", "duplicate"), turn_edits.GONE)
        .otherwise(F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise(turn_edits.OTHER))
    )
    marked = turns.select("conv_id", "turn", "number", "fault", initial.alias("initial")).withColumns({
        "illegal": ~pair.isin(*LEGAL_PAIRS),
        "new_turn": ~F.col("turn").eqNullSafe(F.lag("turn").over(order)) & F.col("turn").isNotNull(),
        "code": F.when(F.col("fault") == "truncated", F.upper(code)).otherwise(code),
    })
    letters = F.array_sort(F.collect_list(F.struct("number", "code")))
    summary = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in FAULTS),
        F.count_if(F.coalesce("illegal", F.lit(False))).alias("illegal"),
        F.array_join(F.transform(letters, lambda x: x["code"]), "").alias("codes"),
    )

    step = pa.struct([("number", pa.int32()), ("role", pa.string())])
    found_type = pa.struct([("cost", pa.int64()), ("edits", pa.string()), ("result", pa.list_(step))])

    @F.arrow_udf("struct<cost:bigint,edits:string,result:array<struct<number:int,role:string>>>")
    def search(codes: pa.Array) -> pa.Array:
        found = []
        for line in codes.to_pylist():
            cost, edits = turn_edits.cheapest_edits(line)
            result = [{"number": n, "role": role} for n, role in turn_edits.edited_turns(edits, line)]
            found.append({"cost": cost, "edits": edits, "result": result})
        return pa.array(found, found_type)

    return summary.withColumn("_found", search("codes")).select("conv_id", "gaps", *FAULTS, "illegal", "_found.cost", "_found.edits", "_found.result")


def apply_edits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, ``position`` from 0, role and text."""
    steps = audits.select("conv_id", F.posexplode("result").alias("position", "step")).select(
        "conv_id", "position", "step.number", F.col("step.role").alias("_role")
    )
    joined = steps.join(turns.select("conv_id", "number", "role", "text"), ["conv_id", "number"], "left")
    return joined.select("conv_id", "position", F.coalesce("_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The audit of every conversation and the repaired turns. Columns other than conv_id,
    turn, role and text are left out; rows without conv_id form one conversation in the
    audit and have no repaired turns. Conversations of which nothing is left have no turns.

    A conversation is searched by one task, which holds a few bytes for each of its turns."""
    turns = linking.stored(mark_turns(conversations), "turns")
    audits = linking.stored(audit(turns), "turn-audits")
    return audits, apply_edits(turns, audits)
