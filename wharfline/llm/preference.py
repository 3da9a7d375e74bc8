"""Preference pairs in chat format: the turns that a chosen and a rejected conversation share, once, then both completions.

Conversations stay tables of turns.  One grouping brings equal turns of both
sides together, and the first turn on which they differ follows from a minimum
per pair, so no conversation is ever gathered in one place, however long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAST = 2**63 - 1


def rendered(role: Column, text: Column) -> Column:
    """A turn in chat format."""
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("<|end|>\n"))


def preference_turns(
    chosen: DataFrame, rejected: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """(id_column, part, turn_column, text, trained): each pair's turns in chat format, to be read in the order of turn and text.

    Both tables hold one row per turn; rows with the same id form a pair.
    part is ``prompt`` for the longest run of first turns that both sides
    share, then ``chosen`` or ``rejected``.  trained marks what a model learns:
    the assistant's turns in the completions.

    Null roles are ``unknown``, null texts empty, and turns without a number
    come last.  Repeated rows count once, and different rows with one number
    are all kept.  Equal conversations are all prompt; one without a partner is
    all completion.  Rows without an id form one pair.  Other columns are not read.
    """
    def side(turns: DataFrame, name: str) -> DataFrame:
        return turns.select(
            F.col(id_column).alias("id"), F.coalesce(F.col(turn_column).cast("long"), F.lit(LAST)).alias("turn"),
            F.coalesce(F.col(role_column), F.lit("unknown")).alias("role"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), F.lit(name).alias("side"),
        )

    turns = side(chosen, "chosen").unionAll(side(rejected, "rejected")).groupBy("id", "turn", "role", "text").agg(
        F.max(F.col("side") == "chosen").alias("chosen"), F.max(F.col("side") == "rejected").alias("rejected")
    )
    differ = turns.where("not (chosen and rejected)").groupBy("id").agg(F.min("turn").alias("differs"))
    part = F.when(F.col("differs").isNull() | (F.col("turn") < F.col("differs")), F.array(F.lit("prompt"))).otherwise(
        F.array_compact(F.array(F.when(F.col("chosen"), "chosen"), F.when(F.col("rejected"), "rejected")))
    )
    return (
        turns.join(differ.withColumnRenamed("id", "of"), F.col("id").eqNullSafe(F.col("of")), "left")
        .withColumn("part", F.explode(part))
        .select(
            F.col("id").alias(id_column), "part", F.when(F.col("turn") < LAST, F.col("turn")).alias(turn_column), rendered(F.col("role"), F.col("text")).alias("text"),
            ((F.col("part") != "prompt") & (F.col("role") == "assistant")).alias("trained"),
        )
    )
