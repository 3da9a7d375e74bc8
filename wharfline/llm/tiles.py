"""Comparing all members of a group with one another in tasks of bounded size.

A group whose members weigh more than a task should hold is dealt into chunks,
and every pair of chunks meets in one tile.  Small groups are one chunk and
one tile, so their members travel once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE = ["group", "low", "high"]
#: Groups up to which their table, of 16 bytes a row, is broadcast.
BROADCAST_GROUPS = 1_000_000


def tiled(members: DataFrame, group: str, member: str, weight: str, limit: int, few: bool = False) -> DataFrame:
    """``members`` once for each tile it belongs to, with TILE columns and its own ``chunk``.

    In a tile with low = high every pair is to be compared, in any other one
    only pairs from different chunks.  few: mostly few groups need chunks; up to
    BROADCAST_GROUPS are sent to every task, so that ``members`` need not be
    shuffled for them.
    """
    totals = members.groupBy(group).agg(F.ceil(F.sum(weight) / limit).alias("chunks")).where("chunks > 1")
    if few:
        totals = totals.checkpoint()
        few = totals.count() <= BROADCAST_GROUPS
    dealt = members.join(F.broadcast(totals) if few else totals, group, "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    return (
        dealt.withColumn("chunk", F.expr(f"pmod(xxhash64({member}), chunks)").cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, cast(chunks - 1 as int))")))
        .withColumn("low", F.least("chunk", "other"))
        .withColumn("high", F.greatest("chunk", "other"))
        .withColumnRenamed(group, "group")
        .drop("other", "chunks")
    )
