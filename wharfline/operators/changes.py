"""Change feeds between two states of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def net_changes(before: DataFrame, after: DataFrame, id_col: str) -> DataFrame:
    """Net inserts, deletes and updates from ``before`` to ``after``, rows matched by ``id_col``.

    An update appears as a DELETE of the old row and an INSERT of the new one,
    both flagged ``is_update``; unchanged rows give nothing.  Columns compare
    null-safely.
    """
    cols = before.columns
    b = before.select(*[F.col(c).alias(f"_b_{c}") for c in cols], F.lit(True).alias("_b"))
    a = after.select(*[F.col(c).alias(f"_a_{c}") for c in cols], F.lit(True).alias("_a"))
    j = b.join(a, b[f"_b_{id_col}"] == a[f"_a_{id_col}"], "full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}"))
    both = F.col("_b").isNotNull() & F.col("_a").isNotNull()

    def row(action: str, side: str, is_update):
        return F.struct(
            F.lit(action).alias("action"), is_update.alias("is_update"), *[F.col(f"_{side}_{c}").alias(c) for c in cols]
        )

    events = F.array(
        F.when(F.col("_b").isNotNull() & (F.col("_a").isNull() | ~same), row("DELETE", "b", both)),
        F.when(F.col("_a").isNotNull() & (F.col("_b").isNull() | ~same), row("INSERT", "a", both)),
    )
    return (
        j.select(F.explode(events).alias("e"))
        .where(F.col("e").isNotNull())
        .select("e.*")
    )
