"""Latest version per key.

Implemented as a grouped ``max`` over whole rows, recency first, rather than a
``row_number()`` window: the aggregation runs partially on the map side, so a
key holding a large share of all rows is reduced to one row per task before
the shuffle instead of landing whole in one sorted partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharfline.schemas import RECENCY


def greatest_row(columns: list[str], recency: tuple[str, ...]) -> Column:
    """Aggregate: the row greatest in ``recency``, as a struct of ``columns``, each carried once."""
    return F.max(F.struct(*recency, *[c for c in columns if c not in recency]))


def latest_per_key(
    df: DataFrame,
    keys: list[str],
    recency: tuple[str, ...] = RECENCY,
    drop_null_keys: bool = False,
) -> DataFrame:
    """One row per distinct ``keys`` (NULL forming a group): the row greatest in ``recency``."""
    source = df
    if drop_null_keys:
        cond = F.lit(True)
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        source = df.where(cond)
    return source.groupBy(*keys).agg(greatest_row(df.columns, recency).alias("_latest")).select(*[F.col(f"_latest.{c}") for c in df.columns])
