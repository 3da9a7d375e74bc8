"""The clean layer: the current version of every record.

Each load cycle merges, per business key, the cycle's latest raw row into the
clean table (overwriting every column and keeping the generated id) or inserts
it.  There is no recency check, so a reload of an old file wins over newer
data.  A NULL key never matches, so every cycle with NULL-key rows inserts its
one latest NULL-key row.

``apply_cycles`` applies any number of consecutive cycles in one pass and
gives exactly the state that applying them one at a time would give: the
final value of a key is its latest row over all those cycles, and a new key
gets its id in the order of the cycle that first inserted it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharfline.operators.latest import greatest_row, latest_per_key
from wharfline.operators.merge import merge_upsert
from wharfline.schemas import RECENCY, Entity

# Lineage carried beside the clean columns: the raw row's file version and reload request.
CLEAN_EXTRA = ("file_id", "request_id")
# The latest raw row of a key; a file reloaded twice in one cycle leaves it to the request, and two versions of a file to the later one.
LATEST = (*RECENCY, "request_id", "file_id")


def clean_schema(entity: Entity) -> T.StructType:
    fields = [T.StructField(entity.id_col, T.LongType())] + list(entity.raw_schema().fields)
    fields += [T.StructField("file_id", T.LongType()), T.StructField("request_id", T.LongType())]
    return T.StructType(fields)


def empty_clean(spark: SparkSession, entity: Entity) -> DataFrame:
    return spark.createDataFrame([], clean_schema(entity))


def _narrowed(entity: Entity, raw: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``raw`` with only the key, ``columns`` and the lineage; all columns if none are named.

    Picking the latest row carries whole rows through a shuffle, and columns
    dropped afterwards would still travel.
    """
    return raw.select(*dict.fromkeys([entity.key, *columns, *RECENCY, *CLEAN_EXTRA])) if columns else raw


def cycle_winners(entity: Entity, raw: DataFrame, *columns: str) -> DataFrame:
    """The row each cycle writes per key: its latest raw row per (cycle, key), NULL key a group."""
    return latest_per_key(_narrowed(entity, raw, columns), ["load_ts", entity.key], LATEST)


@dataclass
class CleanBatch:
    state: DataFrame
    changed: DataFrame


def merge_source(entity: Entity, raw: DataFrame, *columns: str) -> DataFrame:
    """Rows that remain of what the cycles write: per non-NULL key its latest row, with the first
    cycle it appeared in, and for NULL keys the latest row of every cycle."""
    raw = _narrowed(entity, raw, columns)
    own_cycle = F.when(F.col(entity.key).isNull(), F.col("load_ts"))
    written = raw.groupBy(entity.key, own_cycle.alias("_cycle")).agg(
        greatest_row(raw.columns, LATEST).alias("_w"), F.min("load_ts").alias("first_ts")
    )
    return written.select(*[F.col(f"_w.{c}") for c in raw.columns], "first_ts")


def apply_cycles(entity: Entity, target: DataFrame, raw_delta: DataFrame, target_empty: bool = False) -> CleanBatch:
    """Merge the raw rows of one or more cycles into the clean table."""
    source = merge_source(entity, raw_delta)
    update = [c for c in target.columns if c != entity.id_col]
    order: list[Column | str] = [
        "first_ts",
        F.col(entity.key).asc_nulls_last(),
        "load_file_name",
        "load_row_number",
        F.col("request_id").asc_nulls_first(),
    ]
    state = merge_upsert(target, source, entity.key, update, entity.id_col, order, target_empty=target_empty)
    return CleanBatch(state=state, changed=source)


def clean_table(entity: Entity, raw: DataFrame) -> DataFrame:
    """The clean table after all cycles of ``raw``, built in one pass."""
    return apply_cycles(entity, empty_clean(raw.sparkSession, entity), raw, target_empty=True).state


def public_clean(entity: Entity, clean: DataFrame) -> DataFrame:
    return clean.select(*entity.clean_columns)


def current_records(entity: Entity, raw: DataFrame, *columns: str) -> DataFrame:
    """The clean table's rows after all cycles of ``raw``, without generated ids.

    Reports that never look at the id column read this, which needs no key
    assignment.  ``columns``: what is wanted beside the key and the lineage.
    """
    return merge_source(entity, raw, *columns).drop("first_ts")
