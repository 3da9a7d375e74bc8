"""The landing stage as a listing of object versions.

A listing row is one version of one object: ``file_id``, ``file_name``
(relative to the stage), ``size_bytes``, ``modified_ts``, ``etag`` and
``header_line``.  Data files are CSV files (plain, gzip or zstd) under an
entity prefix whose last path segment is not hidden; everything else is
ignored by loading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharfline.functions.clock import cycle_of
from wharfline.schemas import DATA_SUFFIXES, ENTITIES


def last_segment(name: Column) -> Column:
    return F.substring_index(name, "/", -1)


def entity_of(name: Column) -> Column:
    """Entity whose prefix the name starts with, NULL for none."""
    expr = F.lit(None).cast("string")
    for entity in ENTITIES.values():
        expr = F.when(name.startswith(entity.prefix), F.lit(entity.name)).otherwise(expr)
    return expr


def is_hidden(name: Column) -> Column:
    seg = last_segment(name)
    return seg.startswith("_") | seg.startswith(".")


def has_data_suffix(name: Column) -> Column:
    cond = F.lit(False)
    for suffix in DATA_SUFFIXES:
        cond = cond | name.endswith(suffix)
    return cond


def is_data_file(name: Column) -> Column:
    return entity_of(name).isNotNull() & has_data_suffix(name) & ~is_hidden(name)


def ignore_reason(name: Column) -> Column:
    """Why loading ignores an object: 'hidden', 'no_entity' or 'extension'; NULL for data files."""
    return (
        F.when(is_hidden(name), F.lit("hidden"))
        .when(entity_of(name).isNull(), F.lit("no_entity"))
        .when(~has_data_suffix(name), F.lit("extension"))
    )


def compression_of(name: Column) -> Column:
    return (
        F.when(name.endswith(".gz"), F.lit("gzip"))
        .when(name.endswith(".zst"), F.lit("zstd"))
        .otherwise(F.lit("none"))
    )


def data_files(listing: DataFrame) -> DataFrame:
    """Data file versions with their entity and the load cycle that picks them up."""
    return (
        listing.where(is_data_file(F.col("file_name")))
        .withColumn("entity", entity_of(F.col("file_name")))
        .withColumn("load_ts", cycle_of(F.col("modified_ts")))
    )


def non_data_objects(listing: DataFrame) -> DataFrame:
    """Objects that loading must ignore, with the reason."""
    return listing.select(
        "file_id", "file_name", ignore_reason(F.col("file_name")).alias("reason")
    ).where(F.col("reason").isNotNull())


def listing_as_of(listing: DataFrame, prefix: str, at: Column) -> DataFrame:
    """Objects under ``prefix`` as they stood at instant ``at``: latest version per name."""
    visible = listing.where(F.col("file_name").startswith(prefix) & (F.col("modified_ts") <= at))
    latest = visible.groupBy("file_name").agg(
        F.max_by(F.struct("size_bytes", "modified_ts"), F.struct("modified_ts", "file_id")).alias("v")
    )
    return latest.select("file_name", "v.size_bytes", "v.modified_ts")


def pending_files(listing: DataFrame, loaded: DataFrame, upto: Column) -> DataFrame:
    """Data file versions landed before ``upto`` that match no loaded version.

    A version is identified by name, size and modification time, so a file
    rewritten in place is pending again.
    """
    landed = data_files(listing).where(F.col("modified_ts") < upto)
    return landed.join(
        loaded.select("file_name", "size_bytes", "modified_ts"),
        ["file_name", "size_bytes", "modified_ts"],
        "left_anti",
    ).select("file_id", "entity", "file_name", "size_bytes", "modified_ts")


def rewritten_files(listing: DataFrame) -> DataFrame:
    """Names with more than one landed version."""
    return (
        listing.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("modified_ts").alias("first_modified_ts"),
            F.max("modified_ts").alias("last_modified_ts"),
            F.count_distinct("etag").alias("distinct_etags"),
        )
        .where(F.col("versions") >= 2)
    )


def late_landing_files(listing: DataFrame, min_hours: float = 1.0) -> DataFrame:
    """Data file versions that landed more than ``min_hours`` after their folder's day ended (UTC)."""
    parts = F.split(F.col("file_name"), "/")
    folder = F.concat_ws("-", F.get(parts, 1), F.get(parts, 2), F.get(parts, 3))
    files = data_files(listing).withColumn(
        "folder_date", F.try_to_date(folder, "yyyy-MM-dd")
    )
    # Midnight UTC after the folder date, in epoch microseconds, independent of the session zone.
    day_end_micros = (F.unix_date(F.date_add("folder_date", 1)).cast("long") * F.lit(86_400_000_000))
    hours = (F.unix_micros("modified_ts") - day_end_micros) / F.lit(3_600_000_000.0)
    return (
        files.withColumn("hours_late", hours)
        .where(F.col("folder_date").isNotNull() & (F.col("hours_late") > F.lit(min_hours)))
        .select("file_id", "file_name", "folder_date", "modified_ts", "hours_late")
    )
