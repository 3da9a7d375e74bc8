"""Landed records: one row per CSV record of a file version.

A record table carries ``file_id`` and ``record_no`` (position in the file,
the first record after the header being 1), the entity's declared fields as
text in positional order, and ``extra_fields`` for anything past them.  It is
either read from CSV files (see :mod:`wharfline.sources.csv`) or given as a
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfline.schemas import Entity
from wharfline.sources.stage import data_files


def data_records(entity: Entity, records: DataFrame, listing: DataFrame) -> DataFrame:
    """Records of the entity's data file versions, with the version's name, time and cycle."""
    versions = (
        data_files(listing)
        .where(F.col("entity") == F.lit(entity.name))
        .select("file_id", "file_name", "modified_ts", "load_ts")
    )
    return records.join(versions, "file_id")


def content_columns(entity: Entity) -> list[str]:
    """Columns that make up a record's content: all fields and the extra fields."""
    return entity.field_names + ["extra_fields"]
