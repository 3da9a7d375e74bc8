"""The raw layer: typed, append-only history of every landed record, with lineage.

Each data file version is loaded once, in the cycle after it lands.  Fields
bind by position; a record whose fields do not convert to the declared types is
set aside in quarantine with the names of the failing fields, and the rest of
its file still loads.  Manual reload requests append a named file's valid
records again with a new load time.

Internally raw rows also carry ``file_id`` and ``request_id`` (NULL for
regular loads), which identify a row exactly and give it a stable row id.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharfline.functions.clock import cycle_of
from wharfline.functions.coercion import coerce_field, field_is_valid
from wharfline.functions.text import audit_comment
from wharfline.operators.ordinal import with_ordinal
from wharfline.plans.tables import Landing
from wharfline.schemas import CHAR1, CUSTOMER, DATE, DIGIT, ENTITIES, KEY, MONEY, ORDER, TEXT, Entity
from wharfline.sources.records import data_records
from wharfline.sources.stage import data_files

# Internal lineage kept beside the raw columns.
ROW_IDENTITY = ("file_id", "request_id")


def failing_fields(entity: Entity) -> Column:
    """Names of the fields that fail typing, in field order.

    Expects each field's text in ``<field>`` and its typed value in ``_typed_<field>``.
    """
    flags = []
    for n, kind in entity.fields:
        if kind == TEXT:
            continue
        if kind == CHAR1:
            bad = ~field_is_valid(F.col(n), kind)
        else:
            bad = F.col(n).isNotNull() & F.col(f"_typed_{n}").isNull()
        flags.append(F.when(bad, F.lit(n)))
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def typed_records(entity: Entity, records: DataFrame) -> DataFrame:
    """Records with their fields converted to declared types and the failing field names.

    Expects ``file_id``, ``record_no``, the text fields and any extra columns;
    typed values replace the text fields, ``reasons`` lists failures.  Each
    field is converted once and validity is read off the converted value.
    """
    others = [c for c in records.columns if c not in entity.field_names]
    converted = records.select(
        *[F.col(c) for c in others],
        *[F.col(n) for n in entity.field_names],
        *[coerce_field(F.col(n), kind).alias(f"_typed_{n}") for n, kind in entity.fields if kind not in (TEXT, CHAR1)],
    )
    typed = [
        F.col(n) if kind in (TEXT, CHAR1) else F.col(f"_typed_{n}").alias(n) for n, kind in entity.fields
    ]
    return converted.select(*[F.col(c) for c in others], *typed, failing_fields(entity).alias("reasons"))


def _raw_projection(entity: Entity, df: DataFrame, request_id: Column) -> DataFrame:
    return df.select(
        *entity.field_names,
        F.col("load_ts"),
        F.col("record_no").alias("load_row_number"),
        F.col("file_name").alias("load_file_name"),
        F.col("file_id"),
        request_id.cast("long").alias("request_id"),
    )


def typed_landed(entity: Entity, landing: Landing) -> DataFrame:
    """Typed records of the entity's data file versions, with file name and cycle."""
    return typed_records(entity, data_records(entity, landing.records(entity), landing.stage_files))


def loaded_rows(entity: Entity, typed: DataFrame) -> DataFrame:
    """The raw rows that a regular load appends: the valid ones of typed records."""
    return _raw_projection(entity, typed.where(F.size("reasons") == 0), F.lit(None))


def load_raw(entity: Entity, landing: Landing) -> DataFrame:
    """Raw rows appended by regular loads: valid records of every data file version."""
    return loaded_rows(entity, typed_landed(entity, landing))


def typed_with_text(entity: Entity, records: DataFrame) -> DataFrame:
    """Typed records; those that fail typing keep all ``fields`` as delivered."""
    typed = typed_records(entity, records.withColumn("fields", F.array(*entity.field_names)))
    return typed.withColumn("fields", F.when(F.size("reasons") > 0, F.col("fields")))


def set_aside(entity: Entity, typed: DataFrame) -> DataFrame:
    """Of the records typed by :func:`typed_with_text`, those that failed, with the failing fields."""
    return typed.where(F.size("reasons") > 0).select(
        F.lit(entity.name).alias("entity"), "file_id", "file_name", "record_no", "load_ts", "reasons", "fields", "extra_fields"
    )


def quarantined_records(entity: Entity, landing: Landing) -> DataFrame:
    """Records that fail typing, with the failing fields and all ``fields`` as delivered."""
    return set_aside(entity, typed_with_text(entity, data_records(entity, landing.records(entity), landing.stage_files)))


def quarantine(landing: Landing) -> DataFrame:
    """Records of data file versions that fail typing, of both entities."""
    return quarantined_records(CUSTOMER, landing).unionByName(quarantined_records(ORDER, landing))


def repaired_field(text: Column, name: str, kind: str) -> Column:
    """A failing field's text where it has one clear reading, else text that still fails."""
    text = F.regexp_replace(text, r"^\s+|\s+$", "")
    if name == ORDER.key:
        text = F.regexp_replace(text, "^ORD-", "")
    text = F.when(~F.lower(text).isin("", "n/a"), text)
    if kind in (KEY, MONEY, DIGIT):
        text = F.regexp_replace(text, r"(?<=[0-9]),(?=[0-9]{3}(?![0-9]))", "")
    if kind == DATE:
        text = F.regexp_replace(text, "^([0-9]{4})/([0-9]{2})/([0-9]{2})$", "$1-$2-$3")
    return text


def repaired_records(entity: Entity, quarantined: DataFrame) -> DataFrame:
    """Typed records after repair of their failing fields; ``reasons`` lists what fails still."""
    fields = [
        F.when(F.array_contains("reasons", name), repaired_field(F.get("fields", F.lit(i)), name, kind)).otherwise(F.get("fields", F.lit(i))).alias(name)
        for i, (name, kind) in enumerate(entity.fields)
    ]
    return typed_records(entity, quarantined.select("entity", "file_id", "file_name", "record_no", "load_ts", *fields))


def file_log(versions: DataFrame, typed: list[DataFrame]) -> DataFrame:
    """Per data file version: its cycle and how many of its typed records were loaded or set aside."""
    counts = [
        records.groupBy("file_id").agg(
            F.count_if(F.size("reasons") == 0).alias("rows_loaded"), F.count_if(F.size("reasons") > 0).alias("rows_rejected")
        )
        for records in typed
    ]
    return versions.join(functools.reduce(DataFrame.unionByName, counts), "file_id", "left").select(
        "file_id",
        "entity",
        "file_name",
        "size_bytes",
        "modified_ts",
        "load_ts",
        F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"),
        F.coalesce("rows_rejected", F.lit(0)).alias("rows_rejected"),
    )


def loaded_file_log(landing: Landing) -> DataFrame:
    """The file log of all landed data file versions."""
    return file_log(data_files(landing.stage_files), [typed_records(e, landing.records(e)) for e in (CUSTOMER, ORDER)])


def resolve_requests(landing: Landing) -> DataFrame:
    """Each reload request with the data file version it names, if any.

    A request names the latest version, landed at or before the request, of a
    data file of its entity with exactly that name (case-sensitive).
    """
    versions = data_files(landing.stage_files).select(
        F.col("file_id"), F.col("file_name").alias("_name"), F.col("entity").alias("_entity"), "modified_ts"
    )
    req = landing.load_requests
    cand = req.join(
        versions,
        (req["file_name"] == versions["_name"])
        & (req["entity"] == versions["_entity"])
        & (versions["modified_ts"] <= req["requested_ts"]),
        "left",
    )
    best = cand.groupBy("request_id").agg(
        F.max_by(F.col("file_id"), F.struct("modified_ts", "file_id")).alias("file_id")
    )
    return req.join(best, "request_id", "left").withColumn("reload_ts", cycle_of(F.col("requested_ts")))


def reload_raw(entity: Entity, landing: Landing, requests: DataFrame | None = None) -> DataFrame:
    """Raw rows appended by forced reload requests of the entity (one copy per request)."""
    resolved = resolve_requests(landing) if requests is None else requests
    wanted = resolved.where(
        (F.col("entity") == F.lit(entity.name)) & F.col("force") & F.col("file_id").isNotNull()
    ).select("request_id", "file_id", F.col("reload_ts").alias("load_ts"), F.col("file_name"))
    # People ask for files one by one, so the requests go to the records, which then aren't shuffled.
    picked = landing.records(entity).join(F.broadcast(wanted), "file_id")
    rows = typed_records(entity, picked).where(F.size("reasons") == 0)
    return _raw_projection(entity, rows, F.col("request_id"))


def raw_history(entity: Entity, landing: Landing, with_reloads: bool = True) -> DataFrame:
    """All raw rows of the entity: regular loads, plus reloads unless excluded."""
    raw = load_raw(entity, landing)
    if with_reloads:
        raw = raw.unionByName(reload_raw(entity, landing))
    return raw


def row_id(entity: Entity) -> Column:
    """Stable id of a raw row: a digest of its entity, cycle, file version, position and request."""
    return F.md5(
        F.concat_ws(
            ":",
            F.lit(entity.name),
            F.date_format("load_ts", "yyyy-MM-dd HH:mm:ss.SSSSSS"),
            F.col("file_id").cast("string"),
            F.col("load_row_number").cast("string"),
            F.coalesce(F.col("request_id").cast("string"), F.lit("-")),
        )
    )


def public_raw(entity: Entity, raw: DataFrame) -> DataFrame:
    """Raw rows with only the declared and lineage columns."""
    return raw.select(*entity.raw_columns)


def append_only_feed(entity: Entity, raw: DataFrame, after: Column, upto: Column) -> DataFrame:
    """Raw rows appended in cycles after ``after`` up to ``upto``, marked as inserts with a row id."""
    return raw.where((F.col("load_ts") > after) & (F.col("load_ts") <= upto)).select(
        *entity.raw_columns, F.lit("INSERT").alias("action"), row_id(entity).alias("row_id")
    )


def audit_entries(raws: dict[str, DataFrame]) -> DataFrame:
    """One audit row per appended raw row, still without its id, and with the row id's bytes in place of the comment.

    ``row_count`` is the size of the whole append (rows of one entity in one
    cycle), repeated on each of its rows; it is computed by a grouped count
    joined back, never by an unpartitioned window.
    """
    parts = []
    for name, raw in raws.items():
        entity = ENTITIES[name]
        sizes = raw.groupBy("load_ts").agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(
            raw.join(F.broadcast(sizes), "load_ts").select(
                F.col("load_file_name").alias("file_name"),
                F.col("load_ts").alias("ingestion_ts"),
                "row_count",
                F.lit("INGESTED").alias("status"),
                F.unhex(row_id(entity)).alias("row_id"),
                F.col("load_row_number"),
            )
        )
    return functools.reduce(DataFrame.unionByName, parts)


def audit_rows(raws: dict[str, DataFrame], start: int = 1, few: bool = False) -> DataFrame:
    """The audit entries with ids start, start+1, ... in the order of load time, file, position and row id. few: see ``with_ordinal``."""
    numbered = with_ordinal(audit_entries(raws), ["ingestion_ts", "file_name", "load_row_number", "row_id"], "ingestion_id", start, few)
    comments = audit_comment(F.lit("INSERT"), F.lower(F.hex("row_id"))).alias("comments")
    return numbered.select("ingestion_id", "file_name", "ingestion_ts", "row_count", "status", comments)


def appended_per_cycle(raws: dict[str, DataFrame]) -> DataFrame:
    """Rows appended per (entity, cycle)."""
    parts = [
        raw.groupBy("load_ts").agg(F.count(F.lit(1)).alias("appended_rows")).withColumn("entity", F.lit(name))
        for name, raw in raws.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def has_data_gate(landing: Landing) -> DataFrame:
    """Per cycle of any data file version, whether each raw feed received rows."""
    cycles = data_files(landing.stage_files).select("load_ts").distinct()
    feeds = cycles.select(
        "load_ts", F.explode(F.array(F.lit("customer"), F.lit("order"))).alias("entity")
    )
    counts = appended_per_cycle({e.name: load_raw(e, landing) for e in (CUSTOMER, ORDER)})
    return feeds.join(counts, ["load_ts", "entity"], "left").select(
        "load_ts",
        F.concat(F.col("entity"), F.lit("_raw")).alias("feed"),
        (F.coalesce("appended_rows", F.lit(0)) > 0).alias("has_data"),
        F.coalesce("appended_rows", F.lit(0)).cast("long").alias("appended_rows"),
    )
