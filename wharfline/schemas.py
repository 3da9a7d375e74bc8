"""Entity definitions: declared fields, their kinds and the table layouts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Field kinds.  "key" is a whole number stored as bigint, "money" a whole
# number stored as decimal(38,0), "digit" a whole number in -9..9 stored as
# decimal(1,0), "date" a yyyy-MM-dd date, "char1" text of at most one
# character and "text" free text.
KEY, MONEY, DIGIT, DATE, CHAR1, TEXT = "key", "money", "digit", "date", "char1", "text"

MONEY_TYPE = T.DecimalType(38, 0)
DIGIT_TYPE = T.DecimalType(1, 0)

SPARK_TYPES = {
    KEY: T.LongType(),
    MONEY: MONEY_TYPE,
    DIGIT: DIGIT_TYPE,
    DATE: T.DateType(),
    CHAR1: T.StringType(),
    TEXT: T.StringType(),
}

# Lineage columns appended to every raw row.
LINEAGE = ("load_ts", "load_row_number", "load_file_name")
# Order in which the latest version of a record is chosen (all descending).
RECENCY = ("load_ts", "load_file_name", "load_row_number")


@dataclass(frozen=True)
class Entity:
    name: str
    fields: tuple[tuple[str, str], ...]
    key: str
    id_col: str

    @property
    def prefix(self) -> str:
        return self.name + "/"

    @property
    def field_names(self) -> list[str]:
        return [n for n, _ in self.fields]

    @property
    def expected_header(self) -> str:
        return ",".join(self.field_names)

    @property
    def raw_columns(self) -> list[str]:
        return self.field_names + list(LINEAGE)

    @property
    def clean_columns(self) -> list[str]:
        return [self.id_col] + self.raw_columns

    def raw_schema(self) -> T.StructType:
        cols = [T.StructField(n, SPARK_TYPES[k]) for n, k in self.fields]
        cols += [
            T.StructField("load_ts", T.TimestampNTZType()),
            T.StructField("load_row_number", T.LongType()),
            T.StructField("load_file_name", T.StringType()),
        ]
        return T.StructType(cols)

    def text_schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, T.StringType()) for n in self.field_names])


# Customer files: seven positional fields.
CUSTOMER = Entity(
    name="customer",
    fields=(
        ("cust_key", KEY),
        ("name", TEXT),
        ("address", TEXT),
        ("nation_name", TEXT),
        ("phone", TEXT),
        ("acct_bal", MONEY),
        ("mkt_segment", TEXT),
    ),
    key="cust_key",
    id_col="c_id",
)

# Order files: eight positional fields.
ORDER = Entity(
    name="order",
    fields=(
        ("order_key", KEY),
        ("cust_key", KEY),
        ("order_status", CHAR1),
        ("total_price", MONEY),
        ("order_date", DATE),
        ("order_priority", TEXT),
        ("clerk", TEXT),
        ("ship_priority", DIGIT),
    ),
    key="order_key",
    id_col="o_id",
)

ENTITIES = {CUSTOMER.name: CUSTOMER, ORDER.name: ORDER}

# Listing of the landing stage: one row per object version.
STAGE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_ts", T.TimestampType()),
        T.StructField("etag", T.StringType()),
        T.StructField("header_line", T.StringType()),
    ]
)

# A manual reload request.
REQUEST_FIELDS = ("request_id", "requested_ts", "requested_by", "entity", "file_name", "force")
# What arrives, in one table: landed object versions, and reload requests, which have a request_id.
ARRIVAL_SCHEMA = T.StructType(
    [
        *STAGE_SCHEMA.fields,
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_ts", T.TimestampType()),
        T.StructField("requested_by", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("force", T.BooleanType()),
    ]
)

# Suffixes of loadable CSV files, plain or compressed.
DATA_SUFFIXES = (".csv", ".csv.gz", ".csv.zst")

# Fixed UTC offset, in hours, of the wall clock that load times are kept in.
LOAD_CLOCK_OFFSET_HOURS = 7
