"""Jobs over the stage listing: what landed, what loading ignores, what is pending or late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.plans.reference_sql import DATA_FILES_CTE
from wharfline.plans.tables import read_table
from wharfline.schemas import ENTITIES
from wharfline.sources import stage

# Default listing parameters: prefix and instant (UTC).
LISTING_PREFIX = "order/"
LISTING_AT = "2025-01-20 00:00:00"
# Default pending-file window: versions landed before A count as loaded; list those before T (UTC).
PENDING_LOADED_BEFORE = "2025-01-20 00:00:00"
PENDING_UPTO = "2025-01-27 00:00:00"


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stage_files")


def _utc(value: str):
    return F.to_timestamp(F.lit(value + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")


def stage_file_listing(spark: SparkSession, folder: str, prefix: str = LISTING_PREFIX, at: str = LISTING_AT) -> DataFrame:
    """Objects under a prefix as they stood at an instant: latest version per name."""
    return stage.listing_as_of(_listing(spark, folder), prefix, _utc(at))


STAGE_FILE_LISTING_SQL = f"""
SELECT file_name, arg_max(size_bytes, modified_ts) AS size_bytes, max(modified_ts) AS modified_ts
FROM stage_files
WHERE starts_with(file_name, '{LISTING_PREFIX}') AND modified_ts <= TIMESTAMPTZ '{LISTING_AT}+00:00'
GROUP BY file_name"""


def non_data_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Stage objects that loading ignores, with the reason."""
    return stage.non_data_objects(_listing(spark, folder))


NON_DATA_OBJECTS_SQL = """
SELECT file_id, file_name, reason FROM (
  SELECT file_id, file_name,
         CASE WHEN starts_with(string_split(file_name, '/')[-1], '_') OR starts_with(string_split(file_name, '/')[-1], '.')
                THEN 'hidden'
              WHEN NOT (starts_with(file_name, 'customer/') OR starts_with(file_name, 'order/')) THEN 'no_entity'
              WHEN NOT (suffix(file_name, '.csv') OR suffix(file_name, '.csv.gz') OR suffix(file_name, '.csv.zst'))
                THEN 'extension'
         END AS reason
  FROM stage_files) WHERE reason IS NOT NULL"""


def rewritten_files(spark: SparkSession, folder: str) -> DataFrame:
    """Names rewritten in place: version count, first and last landing and distinct content tags."""
    return stage.rewritten_files(_listing(spark, folder))


REWRITTEN_FILES_SQL = """
SELECT file_name, count(*) AS versions, min(modified_ts) AS first_modified_ts, max(modified_ts) AS last_modified_ts,
       count(DISTINCT etag) AS distinct_etags
FROM stage_files GROUP BY file_name HAVING count(*) >= 2"""


def late_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Data file versions that landed more than an hour after the day their folder names."""
    return stage.late_landing_files(_listing(spark, folder))


LATE_LANDING_FILES_SQL = "WITH " + DATA_FILES_CTE + """,
dated AS (
  SELECT file_id, file_name, modified_ts,
         TRY_CAST(string_split(file_name, '/')[2] || '-' || string_split(file_name, '/')[3] || '-'
                  || string_split(file_name, '/')[4] AS DATE) AS folder_date
  FROM data_files
)
SELECT file_id, file_name, folder_date, modified_ts,
       (epoch_us(modified_ts) - epoch_us(CAST(folder_date + 1 AS TIMESTAMP))) / 3600000000.0 AS hours_late
FROM dated
WHERE folder_date IS NOT NULL
  AND (epoch_us(modified_ts) - epoch_us(CAST(folder_date + 1 AS TIMESTAMP))) / 3600000000.0 > 1"""


def header_mismatch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Data file versions whose header does not name the declared columns in order."""
    files = stage.data_files(_listing(spark, folder))
    names = F.transform(F.split(F.coalesce("header_line", F.lit("")), ","), lambda x: F.lower(F.trim(x)))
    expected = F.lit(None).cast("array<string>")
    count = F.lit(None).cast("int")
    for entity in ENTITIES.values():
        expected = F.when(F.col("entity") == entity.name, F.array(*[F.lit(n) for n in entity.field_names])).otherwise(expected)
        count = F.when(F.col("entity") == entity.name, F.lit(len(entity.fields))).otherwise(count)
    header_fields = F.when(F.col("header_line").isNull(), F.lit(0)).otherwise(F.size(names))
    return files.select(
        "file_id", "file_name", "header_line",
        header_fields.cast("int").alias("header_fields"),
        count.alias("expected_fields"),
        F.coalesce(names, F.array()).alias("_names"),
        expected.alias("_expected"),
    ).where(F.col("header_line").isNull() | (F.col("_names") != F.col("_expected"))).drop("_names", "_expected")


HEADER_MISMATCH_FILES_SQL = "WITH " + DATA_FILES_CTE + """,
h AS (
  SELECT file_id, file_name, header_line,
         CASE WHEN header_line IS NULL THEN [] ELSE list_transform(string_split(header_line, ','), lambda x: lower(trim(x))) END AS names,
         CASE WHEN entity = 'customer' THEN ['cust_key','name','address','nation_name','phone','acct_bal','mkt_segment']
              ELSE ['order_key','cust_key','order_status','total_price','order_date','order_priority','clerk','ship_priority'] END AS expected
  FROM data_files
)
SELECT file_id, file_name, header_line, CAST(len(names) AS INTEGER) AS header_fields, CAST(len(expected) AS INTEGER) AS expected_fields
FROM h WHERE header_line IS NULL OR names <> expected"""


def pending_files(
    spark: SparkSession, folder: str, loaded_before: str = PENDING_LOADED_BEFORE, upto: str = PENDING_UPTO
) -> DataFrame:
    """Data file versions a cycle at ``upto`` must load when versions landed before ``loaded_before`` are loaded."""
    listing = _listing(spark, folder)
    loaded = stage.data_files(listing).where(F.col("modified_ts") < _utc(loaded_before))
    return stage.pending_files(listing, loaded, _utc(upto))


PENDING_FILES_SQL = "WITH " + DATA_FILES_CTE + f"""
SELECT d.file_id, d.entity, d.file_name, d.size_bytes, d.modified_ts FROM data_files d
WHERE d.modified_ts < TIMESTAMPTZ '{PENDING_UPTO}+00:00'
  AND NOT EXISTS (SELECT 1 FROM data_files l
                  WHERE l.modified_ts < TIMESTAMPTZ '{PENDING_LOADED_BEFORE}+00:00'
                    AND l.file_name = d.file_name AND l.size_bytes = d.size_bytes AND l.modified_ts = d.modified_ts)"""
