"""Dense 1..n numbering of rows in a total order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted, each partition is numbered
locally, and a small table of per-partition counts (one row per partition)
gives each partition its offset.  The sorted rows are stored first, so the
counts and the numbering are computed from the same partitions.
"""

from __future__ import annotations

import contextlib
import contextvars
import os
import tempfile
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


#: Rows that one task may number by itself.
FEW_ROWS = 100_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, from ``spark.checkpoint.dir``.

    Clusters name a shared folder there.  Only when nothing is configured (a
    local session) is a private folder created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="wharfline-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder path below the checkpoint folder, for tables a job writes for itself."""
    base = checkpoint_dir(spark)
    return base.rstrip("/") + "/" + name + "-" + os.urandom(6).hex()


@contextlib.contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Within, every write and checkpoint removes its shuffle files once it is done.

    Otherwise they lie on disk until the driver happens to collect garbage.
    For steps whose results are kept: a table built within and read twice
    would be shuffled twice.
    """
    with _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        yield


@contextlib.contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextlib.contextmanager
def shuffled_into(spark: SparkSession, most: int) -> Iterator[None]:
    """Within, shuffles have at most ``most`` partitions. For steps with few rows, where each further task costs more than its work."""
    name = "spark.sql.shuffle.partitions"
    with _setting(spark, name, str(min(most, int(spark.conf.get(name))))):
        yield


#: The scratch tables of the innermost step that removes its own.
_step_tables: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar("step_tables", default=None)


@contextlib.contextmanager
def scratch_dropped(spark: SparkSession) -> Iterator[None]:
    """Within, scratch tables are removed at the end. For steps that write their results elsewhere before they end."""
    made: list[str] = []
    outer = _step_tables.set(made)
    try:
        yield
    finally:
        _step_tables.reset(outer)
        for path in made:
            remove_folder(spark, path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and read back from a scratch table, in no particular order.

    Parquet takes a fraction of a checkpoint's disk, and later steps read only
    the columns that they use.
    """
    path = scratch_path(df.sparkSession, name)
    made = _step_tables.get()
    if made is not None:
        made.append(path)
    with shuffles_dropped(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_ordinal(df: DataFrame, order_by: list[Column | str], name: str, start: int = 1, few: bool = False) -> DataFrame:
    """Add ``name`` numbering rows start, start+1, ... in the order ``order_by``.

    ``order_by`` should be a total order (ties are numbered in an unspecified
    but consistent order).  few: the rows are known to be at most FEW_ROWS,
    which one task numbers at once.
    """
    if few:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order_by)).cast("long") + F.lit(start - 1))
    places = F.spark_partition_id().alias("_ord_part"), F.monotonically_increasing_id().alias("_ord_mono")
    ordered = stored(df.orderBy(*order_by).select("*", *places), "ordered")
    sizes = ordered.groupBy("_ord_part").agg(F.count(F.lit(1)).alias("_ord_n"))
    before = Window.orderBy("_ord_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, so this small window and broadcast are bounded by the partition count.
    offsets = sizes.select("_ord_part", F.coalesce(F.sum("_ord_n").over(before), F.lit(0)).alias("_ord_off"))
    local = F.col("_ord_mono") - F.shiftleft(F.col("_ord_part").cast("long"), 33)
    return (
        ordered.join(F.broadcast(offsets), "_ord_part")
        .withColumn(name, F.lit(start).cast("long") + F.col("_ord_off") + local)
        .drop("_ord_part", "_ord_mono", "_ord_off")
    )


def next_key(df: DataFrame, column: str) -> int:
    """One more than the largest value of ``column`` (1 for an empty table)."""
    row = df.agg(F.max(column).alias("m")).first()
    return 1 if row is None or row["m"] is None else int(row["m"]) + 1
