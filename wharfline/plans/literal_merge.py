"""The order merge taken literally: ranked per order, but matched on the customer.

Each cycle's newest raw row per order key is matched with clean rows of the
same customer.  A match overwrites everything but the generated id and the
order key; rows whose customer is not in the clean table yet are inserted.
Several new orders of one customer make such a match ambiguous.  Either the
newest of them is applied (:func:`lenient_merge`), or the merge fails as a
whole and its rows wait for the next one (:func:`strict_merge_outcomes`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharfline.functions.clock import ntz_value
from wharfline.operators.ordinal import checkpoint_dir, with_ordinal
from wharfline.plans.clean import cycle_winners, empty_clean, public_clean
from wharfline.plans.raw import load_raw, raw_history
from wharfline.plans.tables import read_landing
from wharfline.schemas import ORDER, RECENCY


def lenient_merge(raw: DataFrame) -> DataFrame:
    """The clean table after all cycles of ``raw``, ambiguous matches settled by the newest row.

    No cycle depends on more than this: a customer's rows are the orders of its
    first cycle, and all of them take the values of its newest order ever since.
    Rows without a customer match nothing and are always inserted.
    """
    checkpoint_dir(raw.sparkSession)
    columns = empty_clean(raw.sparkSession, ORDER).columns
    winners = cycle_winners(ORDER, raw).checkpoint()
    customers = winners.where("cust_key is not null").groupBy(F.col("cust_key").alias("of")).agg(
        F.min("load_ts").alias("first_ts"), F.max_by(F.struct(*winners.columns), F.struct(*RECENCY)).alias("newest")
    )
    inserted = winners.join(customers, F.col("cust_key") == F.col("of"), "left").where("cust_key is null or load_ts = first_ts")
    numbered = with_ordinal(inserted, ["load_ts", F.col("order_key").asc_nulls_last(), "load_file_name", "load_row_number"], ORDER.id_col)
    updated = F.col("newest.load_ts") > F.col("first_ts")
    kept = (ORDER.id_col, ORDER.key)
    return numbered.select(*[F.col(c) if c in kept else F.when(updated, F.col(f"newest.{c}")).otherwise(F.col(c)).alias(c) for c in columns])


def _outcomes_since(raw: DataFrame, known: DataFrame) -> DataFrame:
    """Per cycle of ``raw``, if no merge has succeeded since it began: the rows read, and the customers in conflict with those ``known``.

    An order counts for the customer of its newest version, so each version
    adds to one customer and takes from the one before.  Running totals per
    customer, then over the cycles, give every cycle's conflicts in one pass.
    """
    versions = Window.partitionBy("order_key").orderBy("load_ts")
    moves = cycle_winners(ORDER, raw, "cust_key").withColumn("before", F.lag("cust_key").over(versions))
    both = F.array(F.struct(F.col("cust_key").alias("customer"), F.lit(1).alias("change")), F.struct(F.col("before").alias("customer"), F.lit(-1).alias("change")))
    counts = (
        moves.select("load_ts", F.explode(both).alias("move")).where("move.customer is not null")
        .groupBy("load_ts", F.col("move.customer").alias("cust_key")).agg(F.sum("move.change").alias("change"))
        .join(known, "cust_key", "left_semi")
    )
    so_far = Window.partitionBy("cust_key").orderBy("load_ts")
    flags = counts.withColumn("several", (F.sum("change").over(so_far) > 1).cast("int"))
    turns = flags.withColumn("turn", F.col("several") - F.coalesce(F.lag("several").over(so_far), F.lit(0)))
    # One row per cycle from here on.
    cycles = raw.groupBy("load_ts").agg(F.count(F.lit(1)).alias("rows")).join(turns.groupBy("load_ts").agg(F.sum("turn").alias("turn")), "load_ts", "left")
    upto = Window.orderBy("load_ts").rowsBetween(Window.unboundedPreceding, 0)
    return cycles.select("load_ts", F.sum("rows").over(upto).alias("raw_rows"), F.sum(F.coalesce("turn", F.lit(0))).over(upto).alias("conflicting_customers"))


def strict_merge_outcomes(raw: DataFrame) -> DataFrame:
    """(load_ts, state, raw_rows, conflicting_customers) of every cycle when an ambiguous match fails the merge.

    A failed merge writes nothing, and the next one reads its rows as well.
    Takes one pass over the rows that wait for each merge that succeeds.
    """
    spark = raw.sparkSession
    checkpoint_dir(spark)
    waiting = raw.select("order_key", "cust_key", *RECENCY, "file_id", "request_id").checkpoint()
    known = waiting.select("cust_key").limit(0)
    done = []
    while True:
        outcomes = _outcomes_since(waiting, known).checkpoint()
        good = outcomes.where("conflicting_customers = 0").agg(F.min("load_ts").alias("at")).first().at
        upto = F.lit(True) if good is None else F.col("load_ts") <= ntz_value(good)
        # Cycle counts only; each is one small row.
        done += [(r.load_ts, "FAILED" if r.conflicting_customers else "SUCCEEDED", r.raw_rows, r.conflicting_customers) for r in outcomes.where(upto).orderBy("load_ts").collect()]
        if good is None:
            return spark.createDataFrame(done, "load_ts timestamp_ntz, state string, raw_rows long, conflicting_customers long")
        merged = cycle_newest(waiting.where(upto)).where("cust_key is not null").select("cust_key")
        known = known.unionByName(merged).distinct().checkpoint()
        waiting = waiting.where(~upto)


def cycle_newest(raw: DataFrame) -> DataFrame:
    """Each order's newest row; rows without a key are one order."""
    return raw.groupBy("order_key").agg(F.max_by("cust_key", F.struct(*RECENCY, "request_id", "file_id")).alias("cust_key"))


def clean_order_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The clean order table that the literal merge gives over the regular raw loads."""
    return public_clean(ORDER, lenient_merge(load_raw(ORDER, read_landing(spark, folder))))


def strict_order_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Which cycles fail when ambiguous customer matches do, and how many rows are left waiting, reloads included."""
    return strict_merge_outcomes(raw_history(ORDER, read_landing(spark, folder)))
