"""The order fact as an append of joined change feeds, to compare with the merged fact of :mod:`wharfline.plans.star`.

The load waits until orders, customers and all four dimensions have changed
since it last ran, then appends the changed orders joined with the changed
rows of the others.  What has not changed in that time resolves to NULL, and an
updated row takes part twice, with its old and its new values.  So this fact
has gaps and repeated orders; reports should read the merged one.

All loads are computed in one pass: what a load finds changed follows from the
latest row of each key in every load and in the one before that wrote the key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharfline.functions.clock import ntz_value
from wharfline.operators.changes import net_changes
from wharfline.operators.latest import greatest_row
from wharfline.operators.ordinal import stored, with_ordinal
from wharfline.plans.clean import LATEST, cycle_winners
from wharfline.plans.raw import load_raw
from wharfline.plans.star import Star
from wharfline.plans.tables import read_landing
from wharfline.plans.warehouse import Warehouse
from wharfline.schemas import CUSTOMER, ORDER, Entity

#: The tables whose changes are joined, with the column that identifies a row.
FEEDS = {
    "order_clean": "o_id",
    "customer_clean": "c_id",
    "dim_customer": "cust_sg_key",
    "dim_date": "date_sg_key",
    "dim_priority": "priority_sg_key",
    "dim_mkt": "mkt_sg_key",
}
FACT_COLUMNS = ["order_key", "cust_sg_key", "date_sg_key", "priority_sg_key", "total_price", "mkt_sg_key"]


def joined_changes(before: Warehouse, after: Warehouse) -> DataFrame:
    """Changed orders, old and new rows alike, joined with the changed rows of customers and dimensions."""
    old, new = before.tables(), after.tables()
    feed = {name: net_changes(old[name], new[name], key) for name, key in FEEDS.items()}
    return (
        feed["order_clean"]
        .select("order_key", "cust_key", "order_date", "order_priority", "total_price")
        .join(feed["dim_customer"].select("cust_key", "cust_sg_key"), "cust_key", "left")
        .join(feed["customer_clean"].select("cust_key", "mkt_segment"), "cust_key", "left")
        .join(feed["dim_date"].select("order_date", "date_sg_key"), "order_date", "left")
        .join(feed["dim_priority"].select("order_priority", "priority_sg_key"), "order_priority", "left")
        .join(feed["dim_mkt"].select("mkt_segment", "mkt_sg_key"), "mkt_segment", "left")
        .select(*FACT_COLUMNS)
    )


def load_times(customers: DataFrame, orders: DataFrame) -> list[dt.datetime]:
    """The cycles in which the load runs, given what each cycle writes: each time, every feed has had data since the time before."""
    written = {"customer": customers, "order": orders}
    cycles = [rows.select(F.lit(name).alias("feed"), "load_ts") for name, rows in written.items()]
    for name, column in (("order", "order_date"), ("order", "order_priority"), ("customer", "mkt_segment")):
        members = written[name].where(F.col(column).isNotNull()).groupBy(column).agg(F.min("load_ts").alias("load_ts"))
        cycles.append(members.select(F.lit(column).alias("feed"), "load_ts"))
    times: dict[str, list[dt.datetime]] = {"customer": [], "order": [], "order_date": [], "order_priority": [], "mkt_segment": []}
    for part in cycles:
        for row in part.distinct().collect():  # cycle times only
            times[row.feed].append(row.load_ts)
    found: list[dt.datetime] = []
    while all(times.values()):
        found.append(max(min(feed) for feed in times.values()))
        times = {name: [t for t in feed if t > found[-1]] for name, feed in times.items()}
    return found


def _of_loads(written: DataFrame, times: list[dt.datetime]) -> DataFrame:
    """Adds the number of the ``load`` that takes each row; rows after the last one are left out."""
    earlier = F.filter(F.array(*map(ntz_value, times)), lambda at: at < F.col("load_ts"))
    return written.where(F.col("load_ts") <= ntz_value(times[-1])).withColumn("load", F.size(earlier) + 1)


def _versions(entity: Entity, written: DataFrame) -> DataFrame:
    """Per load and key the ``new`` clean row and the ``old`` one that it replaces; a NULL key's rows, one a cycle, replace none."""
    cycle = F.when(F.col(entity.key).isNull(), F.col("load_ts"))
    latest = written.groupBy("load", entity.key, cycle.alias("cycle")).agg(
        greatest_row(written.drop("load").columns, LATEST).alias("new"), F.min("load_ts").alias("first_ts")
    )
    return latest.withColumn("old", F.lag("new").over(Window.partitionBy(entity.key, "cycle").orderBy("load")))


def _changed_customers(written: DataFrame) -> DataFrame:
    """Per load and changed customer, the segments of its changed clean rows and the keys of its changed dimension rows."""
    versions = _versions(CUSTOMER, written)
    added = versions.where("old is null").select("cust_key", "first_ts", "new.load_file_name", "new.load_row_number", "new.request_id")
    order = ["first_ts", F.col("cust_key").asc_nulls_last(), "load_file_name", "load_row_number", F.col("request_id").asc_nulls_first()]
    keys = with_ordinal(added, order, "cust_sg_key").where("cust_key is not null").select("cust_key", "cust_sg_key")
    same = F.lit(True)
    for column in ("name", "address", "phone"):
        same = same & F.col(f"old.{column}").eqNullSafe(F.col(f"new.{column}"))
    rows = F.when(F.col("old").isNull(), 1).when(same, 0).otherwise(2)
    segments = F.when(F.col("old").isNull(), F.array("new.mkt_segment")).otherwise(F.array("old.mkt_segment", "new.mkt_segment"))
    return versions.join(keys, "cust_key").select("load", "cust_key", F.array_repeat("cust_sg_key", rows).alias("keys"), segments.alias("segments"))


def _new_members(written: DataFrame, column: str, key: str) -> DataFrame:
    """The few values of ``column`` with their key in its dimension and the load that finds them new."""
    first = written.where(F.col(column).isNotNull()).groupBy(column).agg(F.min("load").alias("load"), F.min("load_ts").alias("first_ts"))
    return F.broadcast(first.select("load", column, F.row_number().over(Window.orderBy("first_ts", column)).cast("long").alias(key)))


def appended_fact(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """The fact after all loads over the raw rows; loads are few, as each needs a new date, priority and segment."""
    customers = stored(cycle_winners(CUSTOMER, customers, "name", "address", "phone", "mkt_segment"), "written-customers")
    orders = stored(cycle_winners(ORDER, orders, "cust_key", "order_date", "order_priority", "total_price"), "written-orders")
    times = load_times(customers, orders)
    if not times:
        return Star.empty(orders.sparkSession).fact_order
    customers, orders = _of_loads(customers, times), _of_loads(orders, times)
    changed = _versions(ORDER, orders).select("load", F.explode(F.array_compact(F.array("old", "new"))).alias("row"))
    fact = (
        changed.select("load", *[f"row.{c}" for c in ("order_key", "cust_key", "order_date", "order_priority", "total_price")])
        .join(_changed_customers(customers), ["load", "cust_key"], "left")
        .withColumn("cust_sg_key", F.explode_outer("keys"))
        .withColumn("mkt_segment", F.explode_outer("segments"))
        .join(_new_members(orders, "order_date", "date_sg_key"), ["load", "order_date"], "left")
        .join(_new_members(orders, "order_priority", "priority_sg_key"), ["load", "order_priority"], "left")
        .join(_new_members(customers, "mkt_segment", "mkt_sg_key"), ["load", "mkt_segment"], "left")
        .select("load", *FACT_COLUMNS)
    )
    return with_ordinal(fact, ["load", *FACT_COLUMNS], "order_sg_key").select("order_sg_key", *FACT_COLUMNS)


def fact_order_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The appended fact over the regular raw loads."""
    landing = read_landing(spark, folder)
    return appended_fact(load_raw(CUSTOMER, landing), load_raw(ORDER, landing))
