"""Reading the landing tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wharfline.schemas import CUSTOMER, ORDER, Entity


@dataclass
class Landing:
    """The stage listing, the landed records of both entities and the reload requests."""

    stage_files: DataFrame
    customer_lines: DataFrame
    order_lines: DataFrame
    load_requests: DataFrame

    def records(self, entity: Entity) -> DataFrame:
        return self.customer_lines if entity is CUSTOMER else self.order_lines


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_landing(spark: SparkSession, folder: str) -> Landing:
    return Landing(
        stage_files=read_table(spark, folder, "stage_files"),
        customer_lines=read_table(spark, folder, "customer_lines"),
        order_lines=read_table(spark, folder, "order_lines"),
        load_requests=read_table(spark, folder, "load_requests"),
    )


def read_task_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "task_runs")


__all__ = ["CUSTOMER", "ORDER", "Landing", "read_landing", "read_task_runs", "read_table"]
