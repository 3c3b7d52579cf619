"""Storage jobs: each writes a new table in the shared work folder and reads it back."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.jobs import defaults
from silverline.jobs import silver as silver_jobs
from silverline.operators import marts
from silverline.plans import gold
from silverline.schemas import BRONZE_ORDER
from silverline.session import work_dir
from silverline.sinks import files as sinks
from silverline.sinks.catalog import create_or_append as create_or_append_op
from silverline.sources.tables import read_layer as read_layer_op
from silverline.sources.tables import read_table


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_rows")


def write_bronze(spark: SparkSession, tables_dir: str, entity: str = "orders") -> DataFrame:
    """Bronze orders appended twice to a new bronze table, read back."""
    target = work_dir(spark, "bronze-orders")
    targets = {"orders": target, "products": work_dir(spark, "bronze-products")}
    rows = _orders(spark, tables_dir)
    sinks.write_bronze(rows, entity, targets)
    sinks.write_bronze(rows, entity, targets)
    return read_layer_op(spark, target, BRONZE_ORDER).select(*BRONZE_ORDER.fieldNames())


def append_partitioned(spark: SparkSession, tables_dir: str,
                       split_day: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Bronze orders written in two appends split by load day, read back whole."""
    target = work_dir(spark, "append")
    rows = _orders(spark, tables_dir)
    early = F.col("load_date").isNull() | (F.col("load_date") < F.lit(split_day))
    sinks.append_partitioned(rows.filter(early), target, ["load_date"])
    sinks.append_partitioned(rows.filter(~early), target, ["load_date"])
    return read_layer_op(spark, target, BRONZE_ORDER).select(*BRONZE_ORDER.fieldNames())


def overwrite_partitions(spark: SparkSession, tables_dir: str,
                         month_start: dt.date = dt.date(2025, 12, 1),
                         month_end: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """A product mart whose order dates touched by one month's loads are replaced."""
    target = work_dir(spark, "daily-product-sales")
    curated = silver_jobs.curated(spark, tables_dir)
    base = gold.gold_base(curated)
    sinks.overwrite_partitions(marts.daily_product_sales(base, "run_a"), target, ["order_date"])
    month = base.filter(F.col("load_date").between(F.lit(month_start), F.lit(month_end)))
    sinks.overwrite_partitions(marts.daily_product_sales(month, "run_b"), target, ["order_date"])
    return spark.read.parquet(target).select(
        "order_date", "product_id", "product_name", "category", "total_orders",
        "total_quantity", "total_sales", "pipeline_run_id")


def overwrite_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored dimension written whole, then replaced by its current rows."""
    target = work_dir(spark, "snapshot")
    state = read_table(spark, tables_dir, "product_dim_state")
    sinks.overwrite_snapshot(state, target)
    sinks.overwrite_snapshot(state.filter(F.col("is_current")), target)
    return spark.read.parquet(target)


def create_or_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored dimension written twice to a new catalog table, read back."""
    name = f"silverline_dim_{uuid.uuid4().hex[:12]}"
    state = read_table(spark, tables_dir, "product_dim_state")
    location = work_dir(spark, "catalog")
    create_or_append_op(state, name, path=location)
    create_or_append_op(state, name, path=location)
    return spark.table(name)


def read_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze orders written partitioned by load day and read back as a layer."""
    target = work_dir(spark, "layer")
    sinks.append_partitioned(_orders(spark, tables_dir), target, ["load_date"])
    return read_layer_op(spark, target, BRONZE_ORDER).select(*BRONZE_ORDER.fieldNames())
