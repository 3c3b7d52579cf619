"""Gold jobs over curated orders derived from bronze ``order_rows``/``product_rows``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.jobs import defaults
from silverline.jobs import silver as silver_jobs
from silverline.operators import marts
from silverline.operators.cleaning import clean_products
from silverline.operators.curate import curate_orders
from silverline.operators.curate import fact_sales as fact_op
from silverline.operators.enrich import PRODUCT_ATTRIBUTES
from silverline.operators.scd import scd2_replay
from silverline.plans import gold, silver
from silverline.session import work_dir
from silverline.sinks.files import overwrite_partitions, stored
from silverline.sources.tables import read_table

DIM_STATE = "product_dim_state"


def gold_base(spark: SparkSession, tables_dir: str, run_id: str = defaults.RUN_ID) -> DataFrame:
    """Curated orders that may enter gold."""
    return gold.gold_base(silver_jobs.curated(spark, tables_dir, run_id))


def daily_product_sales(spark: SparkSession, tables_dir: str,
                        run_id: str = defaults.RUN_ID) -> DataFrame:
    """Daily orders, units and revenue per product."""
    mart = marts.daily_product_sales(gold_base(spark, tables_dir, run_id), run_id)
    return stored(mart, work_dir(spark, "daily-product-sales"), ["order_date"])


def category_sales(spark: SparkSession, tables_dir: str,
                   run_id: str = defaults.RUN_ID) -> DataFrame:
    """Daily orders, units and revenue per category."""
    mart = marts.category_sales(gold_base(spark, tables_dir, run_id), run_id)
    return stored(mart, work_dir(spark, "category-sales"), ["order_date"])


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily orders, units and revenue over all products."""
    return marts.daily_sales(gold_base(spark, tables_dir))


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates with sales, with year, month and quarter."""
    return stored(marts.dim_date(gold_base(spark, tables_dir)), work_dir(spark, "dim-date"))


def fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales fact at order grain."""
    return stored(fact_op(gold_base(spark, tables_dir)), work_dir(spark, "fact-sales"), ["order_date"])


def distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct attributes of the products actually sold."""
    return marts.distinct_products(gold_base(spark, tables_dir))


def approx_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated daily distinct orders per category."""
    return marts.approx_category_sales(gold_base(spark, tables_dir))


def mart_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: fact totals against the totals of both marts."""
    return marts.mart_reconciliation(gold_base(spark, tables_dir))


def gold_refresh_for_load(spark: SparkSession, tables_dir: str,
                          load_day: dt.date = dt.date(2025, 12, 15),
                          run_id: str = defaults.RUN_ID,
                          target: str | None = None) -> DataFrame:
    """Recompute the category mart for the order dates one load touched.

    A load's late orders touch old dates, so the touched dates are taken from
    the curated rows of that load; the mart rows of those dates are recomputed
    over all loads and replace only those ``order_date`` partitions.
    """
    curated = silver_jobs.curated(spark, tables_dir, run_id)
    base = gold.gold_base(curated)
    touched = (curated.filter(F.col("load_date") == F.lit(load_day))
               .select("order_date").distinct())
    refreshed = marts.category_sales(base.join(touched, "order_date", "left_semi"), run_id)
    target = target or work_dir(spark, "category-sales")
    overwrite_partitions(refreshed, target, ["order_date"])
    return spark.read.parquet(target).select(
        "order_date", "category", "total_orders", "total_quantity", "total_sales",
        "pipeline_run_id")


def sales_by_product_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales per category and brand, as the catalogue had them on each order date."""
    # The attributes come from the versions, so orders are not joined with products before.
    orders = silver_jobs.valid_orders(spark, tables_dir).withColumns(
        {name: F.lit(None).cast("string") for name in PRODUCT_ATTRIBUTES})
    versions = scd2_replay(clean_products(read_table(spark, tables_dir, silver_jobs.PRODUCT_ROWS)))
    return marts.sales_by_product_version(
        gold.gold_base(curate_orders(orders, defaults.RUN_ID)), versions)


def incremental_gold_run(spark: SparkSession, tables_dir: str,
                         first_day: dt.date = dt.date(2025, 12, 15),
                         target: str | None = None) -> DataFrame:
    """The category mart of all loads before ``first_day``, then brought up to date.

    Run 'run_a' stores the mart; run 'run_b' adds the later loads and replaces
    only the order dates whose orders changed.
    """
    target = target or work_dir(spark, "category-sales")
    orders = read_table(spark, tables_dir, silver_jobs.ORDER_ROWS)
    products = read_table(spark, tables_dir, silver_jobs.PRODUCT_ROWS)
    early = F.col("load_date").isNull() | (F.col("load_date") < F.lit(first_day))
    for run_id, loaded in (("run_a", early), ("run_b", F.lit(True))):
        curated = silver.curate_valid(silver.valid_orders_of(orders.filter(loaded)),
                                      silver.dedupe_products(products.filter(loaded)), run_id)
        gold.refresh_category_sales(gold.gold_base(curated), target, run_id)
    return spark.read.parquet(target).select(
        "order_date", "category", "total_orders", "total_quantity", "total_sales",
        "pipeline_run_id")


def silver_to_gold(spark: SparkSession, tables_dir: str, run_id: str = defaults.RUN_ID,
                   as_of: dt.date = defaults.AS_OF, output_dir: str | None = None) -> DataFrame:
    """Build and write every gold table; returns the daily product mart.

    Curated orders come from the silver stage over the bronze tables; the
    product dimension update is applied against the stored dimension state.
    """
    root = (output_dir or work_dir(spark, "gold")).rstrip("/")
    # Stored once: every gold table reads this copy instead of curating the orders again.
    curated = stored(silver_jobs.curated(spark, tables_dir, run_id), work_dir(spark, "curated-orders"))
    state = read_table(spark, tables_dir, DIM_STATE)
    result = gold.build_gold(curated, state, run_id, as_of)
    targets = gold.gold_targets(root)
    gold.write_gold(result, targets, f"{root}/dim_product_history")
    return result.daily_product_sales
