"""Gold sales marts and the date dimension.

Measures: distinct orders, units and revenue (summed unrounded, then rounded
half-up to cents).  Curated orders carry a unique ``order_id`` (the duplicate
rule guarantees it), so distinct orders can be counted as rows, which keeps
the aggregate to a single map-side-combined shuffle instead of the two that an
exact distinct needs.  Pass ``orders_unique=False`` for inputs without that
guarantee.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.functions.time import utc_date
from silverline.operators.temporal import join_as_of

PRODUCT_KEYS = ("order_date", "product_id", "product_name", "category")
CATEGORY_KEYS = ("order_date", "category")
DATE_KEYS = ("order_date",)
PRODUCT_ATTRS = ("product_id", "product_name", "category", "brand")


def sales_measures(orders_unique: bool = True) -> list[Column]:
    orders = F.count("order_id") if orders_unique else F.count_distinct("order_id")
    return [
        orders.cast("long").alias("total_orders"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.round(F.sum("order_amount"), 2).alias("total_sales"),
    ]


def sales_summary(base: DataFrame, keys: Sequence[str], run_id: str | None = None,
                  orders_unique: bool = True) -> DataFrame:
    """Orders, units and revenue per ``keys``; stamped with ``run_id`` when given."""
    out = base.groupBy(*keys).agg(*sales_measures(orders_unique))
    if run_id is not None:
        out = out.withColumn("pipeline_run_id", F.lit(run_id))
    return out


def daily_product_sales(base: DataFrame, run_id: str, orders_unique: bool = True) -> DataFrame:
    """Per date and product (id, name, category): orders, units, revenue."""
    return sales_summary(base, PRODUCT_KEYS, run_id, orders_unique)


def category_sales(base: DataFrame, run_id: str, orders_unique: bool = True) -> DataFrame:
    """Per date and category: orders, units, revenue."""
    return sales_summary(base, CATEGORY_KEYS, run_id, orders_unique)


def daily_sales(base: DataFrame, orders_unique: bool = True) -> DataFrame:
    """Per date across all products: orders, units, revenue."""
    return sales_summary(base, DATE_KEYS, None, orders_unique)


def sales_by_product_version(base: DataFrame, versions: DataFrame) -> DataFrame:
    """Monthly orders, units and revenue per category and brand as they were on each order date.

    Orders are first added up per product and day, so that a product in very
    many orders reaches the join as one row per day.
    """
    daily = base.groupBy("product_id", "order_date").agg(
        F.count("order_id").alias("orders"), F.sum("quantity").alias("quantity"),
        F.sum("order_amount").alias("amount"))
    named = join_as_of(daily, versions, "product_id", "order_date", ["category", "brand"])
    return named.groupBy(F.trunc("order_date", "month").alias("month"), "category", "brand").agg(
        F.sum("orders").cast("long").alias("total_orders"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.round(F.sum("amount"), 2).alias("total_sales"))


def dim_date(base: DataFrame) -> DataFrame:
    """Dates that have sales (no gap filling) with year, month and quarter."""
    dates = base.select("order_date").distinct()
    return dates.select(
        "order_date",
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        F.quarter("order_date").alias("quarter"),
    )


def distinct_products(base: DataFrame) -> DataFrame:
    """Distinct attributes of products actually sold, UNKNOWN ones included."""
    return base.select(*PRODUCT_ATTRS).distinct()


def unmatched_products(valid_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Product ids of valid orders with no product row, with their sales volume."""
    missing = valid_orders.join(products.select("product_id"), "product_id", "left_anti")
    order_day = utc_date("order_timestamp")
    return missing.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.min(order_day).alias("first_order_date"),
        F.max(order_day).alias("last_order_date"),
    )


def approx_category_sales(base: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct orders per date and category (HyperLogLog++ sketches).

    Sketches merge map-side, so even a huge category never ships its order ids
    through the shuffle.  ``rsd`` 0.02 (a relative standard error of 2%) keeps the estimate within 5% at 95% confidence.
    """
    return base.groupBy(*CATEGORY_KEYS).agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("orders_estimate"))


def mart_reconciliation(base: DataFrame) -> DataFrame:
    """Per order date: fact totals next to the totals of both marts.

    One grouping-sets aggregate over the fact computes the product-level,
    category-level and date-level groups in a single scan; the marts' rounded
    totals are then summed per date.
    """
    grouped = (base.groupingSets(
        [list(PRODUCT_KEYS), list(CATEGORY_KEYS), list(DATE_KEYS)], *PRODUCT_KEYS)
        .agg(F.count(F.lit(1)).alias("rows"),
             F.sum("quantity").cast("long").alias("qty"),
             F.sum("order_amount").alias("amount"),
             F.grouping_id().alias("_set")))
    product_set = F.col("_set") == 0
    # grouping_id bits follow (order_date, product_id, product_name, category):
    # 0 = product level, 6 (0110) = date and category, 7 (0111) = date only.
    category_set = F.col("_set") == 6
    date_set = F.col("_set") == 7
    rounded = F.round("amount", 2)
    return grouped.groupBy("order_date").agg(
        F.sum(F.when(date_set, F.col("rows"))).cast("long").alias("fact_rows"),
        F.sum(F.when(date_set, F.col("qty"))).cast("long").alias("fact_quantity"),
        F.sum(F.when(date_set, F.col("amount"))).alias("fact_amount"),
        F.sum(F.when(product_set, F.col("qty"))).cast("long").alias("product_mart_quantity"),
        F.sum(F.when(product_set, rounded)).alias("product_mart_sales"),
        F.sum(F.when(category_set, F.col("qty"))).cast("long").alias("category_mart_quantity"),
        F.sum(F.when(category_set, rounded)).alias("category_mart_sales"),
    )
