"""Curated silver orders, the gold guard and the sales fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.functions.time import utc_date

# Columns that must be present for an order to reach gold.
GOLD_REQUIRED = ("order_id", "order_date", "quantity", "unit_price", "order_amount")
FACT_COLUMNS = ("order_id", "customer_id", "product_id", "order_date", "quantity",
                "unit_price", "order_amount")


def curate_orders(enriched: DataFrame, run_id: str) -> DataFrame:
    """Shape enriched valid orders into the curated schema.

    ``order_date`` is the UTC date of the parsed order time; ``quantity`` is
    narrowed to int (out-of-range values become NULL rather than failing the
    run); ``order_amount`` multiplies the original quantity by the unit price
    and is not rounded.  The run id of the curating run replaces the bronze one.
    """
    return enriched.select(
        "order_id", "customer_id", "product_id", "product_name", "category", "brand",
        "order_timestamp",
        utc_date("order_timestamp").alias("order_date"),
        F.col("quantity").try_cast("int").alias("quantity"),
        F.col("unit_price").cast("double").alias("unit_price"),
        (F.col("quantity").cast("double") * F.col("unit_price")).alias("order_amount"),
        F.col("order_status_std").alias("order_status"),
        "load_date",
        F.lit(run_id).alias("pipeline_run_id"),
    )


def large_quantities(curated: DataFrame) -> DataFrame:
    """One row: how many curated orders have a quantity that int cannot hold, and their amount.

    Such orders don't reach gold, so this is what the marts leave out.
    """
    beyond = F.col("quantity").isNull()
    return curated.agg(F.count_if(beyond).alias("orders"),
                       F.coalesce(F.sum(F.when(beyond, F.col("order_amount"))), F.lit(0.0)).alias("order_amount"))


def require_not_null(df: DataFrame, cols: Sequence[str] = GOLD_REQUIRED) -> DataFrame:
    """Keep rows where every column in ``cols`` is present; no status filter."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def fact_sales(base: DataFrame) -> DataFrame:
    """The sales fact at order grain."""
    return base.select(*FACT_COLUMNS)
