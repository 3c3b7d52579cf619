"""Silver jobs over bronze ``order_rows`` and ``product_rows``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from silverline.jobs import defaults
from silverline.operators import cleaning, deliveries, quarantine as quarantine_ops
from silverline.operators.curate import large_quantities
from silverline.operators.dedup import order_arrival, rank_duplicates as rank_op
from silverline.operators.marts import unmatched_products as unmatched_op
from silverline.plans import silver
from silverline.schemas import CURATED_ORDER
from silverline.session import work_dir
from silverline.sinks.files import overwrite_snapshot, stored
from silverline.sources.tables import read_table

ORDER_ROWS = "order_rows"
PRODUCT_ROWS = "product_rows"


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ORDER_ROWS)


def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PRODUCT_ROWS)


def validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze order labelled with its first failing rule."""
    return silver.validate_orders(_orders(spark, tables_dir))


def blank_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze orders with blank ids and statuses turned into NULL."""
    return cleaning.blank_to_null(_orders(spark, tables_dir),
                                  ["order_id", "customer_id", "product_id", "order_status"])


def standardize_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze orders prepared for validation."""
    return cleaning.standardize_orders(_orders(spark, tables_dir))


def rank_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze orders with the arrival rank of each copy of an order id."""
    orders = _orders(spark, tables_dir)
    standardized = cleaning.blank_to_null(orders, cleaning.ORDER_KEYS)
    return rank_op(standardized, "order_id", order_arrival()).select(*orders.columns, "dup_rank")


def validate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bronze order with its first failing rule, NULL when valid."""
    return validated(spark, tables_dir)


def valid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze orders that pass every rule."""
    return silver.valid_orders_of(_orders(spark, tables_dir))


def rejected_orders(spark: SparkSession, tables_dir: str,
                    run_id: str = defaults.RUN_ID) -> DataFrame:
    """Quarantined orders with reason and lineage."""
    rows = quarantine_ops.quarantine(validated(spark, tables_dir),
                                     quarantine_ops.ORDER_PAYLOAD, run_id)
    return stored(rows, work_dir(spark, "rejected-orders"), ["load_date"], append=True)


def clean_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete product rows after blank fields are turned into NULL."""
    return cleaning.clean_products(_products(spark, tables_dir))


def rejected_products(spark: SparkSession, tables_dir: str,
                      run_id: str = defaults.RUN_ID) -> DataFrame:
    """Quarantined incomplete product rows."""
    rows = quarantine_ops.quarantine(silver.label_products(_products(spark, tables_dir)),
                                     quarantine_ops.PRODUCT_PAYLOAD, run_id)
    return stored(rows, work_dir(spark, "rejected-products"), ["load_date"], append=True)


def keep_first_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest valid row of each product id."""
    return silver.dedupe_products(_products(spark, tables_dir))


def enrich_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid orders with product name, category and brand (UNKNOWN when unmatched)."""
    enriched = silver.enrich_orders(valid_orders(spark, tables_dir),
                                    keep_first_products(spark, tables_dir))
    return enriched.select("order_id", "product_id", "product_name", "category", "brand")


def curated(spark: SparkSession, tables_dir: str, run_id: str = defaults.RUN_ID) -> DataFrame:
    """Curated silver orders of a run, not stored."""
    return silver.curate_valid(valid_orders(spark, tables_dir),
                               keep_first_products(spark, tables_dir), run_id)


def curate_orders(spark: SparkSession, tables_dir: str, run_id: str = defaults.RUN_ID,
                  output_dir: str | None = None) -> DataFrame:
    """Curated silver orders of a run, stored with a report of quantities that int cannot hold."""
    root = output_dir or work_dir(spark, "curated-orders")
    rows = stored(curated(spark, tables_dir, run_id), f"{root}/orders")
    overwrite_snapshot(large_quantities(rows), f"{root}/large_quantities")
    return rows


def resent_order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose latest valid resend says something else than the kept copy."""
    return deliveries.resent_changes(silver.validate_identified(_orders(spark, tables_dir)))


def lost_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that never reached silver, with the reason and file of their first copy."""
    return deliveries.lost_orders(silver.validate_identified(_orders(spark, tables_dir)))


def quarantine_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected orders per load day and reason, and when the reason occurred before."""
    return deliveries.quarantine_trend(validated(spark, tables_dir))


def late_orders_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many orders of each load day are late, and how many order dates they touch."""
    return deliveries.late_orders(valid_orders(spark, tables_dir))


def unmatched_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids of valid orders that match no valid product, with their volume."""
    return unmatched_op(valid_orders(spark, tables_dir), keep_first_products(spark, tables_dir))


def bronze_to_silver(spark: SparkSession, tables_dir: str, run_id: str = defaults.RUN_ID,
                     now: dt.datetime = defaults.NOW, output_dir: str | None = None) -> DataFrame:
    """Run the whole silver stage, writing every table; returns the curated orders.

    Curated orders replace the earlier silver, both quarantines and the audit
    table are appended, the audit document is stored per run and the alerts
    are recorded; the audit is written last.
    """
    root = output_dir or work_dir(spark, "silver")
    result = silver.write_silver(_orders(spark, tables_dir), _products(spark, tables_dir),
                                 run_id, now, silver.silver_targets(root))
    return result.curated.select(*CURATED_ORDER.fieldNames())
