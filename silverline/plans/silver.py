"""Bronze to silver: validation, quarantine, deduplication, enrichment, audit.

``build_silver`` is pure: it returns lazily planned DataFrames.  ``write_silver``
materialises the validated orders once to the shared work folder, derives every
output from that copy (so the duplicate ranking shuffle runs once), and writes
the audit last so that a run that fails midway never looks audited.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverline.operators import audit as audit_ops
from silverline.operators.cleaning import clean_products, prepare_products, standardize_orders
from silverline.operators.curate import curate_orders, large_quantities
from silverline.operators.dedup import (
    ARRIVAL_ORDER,
    PRODUCT_PAYLOAD,
    keep_first,
    order_arrival,
    rank_duplicates,
)
from silverline.operators.enrich import enrich
from silverline.operators.quarantine import ORDER_PAYLOAD
from silverline.operators.quarantine import PRODUCT_PAYLOAD as PRODUCT_RECORD
from silverline.operators.quarantine import quarantine
from silverline.operators.rules import apply_rules, order_rules, product_rules, split_valid
from silverline.schemas import PRODUCT_FIELDS
from silverline.session import work_dir
from silverline.sinks.files import (
    append_partitioned,
    overwrite_snapshot,
    overwrite_table,
    write_run_documents,
)


def validate_orders(orders: DataFrame) -> DataFrame:
    """Standardise, rank copies (before validation) and label each order."""
    ranked = rank_duplicates(standardize_orders(orders), "order_id", order_arrival())
    return apply_rules(ranked, order_rules())


def validate_identified(orders: DataFrame) -> DataFrame:
    """``validate_orders`` for the rows that have an order id, without the others."""
    std = standardize_orders(orders).filter(F.col("order_id").isNotNull())
    ranked = std.withColumn("dup_rank", F.row_number().over(
        Window.partitionBy("order_id").orderBy(*order_arrival())))
    return apply_rules(ranked, order_rules())


def valid_orders_of(orders: DataFrame) -> DataFrame:
    """The valid orders of bronze rows, without ranking rows that cannot be valid.

    Rows without an id are always rejected, so plans that only need valid
    orders skip them before the ranking shuffle.
    """
    return split_valid(validate_identified(orders))[0]


def valid_orders(validated: DataFrame) -> DataFrame:
    """Orders that pass every rule."""
    return split_valid(validated)[0]


def label_products(products: DataFrame) -> DataFrame:
    """Blank product fields to NULL and label each row with its first missing field."""
    return apply_rules(prepare_products(products), product_rules())


def dedupe_products(products: DataFrame) -> DataFrame:
    """Valid products, one per id: the earliest by arrival (validation first)."""
    first = keep_first(clean_products(products), "product_id",
                       [*ARRIVAL_ORDER, *PRODUCT_PAYLOAD])
    return first.select(*PRODUCT_FIELDS)


def enrich_orders(valid: DataFrame, products: DataFrame) -> DataFrame:
    """Valid orders with product attributes, UNKNOWN where no valid product matches."""
    return enrich(valid, products, "product_id")


def curated_orders(validated: DataFrame, products_deduped: DataFrame, run_id: str) -> DataFrame:
    """The curated silver orders of a run from labelled orders."""
    return curate_orders(enrich_orders(valid_orders(validated), products_deduped), run_id)


def curate_valid(valid: DataFrame, products_deduped: DataFrame, run_id: str) -> DataFrame:
    """The curated silver orders of a run from valid orders."""
    return curate_orders(enrich_orders(valid, products_deduped), run_id)


@dataclass
class SilverResult:
    validated: DataFrame
    curated: DataFrame
    rejected_orders: DataFrame
    rejected_products: DataFrame
    audit_row: DataFrame
    audit_document: DataFrame
    alerts: DataFrame


def build_silver(orders: DataFrame, products: DataFrame, run_id: str,
                 now: dt.datetime, threshold: float = audit_ops.DEFAULT_THRESHOLD) -> SilverResult:
    """All silver outputs of a run, as lazy DataFrames over ``orders``/``products``."""
    validated = validate_orders(orders)
    products_deduped = dedupe_products(products)
    summary = audit_ops.audit_summary(validated, run_id, now)
    return SilverResult(
        validated=validated,
        curated=curated_orders(validated, products_deduped, run_id),
        rejected_orders=quarantine(validated, ORDER_PAYLOAD, run_id),
        rejected_products=quarantine(label_products(products), PRODUCT_RECORD, run_id),
        audit_row=audit_ops.audit_runs(validated, run_id, now),
        audit_document=summary,
        alerts=audit_ops.dq_alerts(summary, threshold),
    )


@dataclass
class SilverTargets:
    curated: str
    rejected_orders: str
    rejected_products: str
    audit_table: str
    audit_documents: str
    alerts: str
    large_quantities: str


def write_silver(orders: DataFrame, products: DataFrame, run_id: str, now: dt.datetime,
                 targets: SilverTargets,
                 threshold: float = audit_ops.DEFAULT_THRESHOLD,
                 rebuild: bool = False) -> SilverResult:
    """Run silver and write every output.

    Curated orders always replace the earlier silver.  Quarantines, the audit
    table and alerts are appended, one run after another; with ``rebuild``
    (a full refresh from all of bronze) they are replaced too, so running the
    same refresh twice leaves every table unchanged.
    """
    spark = orders.sparkSession
    add = overwrite_table if rebuild else append_partitioned
    # Materialise the labelled orders once, in a fresh folder of this run;
    # everything below reads this copy, which also cuts the lineage.
    staging = work_dir(spark, "validated-orders")
    validate_orders(orders).write.parquet(staging)
    validated = spark.read.parquet(staging)
    products_deduped = dedupe_products(products)
    curated = curated_orders(validated, products_deduped, run_id)
    overwrite_table(curated, targets.curated, ["load_date"])
    # Read back, so that nothing below joins the orders with their products again.
    curated = spark.read.schema(curated.schema).parquet(targets.curated).select(*curated.columns)
    overwrite_snapshot(large_quantities(curated), targets.large_quantities)
    add(quarantine(validated, ORDER_PAYLOAD, run_id), targets.rejected_orders, ["load_date"])
    add(quarantine(label_products(products), PRODUCT_RECORD, run_id),
        targets.rejected_products, ["load_date"])
    summary = audit_ops.audit_summary(validated, run_id, now)
    alerts = audit_ops.dq_alerts(summary, threshold)
    alerts.write.mode("overwrite" if rebuild else "append").parquet(targets.alerts)
    # The audit goes last: a run that failed above is never recorded as audited.
    add(audit_ops.audit_runs(validated, run_id, now), targets.audit_table, ["load_date"])
    write_run_documents(summary, targets.audit_documents)
    # The other outputs are returned as plans over the staged copy; re-reading
    # their partitioned tables would only add a listing of every partition folder.
    return SilverResult(
        validated=validated,
        curated=curated,
        rejected_orders=quarantine(validated, ORDER_PAYLOAD, run_id),
        rejected_products=quarantine(label_products(products), PRODUCT_RECORD, run_id),
        audit_row=audit_ops.audit_runs(validated, run_id, now),
        audit_document=summary,
        alerts=alerts,
    )


def silver_targets(root: str) -> SilverTargets:
    """Standard table locations below a silver root folder."""
    root = root.rstrip("/")
    return SilverTargets(
        curated=f"{root}/orders_curated",
        rejected_orders=f"{root}/rejected_orders",
        rejected_products=f"{root}/rejected_products",
        audit_table=f"{root}/audit_pipeline_runs",
        audit_documents=f"{root}/audit_json",
        alerts=f"{root}/dq_alerts",
        large_quantities=f"{root}/large_quantities",
    )
