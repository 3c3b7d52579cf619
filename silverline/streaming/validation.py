"""Continuous validation and auditing of bronze orders.

A row's rules 1 to 9 depend only on the row, so its reason is final when it
arrives.  The duplicate rule depends on every copy of the order id: the copy
that ranks first (arrival order, then payload) is the one that may be valid,
and it can arrive after the others.  So each batch stores, per order id, its
first-ranking copy, of which the least over all batches counts, and the stream
keeps, per run, the count of rows per row-level reason.  The
valid orders are the ids whose first copy passes rules 1 to 9; a run's
duplicates are its passing rows that are not their id's first copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.operators.audit import summary_from_histogram, COUNT_COLUMNS
from silverline.operators.cleaning import standardize_orders
from silverline.operators.dedup import ARRIVAL_ORDER, ORDER_PAYLOAD
from silverline.operators.rules import DUPLICATE_ORDER_ID, REASON, first_failure, order_rules

ROW_REASON = "row_reason"
#: Copies that one task sorts, about 100 MB of memory.
COPIES_PER_TASK = 250_000
# Columns kept with each order id's first copy, ranking columns first.
FIRST_COPY = (*ARRIVAL_ORDER, *ORDER_PAYLOAD, "order_id", "pipeline_run_id",
              "order_status_std", "order_timestamp", ROW_REASON)
VALID_COLUMNS = ("order_id", "customer_id", "product_id", "order_date", "quantity",
                 "unit_price", "order_status", "source_file_name", "ingestion_timestamp",
                 "pipeline_run_id", "load_date", "order_status_std", "order_timestamp")


def row_reasons(orders: DataFrame) -> DataFrame:
    """Standardised orders with the first failing row-level rule (all but duplicates)."""
    row_rules = [rule for rule in order_rules() if rule[0] != DUPLICATE_ORDER_ID]
    return standardize_orders(orders).withColumn(ROW_REASON, first_failure(row_rules))


def copies(orders: DataFrame) -> DataFrame:
    """Every copy of each order id with its row-level reason (NULL ids are never valid)."""
    labelled = row_reasons(orders).filter(F.col("order_id").isNotNull())
    return labelled.select(F.col("order_id").alias("key"), F.struct(*FIRST_COPY).alias("first"))


def first_copies(found: DataFrame) -> DataFrame:
    """The first-ranking of the copies of each order id.

    Copies are dealt by id before they are sorted.  Ids hardly repeat, so
    sorting each input split first would hold it in memory and reduce nothing.
    They are counted first: more copies go to more tasks, not to larger ones.
    """
    tasks = found.count() // COPIES_PER_TASK + 1
    # Struct comparison is field by field with NULL lowest: the ranking order.
    return found.repartition(tasks, "key").groupBy("key").agg(F.min("first").alias("first"))


def reason_counts(orders: DataFrame) -> DataFrame:
    """Rows per bronze run and row-level reason (NULL: passes rules 1 to 9)."""
    return row_reasons(orders).groupBy("pipeline_run_id", ROW_REASON).agg(
        F.count(F.lit(1)).alias("rows"))


def rejected_on_arrival(orders: DataFrame) -> DataFrame:
    """Rows failing a row-level rule, with their reason, as they arrive."""
    return row_reasons(orders).filter(F.col(ROW_REASON).isNotNull())


def valid_from_first_copies(firsts: DataFrame) -> DataFrame:
    """Valid orders: each id's first copy when it passes every row-level rule."""
    ok = firsts.filter(F.col(f"first.{ROW_REASON}").isNull())
    return ok.select(*[F.col(f"first.{c}").alias(c) for c in VALID_COLUMNS],
                     F.lit(1).alias("dup_rank"))


def audit_from_state(counts: DataFrame, firsts: DataFrame) -> DataFrame:
    """Per-run counts, score and top reason from the two streaming states."""
    valid = (firsts.filter(F.col(f"first.{ROW_REASON}").isNull())
             .groupBy(F.col("first.pipeline_run_id").alias("pipeline_run_id"))
             .agg(F.count(F.lit(1)).alias("valid")))
    passing = (counts.filter(F.col(ROW_REASON).isNull())
               .select("pipeline_run_id", F.col("rows").alias("passing")))
    split = passing.join(valid, "pipeline_run_id", "left").select(
        "pipeline_run_id", F.coalesce("valid", F.lit(0)).alias("valid"),
        (F.col("passing") - F.coalesce("valid", F.lit(0))).alias("duplicates"))
    hist = (counts.filter(F.col(ROW_REASON).isNotNull())
            .select("pipeline_run_id", F.col(ROW_REASON).alias(REASON),
                    F.col("rows").alias("rejected"))
            .unionByName(split.select("pipeline_run_id", F.lit(None).cast("string").alias(REASON),
                                      F.col("valid").alias("rejected")))
            .unionByName(split.filter(F.col("duplicates") > 0).select(
                "pipeline_run_id", F.lit(DUPLICATE_ORDER_ID).alias(REASON),
                F.col("duplicates").alias("rejected"))))
    return summary_from_histogram(hist, ["pipeline_run_id"], REASON).select(
        "pipeline_run_id", *COUNT_COLUMNS, "dq_score", "top_rejection_reason")
