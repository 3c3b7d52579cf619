"""What repeated, lost and late deliveries of orders say about the feeds they came from.

All take orders labelled with their arrival rank and first failing rule.  Copies
of an order are compared by one aggregate on the order id, the key that ranked
them already, so no further shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverline.functions.time import utc_date
from silverline.operators.rules import DUPLICATE_ORDER_ID, REASON

# What a resend can change about an order.
COMPARED = ("customer_id", "product_id", "order_timestamp", "quantity", "unit_price", "order_status_std")


def resent_changes(labelled: DataFrame) -> DataFrame:
    """Orders whose latest valid resend differs from the copy that was kept.

    Values are compared NULL-safe and exactly; changes that a later resend took
    back don't count.
    """
    content = F.struct(*COMPARED)
    resent = F.col(REASON) == DUPLICATE_ORDER_ID
    per_order = labelled.groupBy("order_id").agg(
        F.max(F.when(F.col(REASON).isNull(), content)).alias("kept"),
        F.max(F.when(resent, F.struct("dup_rank", content.alias("content"), "load_date"))).alias("latest"),
        F.count_if(resent).alias("resends"))
    changed = per_order.filter(F.col("kept").isNotNull() & F.col("latest").isNotNull()
                               & ~F.col("kept").eqNullSafe(F.col("latest.content")))
    amount = lambda order: F.col(f"{order}.quantity").cast("double") * F.col(f"{order}.unit_price")
    return changed.select(
        "order_id", "resends", F.col("kept.order_status_std").alias("kept_status"),
        F.col("latest.content.order_status_std").alias("latest_status"),
        amount("kept").alias("kept_amount"), amount("latest.content").alias("latest_amount"),
        F.col("latest.load_date").alias("latest_load_date"))


def lost_orders(labelled: DataFrame) -> DataFrame:
    """Orders without a valid row: why and in which file their first copy was rejected.

    ``has_valid_copy`` marks those whose content did arrive in a later copy,
    which was refused only for coming later.
    """
    first = F.struct(F.col(REASON), "source_file_name", "load_date")
    per_order = labelled.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max(F.when(F.col("dup_rank") == 1, first)).alias("first"), F.count("*").alias("copies"),
        F.bool_or(F.coalesce(F.col(REASON) == DUPLICATE_ORDER_ID, F.lit(False))).alias("has_valid_copy"))
    return per_order.filter(F.col(f"first.{REASON}").isNotNull()).select(
        "order_id", "first.*", "copies", "has_valid_copy")


def quarantine_trend(labelled: DataFrame) -> DataFrame:
    """Rejected rows per load day and reason, and when that reason occurred before.

    Rows without a load day can't be placed in time: they have no earlier days
    and are none themselves.  Looking back compares one row per day and reason.
    """
    keys = ["load_date", REASON]
    daily = (labelled.filter(F.col(REASON).isNotNull()).groupBy(*keys, "pipeline_run_id")
             .agg(F.count("*").alias("rows")).groupBy(*keys)
             .agg(F.sum("rows").alias("rejected"), F.count("*").alias("source_runs")))
    undated = F.col("load_date").isNull()
    before = Window.partitionBy(REASON, undated).orderBy("load_date")
    return daily.select(*keys, "rejected", "source_runs", F.lag("load_date").over(before).alias("previous_load_date"),
                        (F.row_number().over(before) - 1).cast("long").alias("earlier_load_days"))


def late_orders(valid: DataFrame) -> DataFrame:
    """Per load day: orders, those dated before the day before it, and how many dates these touch."""
    day = valid.select("load_date", utc_date("order_timestamp").alias("order_date"))
    late = F.coalesce(F.col("order_date") < F.date_sub("load_date", 1), F.lit(False))
    per_date = day.groupBy("load_date", "order_date").agg(F.count("*").alias("n"))
    return per_date.groupBy("load_date").agg(
        F.sum("n").alias("orders"), F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias("late_orders"),
        F.count_if(late).alias("late_order_dates"))
