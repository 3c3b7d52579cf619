"""Run audits: counts, quality score, top rejection reason and alerts.

Everything is derived from one small histogram, the row count per group and
reason, so an audit is a single pass over the validated rows with map-side
combining; no count is collected to the driver and no join is needed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.functions.quality import dq_score as score_col
from silverline.functions.time import format_utc, utc_date
from silverline.operators.rules import DUPLICATE_ORDER_ID, REASON

NO_REJECTIONS = "NONE"
COUNT_COLUMNS = ("raw_orders_count", "valid_orders_count", "rejected_orders_count",
                 "duplicate_orders_count")
DEFAULT_THRESHOLD = 95.0


def rejection_histogram(validated: DataFrame, by: Sequence[str] = (),
                        include_valid: bool = False, reason_col: str = REASON) -> DataFrame:
    """Rows per group and reason (``rejected``); valid rows only when asked."""
    rows = validated if include_valid else validated.filter(F.col(reason_col).isNotNull())
    return rows.groupBy(*by, reason_col).agg(F.count(F.lit(1)).alias("rejected"))


def summary_from_histogram(hist: DataFrame, by: Sequence[str], reason_col: str) -> DataFrame:
    reason = F.col(reason_col)
    n = F.col("rejected")
    # Most rows first, then the alphabetically first code: the minimum of (-n, code).
    top = F.min(F.when(reason.isNotNull(), F.struct((-n).alias("neg"), reason.alias("code"))))
    out = hist.groupBy(*by).agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("raw_orders_count"),
        F.coalesce(F.sum(F.when(reason.isNull(), n)), F.lit(0)).cast("long").alias("valid_orders_count"),
        F.coalesce(F.sum(F.when(reason.isNotNull(), n)), F.lit(0)).cast("long").alias("rejected_orders_count"),
        F.coalesce(F.sum(F.when(reason == DUPLICATE_ORDER_ID, n)), F.lit(0)).cast("long")
        .alias("duplicate_orders_count"),
        top.alias("_top"),
    )
    return (out.withColumn("dq_score", score_col(F.col("valid_orders_count"), F.col("raw_orders_count")))
            .withColumn("top_rejection_reason", F.coalesce(F.col("_top.code"), F.lit(NO_REJECTIONS)))
            .drop("_top"))


def audit_by(validated: DataFrame, by: Sequence[str] = (), reason_col: str = REASON) -> DataFrame:
    """Per group: the four counts, the quality score and the top reason.

    With no grouping columns the result is one row, also for empty input
    (score 0.0, top reason NONE).
    """
    hist = rejection_histogram(validated, by, include_valid=True, reason_col=reason_col)
    cols = [*by, *COUNT_COLUMNS, "dq_score", "top_rejection_reason"]
    # Without grouping columns the aggregate is global: one row even for no input.
    return summary_from_histogram(hist, by, reason_col).select(*cols)


def audit_counts(validated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Raw, valid, rejected and duplicate counts; duplicates are a subset of rejected."""
    return audit_by(validated, by).select(*by, *COUNT_COLUMNS)


def dq_score(validated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The quality score per group (one row without grouping)."""
    return audit_by(validated, by).select(*by, "dq_score")


def top_rejection_reason(validated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Most frequent reason, ties alphabetical; NONE when nothing was rejected."""
    return audit_by(validated, by).select(*by, "top_rejection_reason")


def _now_col(now: dt.datetime | Column) -> Column:
    return now if isinstance(now, Column) else F.lit(now).cast("timestamp")


def audit_runs(validated: DataFrame, run_id: str, now: dt.datetime | Column) -> DataFrame:
    """The audit table row of a run: counts, audit time and the UTC run date."""
    ts = _now_col(now)
    return audit_counts(validated).select(
        F.lit(run_id).alias("pipeline_run_id"), *COUNT_COLUMNS,
        ts.alias("audit_timestamp"), utc_date(ts).alias("load_date"))


def audit_summary(validated: DataFrame, run_id: str, now: dt.datetime | Column) -> DataFrame:
    """The audit document of a run: counts, score, top reason, run date as text."""
    ts = _now_col(now)
    return audit_by(validated).select(
        F.lit(run_id).alias("pipeline_run_id"), *COUNT_COLUMNS, "dq_score",
        "top_rejection_reason", format_utc(ts, "yyyy-MM-dd").alias("load_date"))


def dq_alerts(summary: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One alert per run whose score is strictly below ``threshold``."""
    limit = F.lit(float(threshold))
    message = F.format_string(
        "Data quality alert for run %s: %d raw orders, %d valid, %d rejected; "
        "score %s is below the threshold of %s.",
        F.col("pipeline_run_id"), F.col("raw_orders_count"), F.col("valid_orders_count"),
        F.col("rejected_orders_count"), F.col("dq_score").cast("string"), limit.cast("string"))
    return summary.filter(F.col("dq_score") < limit).select(
        "pipeline_run_id", "raw_orders_count", "valid_orders_count", "rejected_orders_count",
        "dq_score", limit.alias("threshold"), message.alias("message"))


def rejections_by_file(validated: DataFrame, reason_col: str = REASON) -> DataFrame:
    """Rejected rows per source file and reason, with their share of the file's rows."""
    hist = rejection_histogram(validated, ["source_file_name"], include_valid=True,
                               reason_col=reason_col)
    file_rows = F.sum("rejected").over(Window.partitionBy("source_file_name"))
    return (hist.withColumn("_file_rows", file_rows)
            .filter(F.col(reason_col).isNotNull())
            .select("source_file_name", F.col(reason_col).alias("rejection_reason"),
                    F.col("rejected").cast("long").alias("rejected"),
                    (F.col("rejected") / F.col("_file_rows")).cast("double").alias("share")))
