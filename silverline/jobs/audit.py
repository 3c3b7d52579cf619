"""Audit jobs over bronze ``order_rows``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from silverline.jobs import defaults
from silverline.jobs.silver import validated
from silverline.operators import audit
from silverline.session import work_dir
from silverline.sinks.files import append_partitioned, write_run_documents


def audit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, valid, rejected and duplicate order counts."""
    return audit.audit_counts(validated(spark, tables_dir))


def dq_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of all bronze orders."""
    return audit.dq_score(validated(spark, tables_dir))


def rejection_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected orders per reason."""
    return audit.rejection_histogram(validated(spark, tables_dir)).selectExpr(
        "rejection_reason", "CAST(rejected AS BIGINT) AS rejected")


def top_rejection_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent rejection reason, or NONE."""
    return audit.top_rejection_reason(validated(spark, tables_dir))


def audit_runs(spark: SparkSession, tables_dir: str, run_id: str = defaults.RUN_ID,
               now: dt.datetime = defaults.NOW, target: str | None = None) -> DataFrame:
    """The run's audit table row, appended to the audit table and read back."""
    row = audit.audit_runs(validated(spark, tables_dir), run_id, now)
    target = target or work_dir(spark, "audit-pipeline-runs")
    append_partitioned(row, target, ["load_date"])
    return spark.read.parquet(target).select(
        "pipeline_run_id", *audit.COUNT_COLUMNS, "audit_timestamp", "load_date")


def audit_summary(spark: SparkSession, tables_dir: str, run_id: str = defaults.RUN_ID,
                  now: dt.datetime = defaults.NOW, target: str | None = None) -> DataFrame:
    """The run's audit document, stored under its run id."""
    doc = audit.audit_summary(validated(spark, tables_dir), run_id, now)
    target = target or work_dir(spark, "audit-json")
    write_run_documents(doc, target)
    return doc


def audit_by_source_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, score and top reason per bronze ingestion run."""
    return audit.audit_by(validated(spark, tables_dir), ["pipeline_run_id"])


def audit_by_load_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, score and top reason per bronze load day."""
    return audit.audit_by(validated(spark, tables_dir), ["load_date"])


def dq_alerts(spark: SparkSession, tables_dir: str,
              threshold: float = defaults.ALERT_THRESHOLD,
              target: str | None = None) -> DataFrame:
    """Alerts for bronze runs scoring below the threshold; recorded as an alerts table."""
    alerts = audit.dq_alerts(audit_by_source_run(spark, tables_dir), threshold)
    target = target or work_dir(spark, "dq-alerts")
    alerts.write.mode("append").parquet(target)
    return spark.read.parquet(target)


def rejections_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected orders per source file and reason with their share of the file."""
    return audit.rejections_by_file(validated(spark, tables_dir))
