"""Report jobs over stored ``audit_docs`` and ``model_responses``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.jobs import defaults
from silverline.jobs.audit import audit_by_source_run
from silverline.operators import reports
from silverline.operators.audit import COUNT_COLUMNS, dq_alerts
from silverline.schemas import AUDIT_DOCUMENT
from silverline.session import work_dir
from silverline.sinks.files import document_location, overwrite_snapshot
from silverline.sinks.files import write_run_documents as write_documents
from silverline.sources.tables import read_table


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "audit_docs")


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_responses")


def read_audits(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """The latest version of every stored audit document."""
    return reports.read_audits(_docs(spark, tables_dir), run_id).select(
        "doc_key", "pipeline_run_id", *COUNT_COLUMNS, "dq_score", "top_rejection_reason",
        "load_date")


def analysis_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An analysis prompt per stored audit."""
    return reports.analysis_prompts(read_audits(spark, tables_dir))


def parse_analyses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored model responses parsed into analysis fields with a status."""
    return reports.parse_analyses(_responses(spark, tables_dir)).drop("received_at")


def run_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each audited run's report."""
    return reports.run_reports(reports.read_audits(_docs(spark, tables_dir)),
                               reports.parse_analyses(_responses(spark, tables_dir)))


def dq_run_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run reports, each saved as a JSON document per run (replacing earlier copies)."""
    out = run_reports(spark, tables_dir)
    target = output_dir or work_dir(spark, "reports")
    write_documents(out, target)
    return out


def run_report_short(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Short form of each report: where it is stored, recommendation, priority."""
    target = output_dir or work_dir(spark, "reports")
    return reports.run_report_short(dq_run_report(spark, tables_dir, target), target)


def orders_to_run_reports(spark: SparkSession, tables_dir: str,
                          threshold: float = defaults.ALERT_THRESHOLD,
                          output_dir: str | None = None) -> DataFrame:
    """Audit every bronze run of orders, then report on the runs from the stored audits.

    Stores one audit document per run, the prompt that asks a model about it,
    the alerts, and one report document per run.  Everything after the audit
    reads the stored documents, and a rerun replaces them.
    """
    root = output_dir or work_dir(spark, "run-reports")
    write_documents(audit_by_source_run(spark, tables_dir), f"{root}/audits")
    audits = spark.read.schema(AUDIT_DOCUMENT).json(f"{root}/audits").withColumn(
        "doc_key", document_location("audits", F.col("pipeline_run_id")))
    overwrite_snapshot(reports.analysis_prompts(audits), f"{root}/prompts")
    overwrite_snapshot(dq_alerts(audits, threshold), f"{root}/alerts")
    found = reports.with_analyses(audits, reports.parse_analyses(_responses(spark, tables_dir)))
    write_documents(found, f"{root}/reports")
    return spark.read.schema(found.schema).json(f"{root}/reports").select(*found.columns)


def write_run_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every audit version stored in written order, each replacing its run's copy.

    The first write holds each run's earliest version; the second holds the
    latest of the runs that have a later one and replaces only their documents.
    Read back: one per run.
    """
    target = work_dir(spark, "audit-json")
    versions = reports.audit_versions(_docs(spark, tables_dir)).withColumn(
        "_versions", F.count(F.lit(1)).over(Window.partitionBy("pipeline_run_id")))
    fields = ["pipeline_run_id", *COUNT_COLUMNS, "dq_score", "top_rejection_reason",
              "load_date"]
    earliest = reports.latest_by(versions, ["pipeline_run_id"], [
        F.col("written_at").asc_nulls_last(), F.col("version_id").asc_nulls_last()])
    latest = reports.latest_by(versions.filter("_versions > 1"), ["pipeline_run_id"], [
        F.col("written_at").desc_nulls_last(), F.col("version_id").desc_nulls_last()])
    write_documents(earliest.select(*fields), target)
    write_documents(latest.select(*fields), target)
    schema = ("raw_orders_count BIGINT, valid_orders_count BIGINT, rejected_orders_count BIGINT, "
              "duplicate_orders_count BIGINT, dq_score DOUBLE, top_rejection_reason STRING, "
              "load_date STRING, pipeline_run_id STRING")
    return spark.read.schema(schema).json(target).select(*fields)
