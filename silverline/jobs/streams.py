"""Streaming jobs: each streams a stored table, runs to the end twice (the second
run is a restart that finds nothing new) and returns the resulting table.

The stream's sinks and checkpoints live in a fresh folder below the shared
checkpoint folder; ``output_dir`` places them elsewhere, and running a job
again with the same ``output_dir`` resumes from its checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from silverline.schemas import BRONZE_ORDER
from silverline.session import work_dir
from silverline.sources.tables import read_table
from silverline.streaming import common, ingest, routing, validation

RUNS = 2


def _schema(spark: SparkSession, tables_dir: str, name: str):
    return read_table(spark, tables_dir, name).schema


def _root(spark: SparkSession, purpose: str, output_dir: str | None) -> str:
    return (output_dir or work_dir(spark, purpose)).rstrip("/")


def ingest_arrivals_stream(spark: SparkSession, tables_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """Landed order files streamed into their own bronze table exactly once."""
    root = _root(spark, "arrivals", output_dir)
    for _ in range(RUNS):
        ingest.ingest_arrivals(spark, tables_dir, "landed_files", f"{root}/bronze_orders",
                               f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/bronze_orders").select(*BRONZE_ORDER.fieldNames())


def stream_route_file_events(spark: SparkSession, tables_dir: str,
                             output_dir: str | None = None) -> DataFrame:
    """Notifications streamed to work items once per notification id."""
    root = _root(spark, "route-stream", output_dir)
    schema = _schema(spark, tables_dir, "file_events")
    for _ in range(RUNS):
        events = common.stream_table(spark, tables_dir, "file_events", schema)
        common.append_to_files(routing.route_notifications(events), f"{root}/work_items",
                               f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/work_items")


def stream_dedupe_messages(spark: SparkSession, tables_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """Work items started once per execution name from a message stream."""
    root = _root(spark, "dedupe-stream", output_dir)
    schema = _schema(spark, tables_dir, "queue_messages")
    for _ in range(RUNS):
        messages = common.stream_table(spark, tables_dir, "queue_messages", schema)
        items = routing.earliest_work_items(messages)
        common.upsert_batches(items, f"{root}/started", f"{root}/checkpoint_started")
        common.append_to_files(routing.malformed_messages(messages), f"{root}/malformed",
                               f"{root}/checkpoint_malformed")
    return common.latest_per_key(spark, f"{root}/started", ["execution_name"], items.schema)


def _first_copies(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    schema = _schema(spark, tables_dir, "order_rows")
    for _ in range(RUNS):
        orders = common.stream_table(spark, tables_dir, "order_rows", schema)
        copies = validation.copies(orders)
        common.upsert_batches(copies, f"{root}/first_copies", f"{root}/checkpoint_first_copies",
                              validation.first_copies)
    return validation.first_copies(spark.read.schema(copies.schema).parquet(f"{root}/first_copies"))


def stream_validate_orders(spark: SparkSession, tables_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """Valid orders kept up to date as bronze orders stream in."""
    root = _root(spark, "validate-stream", output_dir)
    schema = _schema(spark, tables_dir, "order_rows")
    for _ in range(RUNS):
        orders = common.stream_table(spark, tables_dir, "order_rows", schema)
        common.append_to_files(validation.rejected_on_arrival(orders), f"{root}/quarantine",
                               f"{root}/checkpoint_quarantine", ["load_date"])
    return validation.valid_from_first_copies(_first_copies(spark, tables_dir, root))


def stream_audit_counts(spark: SparkSession, tables_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Running audit counts per bronze run as orders stream in."""
    root = _root(spark, "audit-stream", output_dir)
    schema = _schema(spark, tables_dir, "order_rows")
    for _ in range(RUNS):
        orders = common.stream_table(spark, tables_dir, "order_rows", schema)
        counts = validation.reason_counts(orders)
        common.upsert_batches(counts, f"{root}/reason_counts", f"{root}/checkpoint_counts")
    counts = common.latest_per_key(spark, f"{root}/reason_counts",
                                   ["pipeline_run_id", validation.ROW_REASON], counts.schema)
    return validation.audit_from_state(counts, _first_copies(spark, tables_dir, root))
