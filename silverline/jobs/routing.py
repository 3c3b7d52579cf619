"""Routing jobs over ``file_events`` notifications and ``queue_messages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from silverline.operators import routing
from silverline.session import work_dir
from silverline.sources.tables import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "file_events")


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "queue_messages")


def decode_file_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notification records with decoded keys and full paths."""
    return routing.decode_file_events(_events(spark, tables_dir))


def route_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each notification record classified with its status and file type."""
    return routing.route_files(routing.decode_file_events(_events(spark, tables_dir))).select(
        "notification_id", "record_index", "key", "status_code", "outcome", "entity_type",
        "file_type")


def build_work_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work items with JSON messages for every queued record."""
    routed = routing.route_files(routing.decode_file_events(_events(spark, tables_dir)))
    return routing.build_work_items(routed).select(
        "notification_id", "record_index", "source_file_path", "entity_type", "file_type",
        "pipeline_run_id", "message")


def route_file_events(spark: SparkSession, tables_dir: str,
                      output_dir: str | None = None) -> DataFrame:
    """Work items of distinct notifications; messages and rejected events are written."""
    events = _events(spark, tables_dir)
    items = routing.route_file_events(events)
    root = (output_dir or work_dir(spark, "routing")).rstrip("/")
    routed = routing.build_work_items(routing.route_files(routing.decode_file_events(
        events.dropDuplicates(["notification_id"]))))
    routed.select("notification_id", "record_index", "message").write.json(f"{root}/messages")
    routing.rejected_file_events(events).write.parquet(f"{root}/rejected_events")
    return items


def dedupe_work_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every queued message with its execution name and start status."""
    return routing.dedupe_work_items(_messages(spark, tables_dir))


def start_work_items(spark: SparkSession, tables_dir: str, seen: DataFrame | None = None,
                     output_dir: str | None = None) -> DataFrame:
    """Distinct work items to start; malformed messages are recorded with a status."""
    messages = _messages(spark, tables_dir)
    root = (output_dir or work_dir(spark, "work-items")).rstrip("/")
    statuses = routing.dedupe_work_items(messages)
    statuses.filter("status = 'MALFORMED'").write.parquet(f"{root}/malformed_messages")
    return routing.start_work_items(messages, seen)
