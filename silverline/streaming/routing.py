"""Continuous routing of notifications and deduplication of work-item messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.operators import routing
from silverline.schemas import WORK_ITEM_FIELDS


def route_notifications(events: DataFrame) -> DataFrame:
    """Work items of a notification stream; a redelivered notification adds nothing.

    Deduplication keeps every seen notification id in the checkpointed state
    store, so a copy arriving in any later batch, also after a restart, is
    dropped.  Notifications are one per landed file, so the state grows with
    the number of files, not of rows.
    """
    return routing.route_file_events(events)


def earliest_work_items(messages: DataFrame) -> DataFrame:
    """Per execution name, the earliest well-formed message (by sent_at, message_id).

    A streaming aggregate in update mode: its state holds one row per name, and
    a name's row changes only if an earlier message shows up late.
    """
    parsed = routing.parse_work_items(messages).filter("well_formed")
    first = F.min(F.struct("sent_at", "message_id", *WORK_ITEM_FIELDS)).alias("_first")
    return parsed.groupBy("execution_name").agg(first).select(
        "execution_name", *[F.col(f"_first.{f}").alias(f) for f in WORK_ITEM_FIELDS])


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Messages that carry no usable work item, flagged instead of dropped."""
    parsed = routing.parse_work_items(messages).filter(~F.col("well_formed"))
    return parsed.select("message_id", "sent_at", "receive_count", "body",
                         F.lit("MALFORMED").alias("status"))
