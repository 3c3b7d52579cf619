"""Routing of object-store notifications to ingestion work items.

Notifications are flattened to one row per object record, keys are
form-decoded, each record is classified (first match wins), and queued
records become work items whose run id comes from the event time, so a
replayed notification always yields the same work item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.functions.json import parse_json_or_null, is_json_object, json_string
from silverline.functions.text import form_decode
from silverline.functions.time import run_id_from_time
from silverline.schemas import WORK_ITEM_FIELDS

# Extensions that are ingested (compared lower-cased).
SUPPORTED_EXTENSIONS = (".json", ".csv")
# Folder markers of each entity, matched case-sensitively, in priority order.
ENTITY_MARKERS = (("orders", "/orders/"), ("products", "/products/"))


def decode_file_events(events: DataFrame) -> DataFrame:
    """One row per object record: bucket, stored and decoded key, full path.

    NULL or empty record lists give no rows; redelivered notifications repeat.
    """
    flat = events.select("notification_id", "event_time",
                         F.posexplode("records").alias("record_index", "rec"))
    key = form_decode(F.col("rec.s3.object.key"))
    bucket = F.col("rec.s3.bucket.name")
    return flat.select(
        "notification_id", "event_time", F.col("record_index").cast("int"),
        F.col("rec.event_name").alias("event_name"), bucket.alias("bucket"),
        F.col("rec.s3.object.key").alias("raw_key"), key.alias("key"),
        F.col("rec.s3.object.size").alias("size"),
        F.concat(F.lit("s3://"), bucket, F.lit("/"), key).alias("source_file_path"))


def _outcome(key: Column) -> Column:
    lowered = F.lower(key)
    supported = F.lit(False)
    for ext in SUPPORTED_EXTENSIONS:
        supported = supported | lowered.endswith(ext)
    expr = F.when(key.endswith("/"), F.lit("folder")).when(~supported, F.lit("unsupported_type"))
    for _, marker in ENTITY_MARKERS:
        expr = expr.when(key.contains(marker), F.lit("queued"))
    return expr.otherwise(F.lit("unsupported_entity"))


def _entity(key: Column) -> Column:
    (name, marker), *rest = ENTITY_MARKERS
    expr = F.when(key.contains(marker), F.lit(name))
    for name, marker in rest:
        expr = expr.when(key.contains(marker), F.lit(name))
    return expr


def route_files(decoded: DataFrame) -> DataFrame:
    """Classify each record: folder, unsupported type or entity, or queued."""
    key = F.col("key")
    outcome = _outcome(key)
    queued = outcome == "queued"
    return decoded.withColumns({
        "outcome": outcome,
        "status_code": F.when(outcome == "unsupported_entity", F.lit(400)).otherwise(F.lit(200)),
        "entity_type": F.when(queued, _entity(key)),
        "file_type": F.when(queued, F.lower(F.substring_index(key, ".", -1))),
    })


def build_work_items(routed: DataFrame) -> DataFrame:
    """Queued records as work items with an event-time run id and a JSON message."""
    items = routed.filter(F.col("outcome") == "queued").withColumn(
        "pipeline_run_id", run_id_from_time("event_time"))
    return items.withColumn("message", F.to_json(F.struct(*WORK_ITEM_FIELDS)))


def route_file_events(events: DataFrame) -> DataFrame:
    """Work items of distinct notifications (redelivered copies count once)."""
    distinct = events.dropDuplicates(["notification_id"])
    items = build_work_items(route_files(decode_file_events(distinct)))
    return items.select("notification_id", "record_index", *WORK_ITEM_FIELDS)


def rejected_file_events(events: DataFrame) -> DataFrame:
    """Records naming no supported entity, reported instead of ingested."""
    routed = route_files(decode_file_events(events.dropDuplicates(["notification_id"])))
    return routed.filter(F.col("outcome") == "unsupported_entity")


def parse_work_items(messages: DataFrame, body_col: str = "body") -> DataFrame:
    """Work-item fields of each message body and whether it is well formed.

    Well formed: a JSON object whose source_file_path and pipeline_run_id are
    strings.  The execution name is the MD5 of the path followed by the run id.
    """
    v = parse_json_or_null(F.col(body_col))
    parsed = messages.withColumn("_v", v)
    fields = {name: json_string(F.col("_v"), name) for name in WORK_ITEM_FIELDS}
    parsed = parsed.withColumns(fields)
    ok = (is_json_object(F.col("_v")) & F.col("source_file_path").isNotNull()
          & F.col("pipeline_run_id").isNotNull())
    name = F.md5(F.concat(F.col("source_file_path"), F.col("pipeline_run_id")))
    return parsed.withColumn("well_formed", ok).withColumn(
        "execution_name", F.when(ok, name)).drop("_v")


def dedupe_work_items(messages: DataFrame) -> DataFrame:
    """Each message keyed by execution name and marked STARTED, DUPLICATE or MALFORMED.

    The first message of a name by (sent_at, message_id, receive_count) starts
    it; exact copies of that message are duplicates.
    """
    parsed = parse_work_items(messages)
    first = Window.partitionBy("execution_name").orderBy(
        F.col("sent_at").asc_nulls_last(), F.col("message_id").asc_nulls_last(),
        F.col("receive_count").asc_nulls_last())
    good = parsed.filter("well_formed").withColumn(
        "status", F.when(F.row_number().over(first) == 1, F.lit("STARTED"))
        .otherwise(F.lit("DUPLICATE")))
    bad = parsed.filter(~F.col("well_formed")).withColumn("status", F.lit("MALFORMED"))
    cols = ["message_id", "sent_at", "receive_count", "execution_name", "status"]
    return good.select(*cols).unionByName(bad.select(*cols))


def start_work_items(messages: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """One ingestion input per distinct execution name not yet started.

    Fields come from the earliest message of the name (then smallest id);
    names in ``seen`` (a frame with an ``execution_name`` column) are skipped.
    """
    parsed = parse_work_items(messages).filter("well_formed")
    first = Window.partitionBy("execution_name").orderBy(
        F.col("sent_at").asc_nulls_last(), F.col("message_id").asc_nulls_last())
    starts = (parsed.withColumn("_pos", F.row_number().over(first))
              .filter(F.col("_pos") == 1)
              .select("execution_name", *WORK_ITEM_FIELDS))
    if seen is not None:
        starts = starts.join(seen.select("execution_name"), "execution_name", "left_anti")
    return starts
