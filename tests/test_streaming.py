"""Streaming jobs give exactly the batch result, also across restarts with new data."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from silverline.jobs import audit, bronze, routing, silver, streams
from silverline.streaming import common, validation
from tests.compare import normalise, spark_rows

PAIRS = [
    (streams.stream_validate_orders, silver.valid_orders),
    (streams.stream_audit_counts, audit.audit_by_source_run),
    (streams.stream_route_file_events, routing.route_file_events),
    (streams.stream_dedupe_messages, routing.start_work_items),
]


@pytest.mark.parametrize("stream_job,batch_job", PAIRS, ids=lambda f: f.__name__)
def test_stream_equals_batch(spark, odd_tables, stream_job, batch_job):
    streamed = stream_job(spark, odd_tables)
    batch = batch_job(spark, odd_tables).select(*streamed.columns)
    assert normalise(spark_rows(streamed)[1]) == normalise(spark_rows(batch)[1])


def test_arrivals_match_batch_ingestion_but_run_id(spark, small_tables):
    streamed = streams.ingest_arrivals_stream(spark, small_tables)
    batch = bronze.raw_to_bronze(spark, small_tables)
    payload = [c for c in streamed.columns if c not in ("ingestion_timestamp", "pipeline_run_id")]
    assert normalise(spark_rows(streamed.select(*payload))[1]) == \
        normalise(spark_rows(batch.select(*payload))[1])
    assert streamed.filter(~F.col("pipeline_run_id").rlike(r"^run_\d{8}_\d{6}_\d{6}$")).count() == 0


def test_restart_with_late_first_copy(spark, odd_tables):
    """A copy that ranks first but arrives in a later batch wins; reruns add nothing."""
    orders = spark.read.parquet(f"{odd_tables}/order_rows.parquet")
    landing = tempfile.mkdtemp(prefix="orders-landing-")
    out = tempfile.mkdtemp(prefix="orders-stream-")
    # Later load days arrive first; the earliest load days arrive after a restart.
    early = F.col("load_date").isNull() | (F.col("load_date") <= F.lit("2024-07-01").cast("date"))
    orders.filter(~early).write.parquet(f"{landing}/order_rows.parquet")
    first = streams.stream_validate_orders(spark, landing, out).count()
    orders.filter(early).write.parquet(f"{landing}/order_rows.parquet-late")
    result = streams.stream_validate_orders(spark, landing, out)
    expected = silver.valid_orders(spark, odd_tables).select(*result.columns)
    assert first > 0
    assert normalise(spark_rows(result)[1]) == normalise(spark_rows(expected)[1])


def test_first_copy_struct_order_puts_nulls_first(spark):
    rows = spark.createDataFrame(
        [("k", None, "b"), ("k", "2024-01-01", "a"), ("k", None, "a")],
        "key string, load_date string, name string")
    first = rows.groupBy("key").agg(F.min(F.struct("load_date", "name")).alias("f")).first()
    assert first["f"]["load_date"] is None and first["f"]["name"] == "a"


def test_latest_per_key_reads_the_last_batch(spark):
    folder = tempfile.mkdtemp(prefix="upserts-")
    schema = "k string, v long"
    for batch_id, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)]]):
        (spark.createDataFrame(rows, schema).withColumn(common.BATCH, F.lit(batch_id))
         .write.parquet(f"{folder}/{common.BATCH}={batch_id}"))
    latest = common.latest_per_key(spark, folder, ["k"], spark.createDataFrame([], schema).schema)
    assert sorted(map(tuple, latest.collect())) == [("a", 2), ("b", 1)]


def test_row_reasons_skip_the_duplicate_rule(spark, odd_tables):
    orders = spark.read.parquet(f"{odd_tables}/order_rows.parquet")
    reasons = {r[0] for r in validation.row_reasons(orders).select("row_reason").distinct().collect()}
    assert "DUPLICATE_ORDER_ID" not in reasons
