"""Inputs that look almost right: each is made up for its test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from silverline.functions.json import is_json_object, parse_json_or_null
from silverline.functions.text import form_decode
from silverline.functions.time import strict_timestamp
from silverline.operators.dedup import ascending, rank_duplicates
from silverline.session import work_dir
from silverline.sinks.files import stored, write_run_documents
from silverline.sources import landed


def one(spark, value, column):
    return spark.createDataFrame([(value,)], "x string").select(column(F.col("x"))).first()[0]


def test_ranks_of_many_rows_without_an_id(spark):
    n = 100_000
    rows = spark.range(n, numPartitions=7).select(
        F.lit(None).cast("string").alias("order_id"), F.xxhash64("id").alias("at"), "id")
    ranked = rank_duplicates(rows, "order_id", ascending(["at", "id"])).cache()
    found = ranked.agg(F.count_distinct("dup_rank"), F.min("dup_rank"), F.max("dup_rank")).first()
    assert tuple(found) == (n, 1, n)
    ordered = ranked.orderBy("dup_rank").select("at").toPandas()["at"]
    assert ordered.is_monotonic_increasing


@pytest.mark.parametrize("text, valid", [
    ('{"a": 1}', True), (' {"a": [1, 2]}\n', True), ('{"a": 1} junk', False),
    ('{"a": 1}{"a": 2}', False), ('{"a": 1}, {"a": 2}', False), ("", False), ("[1]", False)])
def test_a_json_object_and_nothing_else(spark, text, valid):
    assert one(spark, text, lambda c: is_json_object(parse_json_or_null(c))) is valid


def test_signed_years_are_no_order_times(spark):
    assert one(spark, "-2020-01-01 00:00:00", strict_timestamp) is None
    assert one(spark, "+12020-01-01 00:00:00", strict_timestamp) is None
    assert one(spark, "2020-01-01 00:00:00", strict_timestamp) is not None


def test_one_broken_escape_leaves_the_key(spark):
    assert one(spark, "a%+1+b", form_decode) == "a%+1+b"
    assert one(spark, "a%20b+c", form_decode) == "a b c"


def test_csv_short_rows_long_fields_and_byte_order_mark(spark):
    long = "x" * 1_000_000
    content = f'﻿order_id,customer_id,product_id\nA\nB,"{long}",P\nC,"say ""hi"", all",Q'
    files = spark.createDataFrame([("/orders/a.csv", content)], "file_path string, content string")
    rows = {r.order_id: r for r in landed.read_csv(files).collect()}
    assert rows["A"].customer_id is None and rows["B"].customer_id == long
    assert rows["C"].customer_id == 'say "hi", all' and rows["C"].product_id == "Q"


def test_unknown_file_types_fail(spark):
    files = spark.createDataFrame([("/orders/a.xml", "<a/>")], "file_path string, content string")
    with pytest.raises(ValueError, match="unsupported file type"):
        landed.check_extensions(files)


def test_run_documents_hold_their_run_id(spark):
    target = work_dir(spark, "documents")
    write_run_documents(spark.createDataFrame([("r1", 1), ("r2", 1)], "pipeline_run_id string, n int"), target)
    write_run_documents(spark.createDataFrame([("r1", 2)], "pipeline_run_id string, n int"), target)
    bodies = spark.read.text(target).select(F.get_json_object("value", "$.pipeline_run_id"),
                                            F.get_json_object("value", "$.n"))
    assert {tuple(r) for r in bodies.collect()} == {("r1", "2"), ("r2", "1")}


def test_only_present_partitions_are_replaced(spark):
    target = work_dir(spark, "partitions")
    stored(spark.createDataFrame([(1, "a"), (2, "a")], "n int, day string"), target, ["day"])
    stored(spark.createDataFrame([(3, "b")], "n int, day string"), target, ["day"])
    after = stored(spark.createDataFrame([(4, "a")], "n int, day string"), target, ["day"])
    assert {tuple(r) for r in after.collect()} == {(4, "a"), (3, "b")}
