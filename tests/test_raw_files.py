"""Raw files as they really land: odd CSV, large and pretty-printed files, undeclared fields.

All contents are made up for the tests; some are broken on purpose.
"""

from __future__ import annotations

import json
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from silverline.sources import files, landed
from silverline.sources.discovery import discover_fields, read_undeclared

CSV = ('﻿order_id,customer_id,note,quantity\r\n'
       'A,"two\nlines, and ""quotes""",x,1\r\n\r\n\nB\n"",,,2\nC," c ",x,007,more\nD,a"b,x,1.5\n"E')
ROWS = [("A", 'two\nlines, and "quotes"', 1), ("B", None, None), (None, None, 2), ("C", " c ", 7),
        ("D", 'a"b', None)]


def table(spark, *contents):
    return spark.createDataFrame(contents, "file_path string, content string")


def payload(df):
    return [(r["order_id"], r["customer_id"], r["quantity"]) for r in df.collect()]


def test_csv_records_in_a_landing_table(spark):
    found = landed.read_csv(table(spark, ("/orders/a.csv", CSV), ("/orders/b.csv", ""),
                                  ("/orders/c.csv", "quantity,x,order_id\n3,,Z\n"),
                                  ("/orders/d.csv", "<html>,,,,,,,,,,,,,,,\n")))
    assert payload(found) == [*ROWS, ("E", None, None), ("Z", None, 3)]


def test_csv_files_through_the_csv_reader(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    for name in "ab":
        with open(os.path.join(folder, f"{name}+1.csv"), "w", encoding="utf-8", newline="") as out:
            out.write(re.sub(r"(?<!\r)\n(?!lines)", "\r\n", CSV.removesuffix('\n"E')))
    found = files.read_raw(spark, folder, "CSV")
    assert sorted(map(repr, payload(found))) == sorted(map(repr, ROWS * 2))
    assert {r[0][-7:] for r in found.select("file_path").collect()} == {"a+1.csv", "b+1.csv"}
    with open(os.path.join(folder, "c.csv"), "w", encoding="utf-8") as out:
        out.write("customer_id,order_id,note,quantity\n1,2,3,4\n")
    with pytest.raises(Exception, match="header"):
        files.read_raw(spark, folder, "csv").collect()


def test_large_json_files_are_split_and_pretty_ones_read_whole(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    contents = {"large one.json": "\n".join(json.dumps({"order_id": f"L{i}", "quantity": i}) for i in range(5000))
                + "\nbroken\n",
                "pretty.json": json.dumps([{"order_id": "P1"}, 5, {"order_id": "P2"}], indent=1),
                "page.json": "<html>\n<p>\n</html>", "empty.json": ""}
    for name, text in contents.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
            out.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = files.read_json(spark, folder).cache()
        parts = found.filter("order_id LIKE 'L%'").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert parts > 5
    ids = [r["order_id"] for r in found.collect()]
    assert sorted(x for x in ids if x) == sorted([*(f"L{i}" for i in range(5000)), "P1", "P2"])
    corrupt = {(r["file_path"].rpartition("/")[2], r["corrupt_record"]) for r in found.filter("order_id IS NULL").collect()}
    assert corrupt == {("large one.json", "broken"), ("page.json", contents["page.json"])}
    whole = landed.read_raw(table(spark, *((f"/orders/{k}", v) for k, v in contents.items())), "json")
    assert sorted(map(str, ids)) == sorted(str(r["order_id"]) for r in whole.collect())


FIELDS = [("s/orders/a.JSON", '{"id":"1","n":1,"x":null,"o":{"n":1},"l":[1]}\nbroken\n{"id":7,"n":1.0,"b":true}\n{"n":1e3}'),
          ("s/orders/b.json", json.dumps([{"n": 10**25}, 4, '{"n": 1}', {"n": -0.5, "a b.c": ""}], indent=2)),
          ("s/orders/c.csv", 'n,id\n7,007\n,"1"\n1e5\n-0,"",9\n'), ("s/products/d.json", '{"id": false}'),
          ("s/products/e.json", "")]


def test_discovered_fields(spark):
    found = {tuple(r)[:4]: tuple(r)[4:] for r in discover_fields(table(spark, *FIELDS)).collect()}
    assert found == {
        ("orders", "json", "id", "string"): (1, 1), ("orders", "json", "id", "integer"): (1, 1),
        ("orders", "json", "n", "integer"): (2, 2), ("orders", "json", "n", "number"): (3, 2),
        ("orders", "json", "x", "null"): (1, 1), ("orders", "json", "o", "object"): (1, 1),
        ("orders", "json", "l", "array"): (1, 1), ("orders", "json", "b", "boolean"): (1, 1),
        ("orders", "json", "a b.c", "string"): (1, 1),
        ("orders", "csv", "n", "integer"): (2, 1), ("orders", "csv", "n", "null"): (1, 1),
        ("orders", "csv", "n", "number"): (1, 1), ("orders", "csv", "id", "string"): (1, 1),
        ("orders", "csv", "id", "integer"): (1, 1), ("orders", "csv", "id", "null"): (1, 1),
        ("products", "json", "id", "boolean"): (1, 1)}
    with pytest.raises(ValueError):
        discover_fields(table(spark, ("s/orders/a.xml", "")))


def test_reads_without_a_declared_schema(spark):
    rows = read_undeclared(table(spark, *FIELDS), "orders")
    assert dict(rows.dtypes) == {"file_path": "string", "id": "string", "n": "double", "x": "string", "o": "string",
                                 "l": "string", "b": "boolean", "a b.c": "string"}
    found = rows.collect()
    assert len(found) == 9
    assert sorted(r["n"] for r in found if r["n"] is not None) == [-0.5, 0, 1, 1, 7, 1000, 100000, 1e25]
    assert {r["o"] for r in found} == {None, '{"n":1}'}
