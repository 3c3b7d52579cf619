"""Readers over files on disk agree with the landed-table readers; reruns change nothing."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from silverline.jobs import bronze
from silverline.sources import files, landed
from tests.compare import normalise, spark_rows

# Made-up landed order files: JSON Lines with a corrupt line, a pretty-printed
# export, and a CSV with quoting and a missing column.
CONTENTS = {
    "orders/load_date=2024-01-05/a b.json":
        '{"order_id": "O1", "quantity": 2, "unit_price": 5}\n{"order_id": 3}\n<html>\n',
    "orders/p.JSON": json.dumps([{"order_id": "O2", "quantity": 1}, {"order_id": "O3"}], indent=2),
    "orders/c.csv": 'order_id,quantity,unit_price\n"O,4",2,1.5\n007,x,\n',
}


def _write_files() -> str:
    root = tempfile.mkdtemp(prefix="landed-files-")
    for rel, text in CONTENTS.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as handle:
            handle.write(text)
    return root


def _as_table(spark, root):
    return spark.createDataFrame([(os.path.join(root, rel), text) for rel, text in CONTENTS.items()],
                                 "file_path string, content string")


def _payload(df):
    return normalise(spark_rows(df.drop("file_path"))[1])


def test_files_on_disk_match_landed_rows(spark):
    root = _write_files()
    table = _as_table(spark, root)
    json_paths = [os.path.join(root, "orders/load_date=2024-01-05/a b.json")]
    disk_lines = files.read_json_lines(spark, json_paths[0])
    table_lines = landed.read_json_lines(table.filter(table.file_path.endswith("a b.json")))
    assert _payload(disk_lines) == _payload(table_lines)
    disk_paths = {r[0] for r in disk_lines.select("file_path").distinct().collect()}
    assert disk_paths == {"file:" + json_paths[0]} or disk_paths == set(json_paths)
    disk_csv = files.read_csv(spark, os.path.join(root, "orders/c.csv"))
    assert _payload(disk_csv) == _payload(landed.read_csv(table.filter(table.file_path.endswith(".csv"))))
    disk_pretty = files.read_raw(spark, os.path.join(root, "orders/p.JSON"), "Json")
    assert sorted(r["order_id"] for r in disk_pretty.collect()) == ["O2", "O3"]


def test_files_to_gold_twice_leaves_tables_unchanged(spark, small_tables):
    out = tempfile.mkdtemp(prefix="files-to-gold-")
    tables = ["bronze/orders", "bronze/products", "silver/orders_curated",
              "silver/rejected_orders", "silver/audit_pipeline_runs", "gold/category_sales",
              "gold/daily_product_sales", "gold/fact_sales", "gold/dim_date", "gold/dim_product",
              "gold/dim_product_history"]

    def snapshot():
        return {t: normalise(spark_rows(spark.read.parquet(f"{out}/{t}"))[1]) for t in tables}

    first_result = normalise(spark_rows(bronze.files_to_gold(spark, small_tables, output_dir=out))[1])
    first = snapshot()
    fact = spark.read.parquet(f"{out}/gold/fact_sales")
    assert fact.count() == spark.read.parquet(f"{out}/gold/category_sales").agg(F.sum("total_orders")).first()[0] > 0
    for table, key in (("dim_date", "order_date"), ("dim_product", "product_id")):
        dimension = spark.read.parquet(f"{out}/gold/{table}")
        assert fact.filter(F.col(key).isNotNull()).join(dimension, key, "left_anti").isEmpty()
    second_result = normalise(spark_rows(bronze.files_to_gold(spark, small_tables, output_dir=out))[1])
    assert first_result == second_result
    assert snapshot() == first


def test_silver_to_gold_twice_leaves_tables_unchanged(spark, odd_tables):
    from silverline.jobs import gold

    out = tempfile.mkdtemp(prefix="silver-to-gold-")
    tables = ["daily_product_sales", "category_sales", "fact_sales", "dim_date", "dim_product",
              "dim_product_history"]

    def snapshot():
        return {t: normalise(spark_rows(spark.read.parquet(f"{out}/{t}"))[1]) for t in tables}

    gold.silver_to_gold(spark, odd_tables, output_dir=out)
    first = snapshot()
    gold.silver_to_gold(spark, odd_tables, output_dir=out)
    assert snapshot() == first
    history = spark.read.parquet(f"{out}/dim_product_history")
    current = history.groupBy("product_id").agg(F.count_if("is_current").alias("n"))
    assert current.filter("n != 1").count() == 0
