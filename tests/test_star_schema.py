"""The star schema from landed files: first run, rerun, and a run with new files."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import uuid

import pytest

from silverline.jobs.bronze import files_to_star_schema
from silverline.sinks.catalog import create_or_replace
from tests.compare import normalise, spark_rows

TABLES = ("daily_product_sales", "category_sales", "fact_sales", "dim_date", "dim_product")


def order(number, product, day="2024-05-31"):
    return {"order_id": f"O{number}", "customer_id": "C1", "product_id": product,
            "order_date": f"{day} 10:00:00", "quantity": number, "unit_price": 2.5, "order_status": "pending"}


def product(name, brand="B"):
    return {"product_id": name, "product_name": f"Lamp {name}", "category": "Home", "brand": brand}


def landed(entity, day, *records):
    return (f"landing://files/raw/{entity}/load_date={day}/{entity}.json",
            "\n".join(json.dumps(x) for x in records))


# Made-up files: two good orders of a known product, one of an unknown one, one rejected.
FIRST = [landed("orders", "2024-06-01", order(1, "P1"), order(2, "P1", "2024-06-01"),
                order(3, "P2"), order(0, "P1")),
         landed("products", "2024-06-01", product("P1"), product("P9"), {"product_id": "P3"})]
LATER = [landed("orders", "2024-06-02", order(5, "P9", "2024-06-02"), order(1, "P9")),
         landed("products", "2024-06-02", product("P2"), product("P1", "changed"))]


def test_star_schema_is_created_then_updated(spark):
    root, database = tempfile.mkdtemp(prefix="star-"), f"star_{uuid.uuid4().hex[:8]}"

    def run(files, as_of):
        tables = tempfile.mkdtemp(prefix="tables-")
        spark.createDataFrame(files, "file_path string, content string").write.parquet(
            f"{tables}/landed_files.parquet")
        rows = files_to_star_schema(spark, tables, as_of=as_of, output_dir=root, database=database)
        found = {r["order_id"]: r.asDict() for r in rows.collect()}
        assert rows.count() == len(found) == spark.table(f"{database}.fact_sales").count()
        return found, {t: normalise(spark_rows(spark.table(f"{database}.{t}"))[1]) for t in TABLES}

    rows, first = run(FIRST, dt.date(2024, 7, 1))
    assert {k: (r["category"], r["month"], r["quarter"], r["effective_date"]) for k, r in rows.items()} == {
        "O1": ("Home", 5, 2, dt.date(2024, 7, 1)), "O2": ("Home", 6, 2, dt.date(2024, 7, 1)),
        "O3": ("UNKNOWN", 5, 2, dt.date(2024, 7, 1))}
    assert spark.read.parquet(f"{root}/silver/rejected_orders").count() == 1
    assert spark.read.parquet(f"{root}/silver/rejected_products").count() == 1
    assert spark.read.parquet(f"{root}/silver/audit_pipeline_runs").count() == 1

    again, second = run(FIRST, dt.date(2024, 8, 1))
    assert again == rows and second == first

    rows, _ = run(FIRST + LATER, dt.date(2024, 9, 1))
    assert {k: (r["product_id"], r["brand"], r["effective_date"].month) for k, r in rows.items()} == {
        "O1": ("P1", "B", 7), "O2": ("P1", "B", 7), "O3": ("P2", "B", 9), "O5": ("P9", "B", 9)}
    versions = spark.table(f"{database}.dim_product").filter("product_id = 'P2'").orderBy("effective_date")
    assert [(r["brand"], r["end_date"], r["is_current"]) for r in versions.collect()] == [
        ("UNKNOWN", dt.date(2024, 9, 1), False), ("B", dt.date(9999, 12, 31), True)]


def test_create_or_replace_rejects_other_columns(spark):
    table, where = f"replaced_{uuid.uuid4().hex[:8]}", tempfile.mkdtemp(prefix="catalog-")
    spark.sql(f"CREATE TABLE {table} (n BIGINT) USING parquet LOCATION '{os.path.join(where, 't')}'")
    create_or_replace(spark.range(3).toDF("n"), table)
    create_or_replace(spark.range(2).toDF("n"), table)
    assert sorted(r["n"] for r in spark.table(table).collect()) == [0, 1]
    with pytest.raises(ValueError):
        create_or_replace(spark.range(2).toDF("other"), table)
    assert spark.table(table).count() == 2
