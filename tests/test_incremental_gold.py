"""The incremental category mart: equal to a full rebuild, and nothing else is touched."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from silverline.operators.marts import category_sales
from silverline.plans.gold import refresh_category_sales
from silverline.schemas import CURATED_ORDER

MEASURES = ("order_date", "category", "total_orders", "total_quantity", "total_sales")


def order(number, day, category="Toys", quantity=1, run_id="first"):
    date = dt.date(2024, 3, day)
    return (f"o{number}", "c", f"p-{category}", "name", category, "brand",
            dt.datetime(2024, 3, day, 12), date, quantity, 2.5, 2.5 * quantity, None, date, run_id)


def stored_files(target):
    found = glob.glob(f"{target}/order_date=*/*.parquet")
    return {(path, os.stat(path).st_mtime_ns) for path in found}


def runs_by_day(spark, target):
    rows = spark.read.parquet(target).select("order_date", "pipeline_run_id").distinct().collect()
    assert len({r["order_date"] for r in rows}) == len(rows)
    return {r["order_date"].day: r["pipeline_run_id"] for r in rows}


def test_only_changed_dates_are_replaced(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="category-mart-"), "mart")

    def run(orders, run_id):
        base = spark.createDataFrame(orders, CURATED_ORDER)
        refresh_category_sales(base, target, run_id)
        full = {tuple(r) for r in category_sales(base, run_id).select(*MEASURES).collect()}
        stored = [tuple(r) for r in spark.read.parquet(target).select(*MEASURES).collect()]
        assert len(stored) == len(set(stored)) and set(stored) == full

    first = [order(1, 1), order(2, 1, "Garden"), order(3, 2), order(4, 3, "UNKNOWN"), order(5, 4)]
    run(first, "a")
    before = stored_files(target)

    # A late order on day 2; the only order of UNKNOWN on day 3 gets its category.
    later = [*first[:3], order(6, 2), order(4, 3, "Toys"), first[4], order(7, 5)]
    later = [(*row[:-1], "second") for row in later]  # the run id alone changes nothing
    run(later, "b")
    assert runs_by_day(spark, target) == {1: "a", 2: "b", 3: "b", 4: "a", 5: "b"}
    untouched = {x for x in before if "-01/" in x[0] or "-04/" in x[0]}
    assert untouched and untouched <= stored_files(target)

    after = stored_files(target)
    run(later, "c")
    assert stored_files(target) == after


def test_equal_totals_of_other_orders_are_a_change(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="category-mart-"), "mart")
    for run_id, number in (("a", 1), ("b", 2)):
        refresh_category_sales(spark.createDataFrame([order(number, 1)], CURATED_ORDER), target, run_id)
    assert runs_by_day(spark, target) == {1: "b"}
