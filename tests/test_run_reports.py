"""Run reports from stored audits, and the small reports beside curated orders.

Orders, runs and model responses are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import tempfile
from urllib.parse import unquote

from silverline.jobs.reports import orders_to_run_reports
from silverline.jobs.silver import curate_orders
from silverline.operators.reports import run_report_short
from silverline.schemas import BRONZE_ORDER, BRONZE_PRODUCT
from silverline.sinks.files import write_run_documents

NOW = dt.datetime(2024, 5, 10)


def order(number, run, quantity=1):
    return (f"o{number}", "c", "p", "2024-05-09 10:00:00", quantity, 2.5, None, "f", NOW, run, NOW.date())


def answer(run, at, text):
    return (f"r{at}", run, NOW + dt.timedelta(at), json.dumps({"content": [{"text": text}]}))


def tables(spark, orders, responses=()):
    folder = tempfile.mkdtemp(prefix="tables-")
    for name, rows, schema in (
            ("order_rows", orders, BRONZE_ORDER), ("product_rows", [], BRONZE_PRODUCT),
            ("model_responses", responses,
             "request_id string, pipeline_run_id string, received_at timestamp, response string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_reports_come_from_stored_audits(spark):
    good = json.dumps({"summary": "fine", "priority": "Low"})
    folder = tables(spark, [order(1, "run 1:a"), order(2, "run 1:a"), order(1, "run2"), order(3, "run3")],
                    [answer("run 1:a", 1, "prose"), answer("run 1:a", 2, good), answer("run2", 1, good),
                     answer("run2", 2, "prose"), answer("run9", 1, good)])
    root = tempfile.mkdtemp(prefix="run-reports-")
    for _ in range(2):
        reports = {r["pipeline_run_id"]: r for r in orders_to_run_reports(spark, folder, output_dir=root).collect()}
        assert {k: (r["dq_score"], r["summary"], r["report_status"]) for k, r in reports.items()} == {
            "run 1:a": (100.0, "fine", "OK"), "run2": (0.0, None, "BAD_RESPONSE"), "run3": (100.0, None, "NO_RESPONSE")}
        for kind in ("audits", "reports"):
            documents = [json.loads(line) for path in glob.glob(f"{root}/{kind}/*/*.json") for line in open(path)]
            assert sorted(x["pipeline_run_id"] for x in documents) == sorted(reports)
    assert [r["pipeline_run_id"] for r in spark.read.parquet(f"{root}/alerts").collect()] == ["run2"]
    assert spark.read.parquet(f"{root}/prompts").count() == 3


def test_the_short_report_names_the_stored_document(spark):
    root = tempfile.mkdtemp(prefix="documents-")
    runs = ["run_1", "a b/c:d%e", 'x"=[y]^{z}*?#\\']
    reports = spark.createDataFrame([(x, "wait", "Low") for x in runs],
                                    "pipeline_run_id string, recommendation string, priority string")
    write_run_documents(reports, root)
    for row in run_report_short(reports, root).collect():
        assert glob.glob(f"{glob.escape(row['report_location'])}/*.json"), row
        assert unquote(os.path.basename(row["report_location"])) == f"document={row['pipeline_run_id']}"


def test_quantities_beyond_int_are_reported(spark):
    root = tempfile.mkdtemp(prefix="curated-")
    orders = [order(1, "r"), order(2, "r", 2**31), order(3, "r", 2**40)]
    rows = {r["order_id"]: r["quantity"] for r in curate_orders(spark, tables(spark, orders), output_dir=root).collect()}
    assert rows == {"o1": 1, "o2": None, "o3": None}
    assert [tuple(r) for r in spark.read.parquet(f"{root}/large_quantities").collect()] == [(2, 2.5 * (2**31 + 2**40))]
