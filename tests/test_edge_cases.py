"""Small hand-built inputs for every rule and decision, odd rows included."""

from __future__ import annotations

import datetime as dt
import json
import urllib.parse

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from silverline.functions.quality import dq_score
from silverline.operators import audit, routing, scd
from silverline.operators.cleaning import clean_products
from silverline.operators.lineage import load_date_column, with_load_date
from silverline.plans import silver
from silverline.schemas import BRONZE_ORDER, BRONZE_PRODUCT, RAW_ORDER
from silverline.sources import landed

T0 = dt.datetime(2024, 1, 1, 1, 0, 0)


def order(order_id="O1", customer_id="C1", product_id="P1", order_date="2024-01-01 10:00:00",
          quantity=1, unit_price=10.0, order_status="completed", source_file_name="f1.json",
          ingestion_timestamp=T0, pipeline_run_id="run_1", load_date=dt.date(2024, 1, 1)):
    return (order_id, customer_id, product_id, order_date, quantity, unit_price, order_status,
            source_file_name, ingestion_timestamp, pipeline_run_id, load_date)


def product(product_id="P1", product_name="Lamp", category="Home", brand="B",
            source_file_name="p1.json", ingestion_timestamp=T0, pipeline_run_id="run_p",
            load_date=dt.date(2024, 1, 1)):
    return (product_id, product_name, category, brand, source_file_name, ingestion_timestamp,
            pipeline_run_id, load_date)


def reasons(spark, rows):
    df = spark.createDataFrame(rows, BRONZE_ORDER)
    out = silver.validate_orders(df).select("order_id", "order_date", "rejection_reason")
    return [tuple(r) for r in out.collect()]


def test_first_failing_rule_wins(spark):
    rows = [order(order_id=None, customer_id="", quantity=None)]
    assert reasons(spark, rows)[0][2] == "NULL_ORDER_ID"


@pytest.mark.parametrize("value", ["2020-01-02", "2020-1-2 3:4:5", "2020-02-30 00:00:00",
                                   "2020-01-02T03:04:05", "2020-01-02 03:04:05.5", "junk",
                                   " 2020-01-02 03:04:05", None])
def test_bad_dates_are_rejected_not_raised(spark, value):
    assert reasons(spark, [order(order_date=value)])[0][2] == "INVALID_ORDER_DATE"


@pytest.mark.parametrize("status,expected", [(None, None), ("", "INVALID_ORDER_STATUS"),
                                             (" Pending ", None), ("\tpending", "INVALID_ORDER_STATUS"),
                                             ("ＰＥＮＤＩＮＧ", "INVALID_ORDER_STATUS")])
def test_status_rules(spark, status, expected):
    assert reasons(spark, [order(order_status=status)])[0][2] == expected


def test_tab_key_is_not_blank_and_padded_key_does_not_match(spark):
    orders = spark.createDataFrame([order(customer_id="\t", product_id=" P1")], BRONZE_ORDER)
    products = spark.createDataFrame([product()], BRONZE_PRODUCT)
    result = silver.build_silver(orders, products, "run_x", T0)
    row = result.curated.first()
    assert row["customer_id"] == "\t" and row["category"] == "UNKNOWN"


def test_invalid_first_copy_makes_later_copy_a_duplicate(spark):
    rows = [order(quantity=0, load_date=dt.date(2024, 1, 1)),
            order(quantity=2, load_date=dt.date(2024, 1, 2))]
    got = sorted(r[2] for r in reasons(spark, rows))
    assert got == ["DUPLICATE_ORDER_ID", "INVALID_QUANTITY"]


def test_invalid_first_product_copy_is_skipped(spark):
    rows = [product(brand=" ", load_date=dt.date(2024, 1, 1)),
            product(brand="B2", load_date=dt.date(2024, 1, 2))]
    kept = silver.dedupe_products(spark.createDataFrame(rows, BRONZE_PRODUCT)).collect()
    assert [r["brand"] for r in kept] == ["B2"]


def test_same_winner_under_any_partitioning(spark):
    rows = [order(quantity=q) for q in (5, 3, 4)]
    df = spark.createDataFrame(rows, BRONZE_ORDER)
    winners = set()
    for parts in (1, 3, 7):
        valid = silver.valid_orders(silver.validate_orders(df.repartition(parts)))
        winners.add(valid.first()["quantity"])
    assert winners == {3}


def test_null_ids_are_ranked_as_one_group(spark):
    rows = [order(order_id=None, quantity=q) for q in range(1, 6)] + [order(order_id="  ")]
    df = spark.createDataFrame(rows, BRONZE_ORDER)
    ranks = sorted(r["dup_rank"] for r in silver.validate_orders(df).collect())
    assert ranks == [1, 2, 3, 4, 5, 6]


def test_amount_uses_original_quantity(spark):
    orders = spark.createDataFrame([order(quantity=3, unit_price=2.5)], BRONZE_ORDER)
    products = spark.createDataFrame([product()], BRONZE_PRODUCT)
    row = silver.build_silver(orders, products, "run_x", T0).curated.first()
    assert row["quantity"] == 3 and row["order_amount"] == 7.5


@pytest.mark.parametrize("valid,raw,score", [(19, 20, 95.0), (1, 32, 3.13), (0, 0, 0.0),
                                             (2, 3, 66.67), (1, 8, 12.5)])
def test_dq_score_half_up(spark, valid, raw, score):
    df = spark.createDataFrame([(valid, raw)], "v long, r long")
    assert df.select(dq_score(F.col("v"), F.col("r"))).first()[0] == score


def test_empty_run_scores_zero_alerts_and_has_no_top_reason(spark):
    empty = silver.validate_orders(spark.createDataFrame([], BRONZE_ORDER))
    summary = audit.audit_summary(empty, "run_e", T0)
    row = summary.first()
    assert (row["raw_orders_count"], row["dq_score"], row["top_rejection_reason"]) == (0, 0.0, "NONE")
    assert audit.dq_alerts(summary).count() == 1


def test_ties_pick_the_alphabetically_first_reason(spark):
    rows = [order(order_id="A", quantity=0), order(order_id="B", unit_price=0.0)]
    validated = silver.validate_orders(spark.createDataFrame(rows, BRONZE_ORDER))
    assert audit.top_rejection_reason(validated).first()[0] == "INVALID_QUANTITY"


def test_95_does_not_alert(spark):
    summary = spark.createDataFrame(
        [("r", 20, 19, 1, 95.0), ("s", 20, 18, 2, 90.0)],
        "pipeline_run_id string, raw_orders_count long, valid_orders_count long, "
        "rejected_orders_count long, dq_score double")
    assert [r[0] for r in audit.dq_alerts(summary).collect()] == ["s"]


def test_load_date_modes(spark):
    files = spark.createDataFrame([("raw/orders/load_date=2024-01-05/a.json",),
                                   ("raw/orders/a.json",), ("raw/load_date=2024-02-30/b.json",)],
                                  "file_path string")
    got = [r[1] for r in with_load_date(files, "FROM_PATH").collect()]
    assert got == [dt.date(2024, 1, 5), None, None]
    with pytest.raises(ValueError):
        load_date_column("STATIC", None)
    with pytest.raises(ValueError):
        load_date_column("YESTERDAY")


# Made-up landed file contents for the tests below.
JSON_LINES = '{"order_id": "O1", "quantity": 2, "unit_price": 5}\n\n{"order_id": 7, "quantity": 2.5}\n{bad'
PRETTY = json.dumps([{"order_id": "O2", "quantity": 1, "unit_price": 1.5}, {"order_id": "O3"}],
                    indent=2)
CSV = 'order_status,order_id,quantity,unit_price\n"done, really",007,3,1.25\n,O9,x,2\n'


def test_json_lines_typing_and_corrupt_lines(spark):
    files = spark.createDataFrame([("raw/orders/a.json", JSON_LINES)], "file_path string, content string")
    rows = landed.read_json_lines(files).collect()
    parsed = {(r["order_id"], r["quantity"], r["unit_price"]) for r in rows if r["corrupt_record"] is None}
    corrupt = [r for r in rows if r["corrupt_record"] is not None]
    # A number where text is declared, and a fraction where an integer is, become NULL.
    assert parsed == {("O1", 2, 5.0), (None, None, None)}
    assert [(r["corrupt_record"], r["order_id"]) for r in corrupt] == [("{bad", None)]


def test_pretty_json_falls_back_to_whole_file(spark):
    files = spark.createDataFrame([("raw/orders/b.JSON", PRETTY), ("raw/orders/e.json", "")],
                                  "file_path string, content string")
    rows = landed.read_raw(files, "json").collect()
    assert sorted(r["order_id"] for r in rows) == ["O2", "O3"]
    # A file with at least one whole-object line stays in line mode.
    mixed = spark.createDataFrame([("raw/orders/m.json", '[\n{"order_id": "O4"}\n]')],
                                  "file_path string, content string")
    assert sorted(str(r["order_id"]) for r in landed.read_raw(mixed, "JSON").collect()) == \
        ["None", "None", "O4"]


def test_csv_by_header_name_with_quotes(spark):
    files = spark.createDataFrame([("raw/orders/c.csv", CSV)], "file_path string, content string")
    rows = sorted(landed.read_csv(files).collect(), key=lambda r: r["order_id"])
    assert rows[0]["order_id"] == "007" and rows[0]["order_status"] == "done, really"
    assert rows[0]["quantity"] == 3 and rows[0]["unit_price"] == 1.25
    assert rows[1]["quantity"] is None and rows[1]["order_status"] is None
    assert rows[0]["customer_id"] is None


def test_unknown_file_type_fails_before_reading():
    with pytest.raises(ValueError):
        landed.check_file_type("xml")


KEYS = ["raw/orders/", "raw/orders/e1.txt", "raw/customers/e2.json", "orders/e3.json",
        "raw/products/e4.CSV", "raw/orders/load_date%3D2024-01-05/my+file5.json",
        "raw/orders/bad%ZZname.json", "raw/x/orders/products/y.json", "RAW/ORDERS/Z.JSON",
        "raw/products/caf%C3%A9.json"]


def _expected_route(key: str):
    try:
        decoded = urllib.parse.unquote_plus(key, errors="strict")
        if "%" in key and any(
                not all(c in "0123456789abcdefABCDEF" for c in key[i + 1:i + 3]) or len(key[i + 1:i + 3]) < 2
                for i, ch in enumerate(key) if ch == "%"):
            decoded = key
    except UnicodeDecodeError:
        decoded = key
    if decoded.endswith("/"):
        return decoded, "folder", None
    if not decoded.lower().endswith((".json", ".csv")):
        return decoded, "unsupported_type", None
    if "/orders/" in decoded:
        return decoded, "queued", "orders"
    if "/products/" in decoded:
        return decoded, "queued", "products"
    return decoded, "unsupported_entity", None


def test_routing_matches_a_brute_force(spark):
    records = [Row(event_name="ObjectCreated:Put",
                   s3=Row(bucket=Row(name="bkt"), object=Row(key=k, size=1))) for k in KEYS]
    events = spark.createDataFrame(
        [("n1", T0, records), ("n2", T0, []), ("n3", T0, None)],
        "notification_id string, event_time timestamp, records array<struct<event_name string, "
        "s3 struct<bucket struct<name string>, object struct<key string, size bigint>>>>")
    routed = routing.route_files(routing.decode_file_events(events)).orderBy("record_index").collect()
    assert [(r["key"], r["outcome"], r["entity_type"]) for r in routed] == \
        [_expected_route(k) for k in KEYS]


def test_work_item_keys_and_statuses(spark):
    import hashlib
    # Made-up queue messages: a retry, a redelivery, malformed bodies.
    body = '{"source_file_path": "s3://b/raw/orders/a.json", "pipeline_run_id": "run_1"}'
    msgs = spark.createDataFrame([
        ("m1", T0, 1, body), ("m2", T0 + dt.timedelta(seconds=1), 1, body),
        ("m1", T0, 2, body), ("m3", T0, 1, "[]"), ("m4", T0, 1, None), ("m5", T0, 1, "null")],
        "message_id string, sent_at timestamp, receive_count int, body string")
    out = {(r["message_id"], r["receive_count"]): r for r in routing.dedupe_work_items(msgs).collect()}
    name = hashlib.md5(b"s3://b/raw/orders/a.jsonrun_1").hexdigest()
    assert out[("m1", 1)]["status"] == "STARTED" and out[("m1", 1)]["execution_name"] == name
    assert out[("m1", 2)]["status"] == "DUPLICATE" and out[("m2", 1)]["status"] == "DUPLICATE"
    assert {out[(m, 1)]["status"] for m in ("m3", "m4", "m5")} == {"MALFORMED"}
    seen = spark.createDataFrame([(name,)], "execution_name string")
    assert routing.start_work_items(msgs, seen).count() == 0


def test_scd2_apply_laws(spark):
    schema = "product_id string, product_name string, category string, brand string, " \
             "effective_date date, end_date date, is_current boolean"
    d1, d2, as_of = dt.date(2024, 1, 1), dt.date(2024, 3, 1), dt.date(2024, 6, 1)
    end = scd.OPEN_END
    state = spark.createDataFrame([
        ("P1", "A", "c", "b", d1, end, True),          # changes
        ("P2", "B", "c", "b", d1, end, True),          # unchanged
        ("P3", "C", "c", "b", d1, end, True), ("P3", "C2", "c", "b", d2, end, True),  # two current
        ("P4", "D", None, "b", d1, end, True),         # NULL equals NULL
    ], schema)
    incoming = spark.createDataFrame(
        [("P1", "A", "C", "b"), ("P2", "B", "c", "b"), ("P4", "D", None, "b"), ("P5", "E", "c", "b")],
        "product_id string, product_name string, category string, brand string")
    nxt = scd.scd2_apply(state, incoming, as_of)
    rows = nxt.collect()
    current = [r for r in rows if r["is_current"]]
    assert sorted(r["product_id"] for r in current) == ["P1", "P2", "P3", "P4", "P5"]
    assert {(r["product_id"], r["product_name"]) for r in current if r["product_id"] == "P3"} == {("P3", "C2")}
    assert len(rows) == 7
    again = scd.scd2_apply(nxt, incoming, as_of)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
    assert scd.scd2_apply(state, incoming, as_of, insert_new=False).filter("product_id = 'P5'").count() == 0


def test_replay_opens_versions_at_changes_only(spark):
    rows = [product(product_name=n, category=c, load_date=d, source_file_name=f"p{i}.json")
            for i, (n, c, d) in enumerate([("A", "x", dt.date(2024, 1, 1)), ("A", "x", dt.date(2024, 1, 8)),
                                           ("A", "X", dt.date(2024, 1, 15)), ("A", "X", None)])]
    history = scd.scd2_replay(clean_products(spark.createDataFrame(rows, BRONZE_PRODUCT))).orderBy(
        "effective_date").collect()
    assert [(r["category"], r["effective_date"], r["end_date"], r["is_current"]) for r in history] == [
        ("x", dt.date(2024, 1, 1), dt.date(2024, 1, 15), False),
        ("X", dt.date(2024, 1, 15), scd.OPEN_END, True)]


def test_raw_order_schema_is_declared():
    assert RAW_ORDER.fieldNames() == ["order_id", "customer_id", "product_id", "order_date",
                                      "quantity", "unit_price", "order_status"]
