"""Resent, lost, rejected and late orders against brute force on made-up bronze rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from silverline.operators import deliveries
from silverline.plans.silver import validate_identified, validate_orders, valid_orders_of
from silverline.schemas import BRONZE_ORDER

DAY = dt.date(2024, 5, 10)


def bronze() -> list[tuple]:
    """Copies of orders over some load days: exact repeats, changes, changes taken back, broken ones."""
    rng, rows = random.Random(6), []
    for i in range(500):
        name = rng.choice([f"o{i}"] * 30 + ["", None, f"O{i}"])
        day = DAY - dt.timedelta(rng.randint(0, 4))
        price, status = rng.choice([1.5, 2.0, float("nan")]), rng.choice(["pending", " Completed", None, "lost"])
        for copy in range(rng.choice([1, 1, 2, 3, 4])):
            quantity = rng.choice([3, 3, 3, 3, 4, 0, None])
            load = rng.choice([DAY + dt.timedelta(rng.choice([0, 1, 5, 9]))] * 9 + [None])
            rows.append((name, "c", "p", f"{day} 10:00:00", quantity, price, rng.choice([status] * 4 + ["cancelled"]),
                         f"f{rng.randint(0, 3)}", dt.datetime(2024, 6, 1), f"run{rng.randint(0, 4)}", load))
    return rows


@pytest.fixture(scope="module")
def labelled(spark):
    orders = spark.createDataFrame(bronze(), BRONZE_ORDER).repartition(3).checkpoint()
    rows = [r.asDict() for r in validate_orders(orders).collect()]
    by_order = defaultdict(list)
    for row in sorted(rows, key=lambda r: r["dup_rank"]):
        if row["order_id"] is not None:
            by_order[row["order_id"]].append(row)
    return orders, rows, by_order


def found(df):
    return {repr(tuple(row)) for row in df.collect()}


def expected(rows):
    rows = [repr(tuple(row)) for row in rows]
    assert len(rows) == len(set(rows)) > 5
    return set(rows)


def test_resent_changes(labelled):
    orders, _, by_order = labelled
    want = []
    for name, copies in by_order.items():
        kept = [c for c in copies if c["rejection_reason"] is None]
        resends = [c for c in copies if c["rejection_reason"] == "DUPLICATE_ORDER_ID"]
        content = lambda c: repr([c[x] for x in deliveries.COMPARED])
        if kept and resends and content(kept[0]) != content(resends[-1]):
            old, new = kept[0], resends[-1]
            want.append((name, len(resends), old["order_status_std"], new["order_status_std"],
                         old["quantity"] * old["unit_price"], new["quantity"] * new["unit_price"], new["load_date"]))
    assert found(deliveries.resent_changes(validate_identified(orders))) == expected(want)


def test_lost_orders(labelled):
    orders, _, by_order = labelled
    want = [(name, c[0]["rejection_reason"], c[0]["source_file_name"], c[0]["load_date"], len(c),
             any(x["rejection_reason"] == "DUPLICATE_ORDER_ID" for x in c))
            for name, c in by_order.items() if all(x["rejection_reason"] for x in c)]
    got = deliveries.lost_orders(validate_identified(orders))
    assert found(got) == expected(want)
    assert got.count() + valid_orders_of(orders).count() == len(by_order)


def test_quarantine_trend(labelled):
    orders, rows, _ = labelled
    groups = defaultdict(list)
    for row in rows:
        if row["rejection_reason"]:
            groups[row["load_date"], row["rejection_reason"]].append(row["pipeline_run_id"])
    want = []
    for (day, reason), runs in groups.items():
        before = sorted(d for d, r in groups if day and d and r == reason and d < day)
        want.append((day, reason, len(runs), len(set(runs)), before[-1] if before else None, len(before)))
    assert found(deliveries.quarantine_trend(validate_orders(orders))) == expected(want)


def test_late_orders(labelled):
    orders, rows, _ = labelled
    days = defaultdict(list)
    for row in rows:
        if row["rejection_reason"] is None:
            days[row["load_date"]].append(row["order_timestamp"].date())
    late = {day: [x for x in dates if day and x < day - dt.timedelta(1)] for day, dates in days.items()}
    want = {repr((day, len(dates), len(late[day]), len(set(late[day])))) for day, dates in days.items()}
    assert found(deliveries.late_orders(valid_orders_of(orders))) == want
