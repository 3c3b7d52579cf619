"""Sales by the product version in force, against brute force on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from silverline.operators.marts import sales_by_product_version
from silverline.operators.temporal import join_as_of

DAY = dt.date(2024, 1, 30)
OPEN = dt.date(9999, 12, 31)
VERSIONS = [("p0", "Toys", "A", DAY, DAY + dt.timedelta(3)),
            ("p0", "toys", "A", DAY + dt.timedelta(3), DAY + dt.timedelta(9)),
            ("p0", "Toys", "A", DAY + dt.timedelta(9), OPEN),
            ("p1", "Toys", "B", DAY + dt.timedelta(5), OPEN),
            (" p1", "Garden", "C", DAY, OPEN)]
VERSION_SCHEMA = "product_id string, category string, brand string, effective_date date, end_date date"
ORDER_SCHEMA = "order_id string, product_id string, order_date date, quantity int, order_amount double"


def in_force(product, day):
    found = [v for v in VERSIONS if v[0] == product and v[3] <= day < v[4]]
    assert len(found) < 2
    return found[0][1:3] if found else ("UNKNOWN", "UNKNOWN")


def test_sales_by_product_version_equals_brute_force(spark):
    rng = random.Random(4)
    # p0 is in most orders; p2 was never catalogued.
    orders = [(f"o{i}", rng.choice(["p0"] * 8 + ["p1", " p1", "p2"]),
               DAY + dt.timedelta(rng.randint(-2, 12)), rng.randint(1, 5), rng.randint(1, 999) / 4)
              for i in range(400)]
    want = defaultdict(lambda: [0, 0, 0.0])
    for _, product, day, quantity, amount in orders:
        cell = want[day.replace(day=1), *in_force(product, day)]
        cell[0] += 1
        cell[1] += quantity
        cell[2] += amount
    got = sales_by_product_version(spark.createDataFrame(orders, ORDER_SCHEMA).repartition(4),
                                   spark.createDataFrame(VERSIONS, VERSION_SCHEMA)).collect()
    assert len(got) == len(want)
    assert {tuple(r)[:3]: list(r)[3:5] for r in got} == {k: v[:2] for k, v in want.items()}
    assert all(abs(r["total_sales"] - want[tuple(r)[:3]][2]) < 0.006 for r in got)


def test_join_as_of_keeps_every_fact_once(spark):
    # A repeated fact, one without a day and one without a key.
    facts = [("p0", DAY, "old"), ("p0", DAY, "old"), ("p0", None, "old"), (None, DAY, "old")]
    got = join_as_of(spark.createDataFrame(facts, "product_id string, day date, brand string"),
                     spark.createDataFrame(VERSIONS, VERSION_SCHEMA), "product_id", "day", ["brand"])
    assert got.columns == ["product_id", "day", "brand"]
    assert sorted(r["brand"] for r in got.collect()) == ["A", "A", "UNKNOWN", "UNKNOWN"]
