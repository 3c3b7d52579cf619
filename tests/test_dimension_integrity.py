"""The dimension integrity check against a brute force over the stored rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from silverline.jobs import dimension
from silverline.operators import scd


def brute_force(rows):
    by_key = defaultdict(list)
    for row in rows:
        by_key[row[0]].append(row)
    out = {}
    for key, versions in by_key.items():
        counts = Counter(versions)
        distinct = sorted(set(versions), key=lambda r: (r[4] or dt.date.min, r[5]))
        ends = [dt.date.fromisoformat(r[5]) for r in distinct]
        overlaps = sum(1 for i in range(len(distinct) - 1)
                       if ends[i] > distinct[i + 1][4])
        inverted = sum(1 for r, e in zip(distinct, ends) if e < r[4])
        current = sum(1 for r in distinct if r[6])
        copies = sum(n - 1 for n in counts.values())
        if current != 1 or overlaps or inverted or copies:
            out[key] = (len(distinct), copies, current, overlaps, inverted)
    return out


def test_integrity_matches_brute_force(spark, odd_tables):
    stored = spark.read.parquet(f"{odd_tables}/product_dim_state.parquet")
    expected = brute_force([tuple(r) for r in stored.collect()])
    got = {r[0]: tuple(r[1:]) for r in dimension.dimension_integrity(spark, odd_tables).collect()}
    assert got == expected


def test_integrity_flags_each_problem(spark):
    d = dt.date
    rows = [("A", "a", "c", "b", d(2024, 1, 1), "9999-12-31", True),
            ("B", "b", "c", "b", d(2024, 1, 1), "2024-03-01", False),
            ("B", "b2", "c", "b", d(2024, 2, 1), "9999-12-31", True),
            ("C", "c", "c", "b", d(2024, 1, 1), "9999-12-31", True),
            ("C", "c", "c", "b", d(2024, 1, 1), "9999-12-31", True),
            ("D", "d", "c", "b", d(2024, 1, 1), "9999-12-31", True),
            ("D", "d2", "c", "b", d(2024, 2, 1), "9999-12-31", True)]
    schema = ("product_id string, product_name string, category string, brand string, "
              "effective_date date, end_date string, is_current boolean")
    got = {r[0]: tuple(r[1:]) for r in
           scd.dimension_integrity(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"B": (2, 0, 1, 1, 0), "C": (1, 1, 1, 0, 0), "D": (2, 0, 2, 1, 0)}
