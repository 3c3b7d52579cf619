"""Jobs against their DuckDB reference SQL on the small and the odd table sets."""

from __future__ import annotations

import pytest

from silverline.jobs import audit, dimension, gold, profile, silver
from silverline.jobs.reference_sql import BY_JOB
from tests.compare import assert_same

JOB_MODULES = (silver, gold, audit, dimension, profile)
# Sums of money are compared at cent precision after rounding.
MONEY_JOBS = {"daily_product_sales", "category_sales", "daily_sales"}


def _job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(BY_JOB))
@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_job_matches_reference_sql(spark, request, name, tables):
    tables_dir = request.getfixturevalue(tables)
    digits = 2 if name in MONEY_JOBS else 6
    assert_same(_job(name)(spark, tables_dir), tables_dir, BY_JOB[name], digits)
