"""Rule-based validation: each row is labelled with its first failing rule.

A rule is a ``(reason_code, rejects)`` pair where ``rejects`` is a boolean
Column.  Rules are folded into one CASE expression, so validation is a single
projection however many rules there are.  A predicate that evaluates to NULL
does not reject.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]

REASON = "rejection_reason"
DUPLICATE_ORDER_ID = "DUPLICATE_ORDER_ID"
# Order statuses accepted after trimming and lower-casing.
VALID_ORDER_STATUSES = ("completed", "pending", "cancelled")


def order_rules() -> list[Rule]:
    """Order rules in priority order; expects standardised and ranked rows."""
    c = F.col
    return [
        ("NULL_ORDER_ID", c("order_id").isNull()),
        ("NULL_CUSTOMER_ID", c("customer_id").isNull()),
        ("NULL_PRODUCT_ID", c("product_id").isNull()),
        ("INVALID_ORDER_DATE", c("order_timestamp").isNull()),
        ("NULL_QUANTITY", c("quantity").isNull()),
        ("INVALID_QUANTITY", c("quantity") <= 0),
        ("NULL_UNIT_PRICE", c("unit_price").isNull()),
        ("INVALID_UNIT_PRICE", c("unit_price") <= 0),
        ("INVALID_ORDER_STATUS", ~c("order_status_std").isin(*VALID_ORDER_STATUSES)),
        (DUPLICATE_ORDER_ID, c("dup_rank") > 1),
    ]


def product_rules() -> list[Rule]:
    """Product rules in priority order; expects blank fields already NULL."""
    c = F.col
    return [
        ("NULL_PRODUCT_ID", c("product_id").isNull()),
        ("NULL_PRODUCT_NAME", c("product_name").isNull()),
        ("NULL_CATEGORY", c("category").isNull()),
        ("NULL_BRAND", c("brand").isNull()),
    ]


def first_failure(rules: Sequence[Rule]) -> Column:
    """The reason code of the first rule that rejects, or NULL."""
    if not rules:
        return F.lit(None).cast("string")
    (reason, rejects), *rest = rules
    expr = F.when(rejects, F.lit(reason))
    for reason, rejects in rest:
        expr = expr.when(rejects, F.lit(reason))
    return expr


def apply_rules(df: DataFrame, rules: Sequence[Rule], reason_col: str = REASON) -> DataFrame:
    """Add ``reason_col``: the first failing rule's code, NULL when every rule passes."""
    return df.withColumn(reason_col, first_failure(rules))


def split_valid(df: DataFrame, reason_col: str = REASON) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the reason column, rejected rows with it)."""
    valid = df.filter(F.col(reason_col).isNull()).drop(reason_col)
    rejected = df.filter(F.col(reason_col).isNotNull())
    return valid, rejected
