"""Standardisation of raw order and product rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.functions.text import blank_to_null as blank_col
from silverline.functions.text import strip_spaces
from silverline.functions.time import strict_timestamp
from silverline.schemas import PRODUCT_FIELDS

# Order keys whose blank values count as missing.
ORDER_KEYS = ("order_id", "customer_id", "product_id")


def blank_to_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Empty or all-space strings become NULL in ``cols``; other values stay untrimmed."""
    return df.withColumns({c: blank_col(c) for c in cols})


def standardize_orders(df: DataFrame) -> DataFrame:
    """Prepare bronze orders for validation.

    Blank ids become NULL, the status is trimmed of spaces and lower-cased into
    ``order_status_std``, and ``order_date`` is parsed strictly as
    ``yyyy-MM-dd HH:mm:ss`` (UTC) into ``order_timestamp``; any other layout
    gives NULL rather than an error.
    """
    return df.withColumns({
        **{c: blank_col(c) for c in ORDER_KEYS},
        "order_status_std": F.lower(strip_spaces("order_status")),
        "order_timestamp": strict_timestamp("order_date"),
    })


def prepare_products(df: DataFrame) -> DataFrame:
    """Blank product fields to NULL, keeping every row."""
    return blank_to_null(df, PRODUCT_FIELDS)


def clean_products(df: DataFrame) -> DataFrame:
    """Blank product fields to NULL and keep rows that have all four fields."""
    prepared = prepare_products(df)
    complete = F.lit(True)
    for c in PRODUCT_FIELDS:
        complete = complete & F.col(c).isNotNull()
    return prepared.filter(complete)
