"""Lookup enrichment of facts from a deduplicated dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"
PRODUCT_ATTRIBUTES = ("product_name", "category", "brand")


def enrich(facts: DataFrame, dim: DataFrame, key: str,
           attrs: Sequence[str] = PRODUCT_ATTRIBUTES, default: str = UNKNOWN) -> DataFrame:
    """Left equi-join on exact ``key``; unmatched attributes become ``default``.

    ``dim`` must hold one row per key, so the join keeps the fact row count.
    No broadcast is forced: adaptive execution turns the join into a broadcast
    when the measured dimension is small and otherwise splits hot fact keys.
    """
    lookup = dim.select(key, *[F.col(a).alias(f"_dim_{a}") for a in attrs])
    joined = facts.join(lookup, on=key, how="left")
    return (joined.withColumns({a: F.coalesce(F.col(f"_dim_{a}"), F.lit(default)) for a in attrs})
            .drop(*[f"_dim_{a}" for a in attrs]))


def unmatched_keys(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose key has no dimension row."""
    return facts.join(dim.select(key), on=key, how="left_anti")
