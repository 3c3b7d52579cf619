"""Profiling jobs over bronze ``order_rows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from silverline.operators import profile
from silverline.sources.tables import read_table


def key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values of every bronze order column."""
    return profile.key_profile(read_table(spark, tables_dir, "order_rows"))


def approx_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``key_profile`` with estimated distinct counts."""
    return profile.approx_key_profile(read_table(spark, tables_dir, "order_rows"))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids stored more than once, with their copy count."""
    return profile.duplicate_keys(read_table(spark, tables_dir, "order_rows"), "order_id")
