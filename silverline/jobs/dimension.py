"""Product dimension jobs over ``product_rows`` and the stored ``product_dim_state``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from silverline.jobs import defaults
from silverline.jobs import gold as gold_jobs
from silverline.operators import scd
from silverline.operators.cleaning import clean_products
from silverline.session import work_dir
from silverline.sinks.files import overwrite_snapshot
from silverline.sources.tables import read_table


def _state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scd.prepare_state(read_table(spark, tables_dir, "product_dim_state"))


def _incoming(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scd.latest_incoming(clean_products(read_table(spark, tables_dir, "product_rows")))


def detect_product_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming products whose attributes differ from a current version."""
    return scd.detect_changes(_incoming(spark, tables_dir), _state(spark, tables_dir))


def changed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct product ids whose current version must close."""
    return scd.changed_keys(detect_product_changes(spark, tables_dir))


def scd2_initial(spark: SparkSession, tables_dir: str, as_of: dt.date = defaults.AS_OF,
                 target: str | None = None) -> DataFrame:
    """First dimension load from the products actually sold; creates the table."""
    dim = scd.scd2_initial(gold_jobs.distinct_products(spark, tables_dir), as_of)
    target = target or work_dir(spark, "dim-product")
    dim.write.parquet(target)
    return spark.read.parquet(target)


def scd2_expire(spark: SparkSession, tables_dir: str,
                as_of: dt.date = defaults.AS_OF) -> DataFrame:
    """The stored dimension with each changed key's current version closed."""
    return scd.scd2_expire(_state(spark, tables_dir), changed_keys(spark, tables_dir), as_of)


def scd2_apply(spark: SparkSession, tables_dir: str, as_of: dt.date = defaults.AS_OF,
               insert_new: bool = True, target: str | None = None) -> DataFrame:
    """The next dimension state, written to a new location and read back."""
    nxt = scd.scd2_apply(_state(spark, tables_dir), _incoming(spark, tables_dir), as_of,
                         insert_new)
    target = target or work_dir(spark, "dim-product-state")
    nxt.write.parquet(target)
    return spark.read.parquet(target)


def scd2_current(spark: SparkSession, tables_dir: str, as_of: dt.date = defaults.AS_OF,
                 target: str | None = None) -> DataFrame:
    """Current versions after the update; overwrites the current-product snapshot."""
    current = scd.scd2_current(scd2_apply(spark, tables_dir, as_of))
    target = target or work_dir(spark, "dim-product-current")
    overwrite_snapshot(current, target)
    return spark.read.parquet(target)


def scd2_replay_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension history rebuilt by applying every catalogue load in date order."""
    return scd.scd2_replay(clean_products(read_table(spark, tables_dir, "product_rows")))


def dimension_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the stored product dimension that break its laws."""
    return scd.dimension_integrity(read_table(spark, tables_dir, "product_dim_state"))
