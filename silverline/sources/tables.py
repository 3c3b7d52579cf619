"""Stored Parquet tables, layers and catalog tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_layer(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Scan a partitioned layer, recovering partition columns with their types.

    With a declared schema, partition values are read with the declared type
    (a ``load_date`` folder comes back as a date, the NULL folder as NULL).
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_layer_if_exists(spark: SparkSession, path: str,
                         schema: StructType | None = None) -> DataFrame | None:
    """A layer, or None when nothing has been stored at ``path`` yet."""
    try:
        return read_layer(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_table_if_exists(spark: SparkSession, name: str) -> DataFrame | None:
    """A catalog table, or None when it does not exist yet (a first load)."""
    if spark.catalog.tableExists(name):
        return spark.table(name)
    return None
