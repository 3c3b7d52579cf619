"""Catalog tables: create on first write, append or replace afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame


def _check_schema(df: DataFrame, table: str) -> None:
    """Rows for a stored table must have its column names and types, in its order."""
    incoming = [(f.name, f.dataType) for f in df.schema.fields]
    expected = [(f.name, f.dataType) for f in df.sparkSession.table(table).schema.fields]
    if incoming != expected:
        raise ValueError(
            f"schema of the rows does not match table {table}: {incoming} != {expected}")


def create_or_replace(df: DataFrame, table: str, fmt: str = "parquet") -> None:
    """Create ``table`` when absent, else replace its rows; the table itself stays.

    The rows must not be read from ``table``: store them elsewhere first.
    """
    if df.sparkSession.catalog.tableExists(table):
        _check_schema(df, table)
        df.write.insertInto(table, overwrite=True)
    else:
        df.write.format(fmt).mode("errorifexists").saveAsTable(table)


def create_or_append(df: DataFrame, table: str, fmt: str = "parquet",
                     path: str | None = None) -> None:
    """Create ``table`` when absent, append when present.

    Appending requires the same column names and types as the stored table; a
    mismatch is raised instead of being written.  Any other failure surfaces as
    it is, so a rerun never silently turns a failed create into an append.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        _check_schema(df, table)
        df.write.format(fmt).mode("append").saveAsTable(table)
        return
    writer = df.write.format(fmt).mode("errorifexists")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
