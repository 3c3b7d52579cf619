"""File sinks for the layered tables.

Partitioned writes ask adaptive execution to rebalance rows by the partition
column first: each output partition gets few, well-sized files, and a hot
partition value is split over several tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rebalanced(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.hint("rebalance", *by) if by else df


def append_partitioned(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Append to a table partitioned by ``by``, keeping every earlier row."""
    _rebalanced(df, by).write.mode("append").partitionBy(*by).parquet(path)


def overwrite_table(df: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Replace a whole table (optionally partitioned)."""
    writer = _rebalanced(df, by).write.mode("overwrite")
    if by:
        writer = writer.partitionBy(*by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay untouched."""
    (_rebalanced(df, by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def overwrite_snapshot(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned snapshot table completely."""
    df.write.mode("overwrite").parquet(path)


def stored(df: DataFrame, path: str, by: Sequence[str] = (), append: bool = False) -> DataFrame:
    """Write a table and return what is stored there.

    Partitions present in ``df`` are replaced, or added to with ``append``; a
    table without partitions is replaced whole.
    """
    if append:
        append_partitioned(df, path, by)
    elif by:
        overwrite_partitions(df, path, by)
    else:
        overwrite_snapshot(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


ENTITIES = ("orders", "products")


def write_bronze(df: DataFrame, entity: str, targets: Mapping[str, str]) -> None:
    """Append rows to the bronze table of ``entity`` ('orders' or 'products').

    The entity is matched case-sensitively; an unknown one fails before writing.
    """
    if entity not in ENTITIES or entity not in targets:
        raise ValueError(f"unknown entity {entity!r}; expected one of {ENTITIES}")
    append_partitioned(df, targets[entity], ["load_date"])


# The folder column of run documents, and the characters that Spark escapes in folder names.
_DOCUMENT = "document"
_ESCAPED = "%\"#'*/:=?\\{[]^"


def document_location(path: str, key: Column) -> Column:
    """The folder below ``path`` in which ``write_run_documents`` stores the document of ``key``."""
    for char in _ESCAPED:
        key = F.replace(key, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.concat(F.lit(f"{path.rstrip('/')}/{_DOCUMENT}="), key)


def write_run_documents(docs: DataFrame, path: str, key: str = "pipeline_run_id") -> None:
    """Store one JSON document per run id, replacing only that run's earlier copy.

    ``docs`` must hold one row per key; each key is its own partition folder, so
    a rewrite of one run leaves every other run's document in place.
    """
    # The folder is named by a copy, so the document itself keeps its run id.
    # With version 2 of the commit, tasks move their own files into the staging
    # folder, which would else be done one folder after another.
    (docs.withColumn(_DOCUMENT, F.col(key)).repartition(key).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
     .partitionBy(_DOCUMENT).json(path))
