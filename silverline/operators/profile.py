"""Column profiles and duplicate-key checks of a bronze table.

An exact profile counts the values of each column on its own, so a task holds
the distinct values of one column and a hot value is combined map-side.  An
estimated profile unpivots all columns into (column, value) pairs in one scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _as_text(df: DataFrame, name: str) -> Column:
    """A value's text; doubles normalised so equal values (0.0, -0.0) share one text."""
    col = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        col = F.when(col == 0, F.lit(0.0)).otherwise(col)
    return col.cast("string")


def _unpivot(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value"))
                      for c in cols])
    return df.select(F.inline(pairs))


def key_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: rows, NULLs and distinct values (NULL counts as one value).

    ``df`` is read once per column, each time for that column alone.
    """
    cols = list(cols or df.columns)
    spark = df.sparkSession
    per_value = reduce(DataFrame.unionByName, [
        df.select(_as_text(df, c).alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(c).alias("column_name"), "value", "n") for c in cols])
    # One zero-count row per column so that an empty table still gets its rows.
    names = spark.createDataFrame([(c,) for c in cols], "column_name string").select(
        "column_name", F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("n"))
    return per_value.unionByName(names).groupBy("column_name").agg(
        F.sum("n").cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long")
        .alias("null_count"),
        F.count_if(F.col("n") > 0).cast("long").alias("distinct_count"),
    )


def approx_key_profile(df: DataFrame, cols: Sequence[str] | None = None,
                       rsd: float = 0.02) -> DataFrame:
    """As ``key_profile`` with estimated distinct non-NULL counts (HyperLogLog++)."""
    cols = list(cols or df.columns)
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in cols], "column_name string").select(
        "column_name", F.lit(None).cast("string").alias("value"), F.lit(False).alias("_real"))
    long = _unpivot(df, cols).withColumn("_real", F.lit(True)).unionByName(names)
    return long.groupBy("column_name").agg(
        F.count_if("_real").cast("long").alias("row_count"),
        F.count_if(F.col("_real") & F.col("value").isNull()).cast("long").alias("null_count"),
        F.approx_count_distinct("value", rsd).cast("double").alias("distinct_estimate"),
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys (exactly as stored, NULL as one group) that occur more than once."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).cast("long").alias("copies"))
            .filter(F.col("copies") > 1))
