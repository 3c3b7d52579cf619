"""Arrival-order ranking and first/latest-row selection per key.

Ranking a key's copies needs all of them in one place, which is what a window
partitioned by the key gives.  The NULL key is different: every row with a
missing id falls into one group, which on a large load is one huge hot
partition.  Its ranks are computed instead by a distributed global sort:
range partitioning spreads the group over many tasks and a tiny table of
per-partition row counts (one row per partition, so its size is bounded by
the partition count) turns local positions into global ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.session import ensure_checkpoint_dir

# Arrival order of bronze rows: load day, file, ingestion time.
ARRIVAL_ORDER = ("load_date", "source_file_name", "ingestion_timestamp")
# Payload columns that break ties between rows of one file.
ORDER_PAYLOAD = ("customer_id", "product_id", "order_date", "quantity",
                 "unit_price", "order_status")
PRODUCT_PAYLOAD = ("product_name", "category", "brand")

_LOCAL_BITS = 33


def ascending(cols: Sequence[str]) -> list[Column]:
    """Ascending, NULL first; strings compare by code point."""
    return [F.col(c).asc_nulls_first() for c in cols]


def _partition_count(df: DataFrame) -> int:
    """The session's shuffle partition count, or a sane default when it is not a number."""
    setting = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return int(setting) if str(setting).isdigit() else 200


def _global_row_number(df: DataFrame, order: Sequence[Column], rank_col: str) -> DataFrame:
    """Exact 1-based position of every row in ``order`` without a single-task sort."""
    parts = _partition_count(df)
    numbered = (df.repartitionByRange(parts, *order)
                .sortWithinPartitions(*order)
                .withColumn("_row_id", F.monotonically_increasing_id())
                .withColumn("_part", F.shiftright("_row_id", _LOCAL_BITS))
                .withColumn("_local", F.col("_row_id").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    # Offsets and positions must come from one shuffle: a second one would
    # sample other range bounds.
    ensure_checkpoint_dir(df.sparkSession)
    numbered = numbered.checkpoint()
    # One row per partition: a bounded table, safe to broadcast.
    offsets = (numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
               .withColumn("_offset", F.coalesce(
                   F.sum("_rows").over(Window.orderBy("_part").rowsBetween(
                       Window.unboundedPreceding, -1)), F.lit(0)))
               .select("_part", "_offset"))
    ranked = numbered.join(F.broadcast(offsets), "_part")
    return (ranked.withColumn(rank_col, (F.col("_offset") + F.col("_local") + 1).cast("int"))
            .drop("_row_id", "_part", "_local", "_offset"))


def rank_duplicates(df: DataFrame, key: str, order_by: Sequence[Column],
                    rank_col: str = "dup_rank") -> DataFrame:
    """Number the copies of each ``key`` in ``order_by`` order, keeping every row.

    All NULL keys form one group, ranked without collecting it into one task.
    """
    keyed = df.filter(F.col(key).isNotNull()).withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key).orderBy(*order_by)))
    unkeyed = _global_row_number(df.filter(F.col(key).isNull()), order_by, rank_col)
    return keyed.unionByName(unkeyed)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row of each key group in ``order_by`` order.

    The ``row_number() == 1`` shape lets Spark apply a group limit before the
    shuffle, so a key with very many copies is reduced map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") == 1).drop("_pos")


def keep_first(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """Earliest row per ``key`` by ascending ``order_cols`` (NULL first)."""
    return first_per_key(df, [key], ascending(order_cols))


def order_arrival() -> list[Column]:
    """Duplicate ranking order of bronze orders: arrival, then payload."""
    return ascending([*ARRIVAL_ORDER, *ORDER_PAYLOAD])


def product_arrival() -> list[Column]:
    """Earliest-first order of bronze products: arrival, then attributes."""
    return ascending([*ARRIVAL_ORDER, *PRODUCT_PAYLOAD])


def product_latest() -> list[Column]:
    """Latest-first order of bronze products (NULL load day oldest), attributes ascending."""
    return [F.col("load_date").desc_nulls_last(),
            F.col("source_file_name").desc_nulls_last(),
            F.col("ingestion_timestamp").desc_nulls_last(),
            *ascending(PRODUCT_PAYLOAD)]
