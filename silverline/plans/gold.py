"""Silver to gold: sales marts, the sales fact, the date dimension and the
type-2 product dimension.

``build_gold`` is pure.  ``write_gold`` replaces only the ``order_date``
partitions present in the new marts and fact, overwrites the date and
current-product snapshots, and writes the next dimension state to a new
location (Parquet has no in-place update), so rerunning on the same input
leaves every table as it was.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.operators import marts
from silverline.operators import scd
from silverline.operators.curate import FACT_COLUMNS, fact_sales, require_not_null
from silverline.session import ensure_checkpoint_dir
from silverline.sinks.catalog import create_or_replace
from silverline.sinks.files import overwrite_partitions, overwrite_snapshot
from silverline.sources.tables import read_layer_if_exists, read_table_if_exists


def gold_base(curated: DataFrame) -> DataFrame:
    """Curated orders with key, date, quantity, price and amount present."""
    return require_not_null(curated)


@dataclass
class GoldResult:
    daily_product_sales: DataFrame
    category_sales: DataFrame
    fact_sales: DataFrame
    dim_date: DataFrame
    dim_product: DataFrame
    dim_product_current: DataFrame


def build_gold(curated: DataFrame, dim_state: DataFrame | None, run_id: str,
               as_of: dt.date, insert_new: bool = True) -> GoldResult:
    """Every gold output of a run over curated orders and the stored dimension.

    Without a stored dimension (a first load) every sold product opens one
    current version; otherwise the sold products are applied as the incoming
    rows of a type-2 update.
    """
    base = gold_base(curated)
    sold = marts.distinct_products(base)
    if dim_state is None:
        dim = scd.scd2_initial(sold, as_of)
    else:
        dim = scd.scd2_apply(scd.prepare_state(dim_state), sold, as_of, insert_new)
    return GoldResult(
        daily_product_sales=marts.daily_product_sales(base, run_id),
        category_sales=marts.category_sales(base, run_id),
        fact_sales=fact_sales(base),
        dim_date=marts.dim_date(base),
        dim_product=dim,
        dim_product_current=scd.scd2_current(dim),
    )


@dataclass
class GoldTargets:
    daily_product_sales: str
    category_sales: str
    fact_sales: str
    dim_date: str
    dim_product_current: str


def gold_targets(root: str) -> GoldTargets:
    root = root.rstrip("/")
    return GoldTargets(
        daily_product_sales=f"{root}/daily_product_sales",
        category_sales=f"{root}/category_sales",
        fact_sales=f"{root}/fact_sales",
        dim_date=f"{root}/dim_date",
        dim_product_current=f"{root}/dim_product",
    )


def write_gold(result: GoldResult, targets: GoldTargets, dim_state_target: str) -> None:
    """Write the gold tables; the full dimension state goes to ``dim_state_target``."""
    overwrite_partitions(result.daily_product_sales, targets.daily_product_sales, ["order_date"])
    overwrite_partitions(result.category_sales, targets.category_sales, ["order_date"])
    overwrite_partitions(result.fact_sales, targets.fact_sales, ["order_date"])
    overwrite_snapshot(result.dim_date, targets.dim_date)
    # The new state is written to its own location (never over the state it is
    # computed from) before the snapshot of its current rows, so the snapshot
    # is derived from stored, not recomputed, state; a rerun rewrites the same.
    result.dim_product.write.mode("overwrite").parquet(dim_state_target)
    state = result.dim_product.sparkSession.read.parquet(dim_state_target)
    overwrite_snapshot(scd.scd2_current(state), targets.dim_product_current)


# What tells two states of a date's orders apart.
_ORDER_STATE = ("order_id", "customer_id", "product_id", "product_name", "category", "brand",
                "order_timestamp", "quantity", "unit_price", "order_status")


def refresh_category_sales(base: DataFrame, target: str, run_id: str) -> None:
    """Bring the stored category mart up to date, writing only dates whose orders changed.

    Next to its measures, every mart row stores a fingerprint of all orders of
    its date (their number and two 64-bit hashes that don't depend on order).
    A date whose fingerprint is stored already is left alone; late orders and
    products that were only now catalogued change it.  The fingerprints come
    from the aggregate that makes the mart, so looking for changes reads the
    orders once and compares as many rows as the mart has.  Running it again
    changes nothing.  A date that loses all of its orders keeps its rows: new
    loads only add orders.
    """
    spark = base.sparkSession
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), *_ORDER_STATE)) for seed in (1, 2)]
    of_date = Window.partitionBy("order_date")
    mart = base.groupBy(*marts.CATEGORY_KEYS).agg(
        *marts.sales_measures(), hashes[0].alias("_h1"), hashes[1].alias("_h2"))
    mart = mart.withColumn("orders_state", F.concat_ws(
        ":", F.sum("total_orders").over(of_date), F.bit_xor("_h1").over(of_date),
        F.bit_xor("_h2").over(of_date))).drop("_h1", "_h2").withColumn("pipeline_run_id", F.lit(run_id))
    stored = read_layer_if_exists(spark, target, mart.schema)
    if stored is not None:
        same = stored.select("order_date", "orders_state").distinct()
        mart = mart.join(same, ["order_date", "orders_state"], "left_anti")
    # Settled before any partition that it was compared with is replaced.
    ensure_checkpoint_dir(spark)
    overwrite_partitions(mart.checkpoint(), target, ["order_date"])


def write_star_schema(spark: SparkSession, curated: DataFrame, run_id: str, as_of: dt.date,
                      root: str, database: str) -> None:
    """Write the gold tables below ``root`` and keep a copy of each in the catalog.

    The product dimension that the catalog holds is updated from the products
    sold; if there is none yet, it is created from them.  Every copy is replaced
    as a whole, so a rerun repeats no row.
    """
    result = build_gold(curated, read_table_if_exists(spark, f"{database}.dim_product"), run_id, as_of)
    targets, history = gold_targets(root), f"{root.rstrip('/')}/dim_product_history"
    write_gold(result, targets, history)
    copies = {"daily_product_sales": (result.daily_product_sales, targets.daily_product_sales),
              "category_sales": (result.category_sales, targets.category_sales),
              "fact_sales": (result.fact_sales, targets.fact_sales),
              "dim_date": (result.dim_date, targets.dim_date),
              "dim_product": (result.dim_product, history)}
    for name, (rows, path) in copies.items():
        written = spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
        create_or_replace(written, f"{database}.{name}")


def star_rows(spark: SparkSession, database: str) -> DataFrame:
    """Every sale with the attributes of its date and of its product's current version."""
    products = scd.scd2_current(spark.table(f"{database}.dim_product"))
    return (spark.table(f"{database}.fact_sales").join(spark.table(f"{database}.dim_date"), "order_date")
            .join(products, "product_id")
            .select(*FACT_COLUMNS, "year", "month", "quarter", *scd.TRACKED, "effective_date"))
