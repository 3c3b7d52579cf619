"""Ingestion jobs over the ``landed_files`` table (one row per landed raw file)."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.jobs import defaults
from silverline.operators.lineage import add_lineage as add_lineage_op
from silverline.operators.lineage import check_load_date_mode, with_load_date
from silverline.plans import bronze, gold, silver
from silverline.schemas import BRONZE_ORDER, RAW_ORDER
from silverline.session import work_dir
from silverline.sources import landed
from silverline.sources.discovery import discover_fields
from silverline.sources.tables import read_layer, read_table

LANDED = "landed_files"
FULL_RUN_ID = "run_full"


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDED).select("file_path", "content")


def _order_files(spark: SparkSession, tables_dir: str, ext: str | None = None) -> DataFrame:
    files = _landed(spark, tables_dir).filter(landed.entity_of("file_path") == "orders")
    if ext is not None:
        files = files.filter(landed.extension("file_path") == ext)
    return files


def read_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed order JSON files read line by line, unparseable lines kept."""
    return landed.read_json_lines(_order_files(spark, tables_dir, "json"))


def read_json_multiline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed order JSON files each read whole as one JSON value."""
    return landed.read_json_multiline(_order_files(spark, tables_dir, "json"))


def read_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed order CSV files with a header row."""
    return landed.read_csv(_order_files(spark, tables_dir, "csv"))


def read_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed order files read by their own type, with the whole-file JSON fallback."""
    files = _order_files(spark, tables_dir)
    landed.check_extensions(files)
    return landed.read_raw(files)


def discover_raw_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields and value types that landed files hold, with how many records and files."""
    return discover_fields(_landed(spark, tables_dir))


def add_lineage(spark: SparkSession, tables_dir: str, run_id: str = defaults.RUN_ID,
                now: dt.datetime = defaults.NOW) -> DataFrame:
    """Landed order records stamped with file name, ingestion time and run id."""
    rows = add_lineage_op(read_raw(spark, tables_dir), run_id, now)
    return rows.select(*RAW_ORDER.fieldNames(), "source_file_name", "ingestion_timestamp",
                       "pipeline_run_id")


def _load_dates(spark: SparkSession, tables_dir: str, mode: str,
                value: dt.date | str | None = None,
                now: dt.datetime | None = None) -> DataFrame:
    check_load_date_mode(mode, value)
    files = _landed(spark, tables_dir).select("file_path")
    return with_load_date(files, mode, value, now).select("file_path", "load_date")


def load_date_from_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed file's load day from its load_date=YYYY-MM-DD folder."""
    return _load_dates(spark, tables_dir, "FROM_PATH")


def load_date_static(spark: SparkSession, tables_dir: str,
                     value: dt.date | str | None = dt.date(2024, 6, 1)) -> DataFrame:
    """Every landed file with one given load day."""
    return _load_dates(spark, tables_dir, "STATIC", value)


def load_date_current(spark: SparkSession, tables_dir: str,
                      now: dt.datetime = defaults.NOW, mode: str = "CURRENT_DATE") -> DataFrame:
    """Every landed file with the run's UTC date."""
    return _load_dates(spark, tables_dir, mode, None, now)


def raw_to_bronze(spark: SparkSession, tables_dir: str, run_id: str = defaults.RUN_ID,
                  now: dt.datetime = defaults.NOW, load_date_mode: str = "FROM_PATH",
                  output_dir: str | None = None) -> DataFrame:
    """Landed order and product files appended to bronze; returns the order rows."""
    root = (output_dir or work_dir(spark, "bronze")).rstrip("/")
    targets = {"orders": f"{root}/orders", "products": f"{root}/products"}
    bronze.write_bronze_tables(_landed(spark, tables_dir), targets, run_id, now,
                               load_date_mode)
    return read_layer(spark, targets["orders"], BRONZE_ORDER).select(*BRONZE_ORDER.fieldNames())


def _refresh_silver(spark: SparkSession, tables_dir: str, root: str, run_id: str,
                    now: dt.datetime) -> DataFrame:
    """Rebuild bronze and silver below ``root`` from all landed files; the curated orders."""
    targets = {"orders": f"{root}/bronze/orders", "products": f"{root}/bronze/products"}
    bronze.write_bronze_tables(_landed(spark, tables_dir), targets, run_id, now,
                               rebuild=True)
    orders = read_layer(spark, targets["orders"], bronze.BRONZE_SCHEMAS["orders"])
    products = read_layer(spark, targets["products"], bronze.BRONZE_SCHEMAS["products"])
    targets = silver.silver_targets(f"{root}/silver")
    result = silver.write_silver(orders, products, run_id, now, targets, rebuild=True)
    return spark.read.schema(result.curated.schema).parquet(targets.curated)


def files_to_gold(spark: SparkSession, tables_dir: str, run_id: str = FULL_RUN_ID,
                  now: dt.datetime = defaults.NOW, output_dir: str | None = None) -> DataFrame:
    """Landed files through bronze, silver and gold in one refresh.

    Every table is rebuilt from all landed files, so running the refresh twice
    leaves every table as it was.  Returns the daily category mart.
    """
    root = (output_dir or work_dir(spark, "files-to-gold")).rstrip("/")
    curated = _refresh_silver(spark, tables_dir, root, run_id, now)
    # No stored dimension: like every table, it is rebuilt from all orders.
    tables = gold.build_gold(curated, None, run_id, now.date())
    gold.write_gold(tables, gold.gold_targets(f"{root}/gold"), f"{root}/gold/dim_product_history")
    mart = tables.category_sales
    return mart.select("order_date", "category", "total_orders", "total_quantity",
                       "total_sales", F.col("pipeline_run_id"))


def files_to_star_schema(spark: SparkSession, tables_dir: str, run_id: str = defaults.RUN_ID,
                         now: dt.datetime = defaults.NOW, as_of: dt.date = defaults.AS_OF,
                         output_dir: str | None = None, database: str | None = None) -> DataFrame:
    """Landed files to a star schema, as files and as catalog tables of ``database``.

    Facts, dates and marts are rebuilt from all landed files.  The product
    dimension is created on the first run and updated on later ones.  Without a
    ``database`` the run makes one of its own.  Returns every sale with its date
    and product attributes.
    """
    root = (output_dir or work_dir(spark, "star-schema")).rstrip("/")
    database = database or f"star_schema_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/catalog'")
    curated = _refresh_silver(spark, tables_dir, root, run_id, now)
    gold.write_star_schema(spark, curated, run_id, as_of, f"{root}/gold", database)
    return gold.star_rows(spark, database)
