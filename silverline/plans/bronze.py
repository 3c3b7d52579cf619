"""Raw files to bronze: read with a declared schema, add lineage and a load day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.operators.lineage import add_lineage, check_load_date_mode, with_load_date
from silverline.schemas import BRONZE_ORDER, BRONZE_PRODUCT, RAW_ORDER, RAW_PRODUCT
from silverline.sinks.files import ENTITIES, overwrite_table, write_bronze
from silverline.sources import landed

RAW_SCHEMAS = {"orders": RAW_ORDER, "products": RAW_PRODUCT}
BRONZE_SCHEMAS = {"orders": BRONZE_ORDER, "products": BRONZE_PRODUCT}


def check_entity(entity: str) -> str:
    if entity not in ENTITIES:
        raise ValueError(f"unknown entity {entity!r}; expected one of {ENTITIES}")
    return entity


def build_bronze(files: DataFrame, entity: str, run_id: str,
                 now: dt.datetime | Column | None = None,
                 load_date_mode: str = "FROM_PATH", load_date: dt.date | str | None = None,
                 file_type: str | None = None) -> DataFrame:
    """Bronze rows of ``entity`` from landed ``(file_path, content)`` rows.

    Only files whose path names the entity's folder are read.  Entity, file
    type and load-date mode are all checked before anything is planned.
    """
    check_entity(entity)
    check_load_date_mode(load_date_mode, load_date)
    if file_type is not None:
        landed.check_file_type(file_type)
    mine = files.filter(landed.entity_of("file_path") == F.lit(entity))
    rows = landed.read_raw(mine, file_type, RAW_SCHEMAS[entity])
    stamped = with_load_date(add_lineage(rows, run_id, now), load_date_mode, load_date, now)
    return stamped.select(*BRONZE_SCHEMAS[entity].fieldNames())


def write_bronze_tables(files: DataFrame, targets: dict[str, str], run_id: str,
                        now: dt.datetime | Column | None = None,
                        load_date_mode: str = "FROM_PATH",
                        load_date: dt.date | str | None = None,
                        rebuild: bool = False) -> dict[str, DataFrame]:
    """Write orders and products bronze; append, or replace with ``rebuild``.

    A file of an unknown type in either entity's folder fails the run before any write.
    """
    landed.check_extensions(files.filter(landed.entity_of("file_path").isNotNull()))
    out = {e: build_bronze(files, e, run_id, now, load_date_mode, load_date) for e in ENTITIES}
    for entity, rows in out.items():
        if rebuild:
            overwrite_table(rows, targets[entity], ["load_date"])
        else:
            write_bronze(rows, entity, targets)
    return out
