"""Lineage for rows read from files: file name, ingestion time, run id, load day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.functions.text import base_name
from silverline.functions.time import utc_date

LOAD_DATE_MODES = ("FROM_PATH", "STATIC", "CURRENT_DATE")
# A load day folder in a path, as written by the landing zone.
LOAD_DATE_PATTERN = r"load_date=([0-9]{4}-[0-9]{2}-[0-9]{2})"


def _ts(now: dt.datetime | Column | None) -> Column:
    if now is None:
        return F.current_timestamp()
    return now if isinstance(now, Column) else F.lit(now).cast("timestamp")


def add_lineage(df: DataFrame, run_id: str, now: dt.datetime | Column | None = None,
                path_col: str = "file_path") -> DataFrame:
    """File base name, ingestion time and run id for every row."""
    return df.withColumns({
        "source_file_name": base_name(path_col),
        "ingestion_timestamp": _ts(now),
        "pipeline_run_id": F.lit(run_id),
    })


def check_load_date_mode(mode: str, value: dt.date | str | None = None) -> str:
    """Validate a load-date mode (and the value STATIC needs) before any work."""
    if mode not in LOAD_DATE_MODES:
        raise ValueError(f"unknown load date mode {mode!r}; expected one of {LOAD_DATE_MODES}")
    if mode == "STATIC" and (value is None or str(value).strip() == ""):
        raise ValueError("load date mode STATIC needs a load date value")
    return mode


def load_date_column(mode: str, value: dt.date | str | None = None,
                     now: dt.datetime | Column | None = None,
                     path_col: str = "file_path") -> Column:
    """The load day by mode: from the file path, a given date, or the run's date."""
    check_load_date_mode(mode, value)
    if mode == "FROM_PATH":
        found = F.regexp_extract(F.col(path_col), LOAD_DATE_PATTERN, 1)
        return F.try_to_date(F.when(found != "", found), "yyyy-MM-dd")
    if mode == "STATIC":
        day = value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value).strip())
        return F.lit(day)
    return utc_date(_ts(now))


def with_load_date(df: DataFrame, mode: str, value: dt.date | str | None = None,
                   now: dt.datetime | Column | None = None,
                   path_col: str = "file_path") -> DataFrame:
    """Add ``load_date`` by mode; an unknown mode or a missing STATIC value is an error."""
    return df.withColumn("load_date", load_date_column(mode, value, now, path_col))
