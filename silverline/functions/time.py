"""Time helpers that give the same answer under any session time zone.

Stored timestamps are instants; the dates and run ids derived from them are
defined in UTC.  ``to_utc_timestamp(ts, current_timezone())`` shifts an instant
so that rendering it in the session zone shows its UTC wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted order time layout: two-digit fields, space separated.
ORDER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Layout of run ids: run_ + UTC time with six microsecond digits.
RUN_ID_TIME_FORMAT = "yyyyMMdd_HHmmss_SSSSSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _utc_wall_clock(ts: Column) -> Column:
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(_utc_wall_clock(_col(ts)))


def format_utc(ts: Column | str, fmt: str) -> Column:
    """Render a timestamp's UTC wall clock with a datetime pattern."""
    return F.date_format(_utc_wall_clock(_col(ts)), fmt)


def run_id_from_time(ts: Column | str) -> Column:
    """Run id 'run_' + UTC time as yyyyMMdd_HHmmss_ffffff."""
    return F.concat(F.lit("run_"), format_utc(ts, RUN_ID_TIME_FORMAT))


def strict_timestamp(c: Column | str, fmt: str = ORDER_TIME_FORMAT) -> Column:
    """Parse text as a UTC time in exactly ``fmt``; anything else is NULL, never an error."""
    # The parser also takes signed years of any length, which are longer.
    text = F.when(F.length(_col(c)) == len(fmt), _col(c))
    parsed = F.try_to_timestamp(text, F.lit(fmt))
    return F.from_utc_timestamp(parsed, F.current_timezone())
