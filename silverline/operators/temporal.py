"""Lookups of the version of a record that was in force on a given day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.operators.enrich import UNKNOWN


def join_as_of(facts: DataFrame, versions: DataFrame, key: str, day: str, attrs: Sequence[str],
               start: str = "effective_date", end: str = "end_date",
               default: str = UNKNOWN) -> DataFrame:
    """Add ``attrs`` of the version of ``key`` with ``start <= day < end``.

    Facts without such a version get ``default``.  The periods of one key must
    not overlap, so every fact is returned once.  It is an equality join on the
    key with the period as a further condition: a key with very many facts can
    be split over tasks, and no fact meets the versions of another key.
    """
    periods = versions.select(F.col(key).alias("_key"), F.col(start).alias("_start"),
                              F.col(end).alias("_end"), *[F.col(a).alias(f"_as_of_{a}") for a in attrs])
    in_force = (F.col(key) == F.col("_key")) & (F.col(day) >= F.col("_start")) & (F.col(day) < F.col("_end"))
    return facts.join(periods, in_force, "left").select(
        *[c for c in facts.columns if c not in attrs],
        *[F.when(F.col("_key").isNull(), F.lit(default)).otherwise(F.col(f"_as_of_{a}")).alias(a)
          for a in attrs])
