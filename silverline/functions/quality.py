"""Data-quality score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dq_score(valid: Column, raw: Column) -> Column:
    """100 * valid / raw rounded half-up to two decimals, 0.0 when raw is 0.

    Computed in exact integer arithmetic as
    floor((20000 * valid + raw) / (2 * raw)) / 100, so ties round up and large
    counts lose no precision.
    """
    num = F.lit(20000) * valid.cast("long") + raw.cast("long")
    den = F.lit(2) * raw.cast("long")
    whole = (num - F.pmod(num, den)).cast("decimal(38,0)") / den.cast("decimal(38,0)")
    score = whole.cast("long").cast("double") / F.lit(100.0)
    return F.when(raw > 0, score).otherwise(F.lit(0.0))
