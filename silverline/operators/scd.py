"""Type-2 (versioned) product dimension.

A version is (attributes, effective_date, end_date, is_current).  Parquet
tables cannot be updated in place, so every operation computes the next state
as a DataFrame from the old state, in one plan, and callers write it to a new
location.  Updates are set-based: the state and the incoming rows are brought
together by one shuffle on the product id and every per-key decision is a
window function over that partitioning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.operators.dedup import ascending, first_per_key, product_latest

KEY = "product_id"
TRACKED = ("product_name", "category", "brand")
OPEN_END = dt.date(9999, 12, 31)
DIMENSION_COLUMNS = (KEY, *TRACKED, "effective_date", "end_date", "is_current")


def _same(left: str, right: str, attrs: Sequence[str] = TRACKED) -> Column:
    """NULL-safe equality of every tracked attribute of two column prefixes."""
    cond = F.lit(True)
    for a in attrs:
        cond = cond & F.col(f"{left}{a}").eqNullSafe(F.col(f"{right}{a}"))
    return cond


def prepare_state(stored: DataFrame) -> DataFrame:
    """A stored dimension with ``end_date`` as a date and exact duplicate rows once."""
    end = stored["end_date"]
    if dict(stored.dtypes)["end_date"] == "string":
        end = F.try_to_date(end, "yyyy-MM-dd")
    return stored.select(KEY, *TRACKED, "effective_date", end.alias("end_date"),
                         "is_current").dropDuplicates()


def latest_incoming(products: DataFrame) -> DataFrame:
    """One incoming row per product: the latest by load day (NULL oldest), file, time."""
    return first_per_key(products, [KEY], product_latest()).select(KEY, *TRACKED)


def detect_changes(incoming: DataFrame, state: DataFrame) -> DataFrame:
    """Pairs of an incoming row and a current version of its key that differ."""
    new = incoming.select(KEY, *[F.col(a).alias(f"new_{a}") for a in TRACKED])
    old = state.filter(F.col("is_current")).select(
        KEY, *[F.col(a).alias(f"old_{a}") for a in TRACKED],
        F.col("effective_date").alias("old_effective_date"))
    return new.join(old, KEY, "inner").filter(~_same("new_", "old_")).select(
        KEY, *[f"new_{a}" for a in TRACKED], *[f"old_{a}" for a in TRACKED],
        "old_effective_date")


def changed_keys(changes: DataFrame) -> DataFrame:
    """Distinct ids whose current version must close (never collected)."""
    return changes.select(KEY).distinct()


def scd2_initial(products: DataFrame, as_of: dt.date) -> DataFrame:
    """First load: every product opens one current version at ``as_of``."""
    return products.select(
        KEY, *TRACKED, F.lit(as_of).alias("effective_date"),
        F.lit(OPEN_END).alias("end_date"), F.lit(True).alias("is_current"))


def scd2_expire(state: DataFrame, keys: DataFrame, as_of: dt.date) -> DataFrame:
    """Close the current version of every key in ``keys`` at ``as_of``; keep all rows."""
    flagged = state.join(keys.select(KEY).distinct().withColumn("_changed", F.lit(True)),
                         KEY, "left")
    close = F.col("is_current") & F.coalesce(F.col("_changed"), F.lit(False))
    return flagged.select(
        KEY, *TRACKED, "effective_date",
        F.when(close, F.lit(as_of)).otherwise(F.col("end_date")).alias("end_date"),
        F.when(close, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"))


def scd2_apply(state: DataFrame, incoming: DataFrame, as_of: dt.date,
               insert_new: bool = True) -> DataFrame:
    """The next dimension state after applying one incoming row per key.

    A key changes when its incoming attributes differ (NULL-safe) from any of
    its current versions: all its current versions close at ``as_of`` and one
    opens with the incoming attributes.  A key with several current versions
    and no change keeps only its latest-effective one current.  Keys without a
    current version open one when ``insert_new``.  History is kept.  Applying
    the same incoming rows again changes nothing.
    """
    stored = state.select(*DIMENSION_COLUMNS, F.lit(False).alias("_incoming"))
    new = incoming.select(
        KEY, *TRACKED, F.lit(None).cast("date").alias("effective_date"),
        F.lit(None).cast("date").alias("end_date"), F.lit(None).cast("boolean").alias("is_current"),
        F.lit(True).alias("_incoming"))
    rows = stored.unionByName(new)

    by_key = Window.partitionBy(KEY)
    incoming_attrs = F.max(F.when(F.col("_incoming"), F.struct(*TRACKED))).over(by_key)
    rows = rows.withColumn("_in", incoming_attrs)
    is_current = F.coalesce(F.col("is_current"), F.lit(False))
    differs = F.col("_in").isNotNull() & ~_same("", "_in.")
    rows = rows.withColumns({
        "_changed": F.max((is_current & differs).cast("int")).over(by_key) == 1,
        "_has_current": F.max(is_current.cast("int")).over(by_key) == 1,
        "_pos": F.row_number().over(by_key.orderBy(
            F.col("is_current").desc_nulls_last(), F.col("effective_date").desc_nulls_last(),
            *ascending(TRACKED))),
    })
    close = ~F.col("_incoming") & is_current & (F.col("_changed") | (F.col("_pos") > 1))
    open_new = F.col("_incoming") & (
        F.col("_changed") | (~F.col("_has_current") & F.lit(bool(insert_new))))
    return rows.filter(~F.col("_incoming") | open_new).select(
        KEY, *TRACKED,
        F.when(F.col("_incoming"), F.lit(as_of)).otherwise(F.col("effective_date"))
        .alias("effective_date"),
        F.when(F.col("_incoming"), F.lit(OPEN_END))
        .when(close, F.lit(as_of)).otherwise(F.col("end_date")).alias("end_date"),
        F.when(F.col("_incoming"), F.lit(True))
        .when(close, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )


def scd2_current(dim: DataFrame) -> DataFrame:
    """The current-version snapshot: one row per key with its effective date."""
    return dim.filter(F.col("is_current")).select(KEY, *TRACKED, "effective_date")


def scd2_replay(products: DataFrame, load_col: str = "load_date") -> DataFrame:
    """Final history after applying every load in date order to an empty dimension.

    Applying loads one by one opens a version exactly where a key's attributes
    differ from its previous load, and closes it at the next such change.  That
    is computed for all loads at once: reduce to one row per key and load, keep
    the change points (a lag over the key's loads), and end each version at the
    next change point (a lead).  Rows without a load day are not applied.
    """
    rows = products.filter(F.col(load_col).isNotNull())
    per_load = first_per_key(rows, [KEY, load_col], [
        F.col("source_file_name").desc_nulls_last(),
        F.col("ingestion_timestamp").desc_nulls_last(), *ascending(TRACKED)])
    history = Window.partitionBy(KEY).orderBy(load_col)
    per_load = per_load.select(
        KEY, *TRACKED, load_col,
        F.lag(F.struct(*TRACKED)).over(history).alias("_prev"))
    starts = per_load.filter(F.col("_prev").isNull() | ~_same("", "_prev."))
    next_start = F.lead(load_col).over(history)
    return starts.select(
        KEY, *TRACKED, F.col(load_col).alias("effective_date"),
        F.coalesce(next_start, F.lit(OPEN_END)).alias("end_date"),
        next_start.isNull().alias("is_current"))


def dimension_integrity(stored: DataFrame) -> DataFrame:
    """Keys of a stored dimension that break its laws, with what is wrong.

    Per product id: ``versions`` (distinct rows), ``copies`` (rows stored more
    than once), ``current_versions`` (must be 1), ``overlaps`` (versions whose
    validity runs past the next version's start) and ``inverted`` (versions
    ending before they start).  Only keys with a problem are returned.  One
    shuffle on the key; the overlap check is a lead over each key's versions.
    """
    state = prepare_state(stored)
    counted = stored.groupBy(*stored.columns).agg(F.count(F.lit(1)).alias("_n"))
    copies = counted.groupBy(KEY).agg(F.sum(F.col("_n") - 1).cast("long").alias("copies"))
    by_start = Window.partitionBy(KEY).orderBy(
        F.col("effective_date").asc_nulls_first(), F.col("end_date").asc_nulls_first())
    nxt = F.lead("effective_date").over(by_start)
    checks = state.select(
        KEY, F.col("is_current"),
        (nxt.isNotNull() & (F.col("end_date") > nxt)).alias("_overlap"),
        (F.col("end_date") < F.col("effective_date")).alias("_inverted"))
    per_key = checks.groupBy(KEY).agg(
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.count_if(F.col("is_current")).cast("long").alias("current_versions"),
        F.count_if(F.col("_overlap")).cast("long").alias("overlaps"),
        F.count_if(F.col("_inverted")).cast("long").alias("inverted"))
    out = per_key.join(copies, KEY, "left").select(
        KEY, "versions", F.coalesce("copies", F.lit(0)).cast("long").alias("copies"),
        "current_versions", "overlaps", "inverted")
    return out.filter((F.col("current_versions") != 1) | (F.col("overlaps") > 0)
                      | (F.col("inverted") > 0) | (F.col("copies") > 0))
