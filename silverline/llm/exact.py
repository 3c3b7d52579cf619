"""Exact duplicates by progressive refinement.

Documents are grouped by length, then by a hash of their first characters, and
only those that still share a group are read whole and compared by a full
hash.  Groups are never gathered: each step counts with map-side aggregation
and joins the few keys that repeat back to narrow rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space, which separates words.
SPACES = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     prefix: int = 200) -> DataFrame:
    """The documents that equal another: key, keep_id, group_size and text_sha256.

    Texts are equal when identical after white space is normalised; NULL
    counts as empty.  keep_id is the smallest key of the group, NULL keys
    aside.  group_size counts rows; rows equal in key and text are returned
    once.  Documents without an equal are left out; no rows give no rows.
    """
    rows = docs.select(F.col(key).alias("_id"), normalised(F.col(text)).alias("_body"))
    narrow = rows.select("_id", F.length("_body").alias("_length"),
                         F.xxhash64(F.substring("_body", 1, prefix)).alias("_start")).checkpoint()
    alike = narrow.join(_repeated(narrow, "_length"), "_length", "left_semi")
    alike = alike.join(_repeated(alike, "_length", "_start"), ["_length", "_start"], "left_semi")
    alike = alike.select(F.col("_id").alias("_alike")).distinct()
    hashed = (rows.join(alike, F.col("_id").eqNullSafe(F.col("_alike")), "left_semi")
              .select("_id", F.sha2("_body", 256).alias("text_sha256")).checkpoint())
    groups = (hashed.groupBy("text_sha256")
              .agg(F.min("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .filter("group_size > 1"))
    return (hashed.distinct().join(groups, "text_sha256")
            .select(F.col("_id").alias(key), "keep_id", "group_size", "text_sha256"))


def _repeated(rows: DataFrame, *columns: str) -> DataFrame:
    return (rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
            .select(*columns))


def mark_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    whole: bool = True) -> DataFrame:
    """Add text_sha256, keep_id, group_size and kept to every document.

    Of equal texts the row with the smallest key is kept; rows equal in key and
    text share their fate.  ``whole=False`` leaves the text out of the result,
    and so out of the shuffle.  Input columns of the new names are replaced.
    """
    docs = docs.drop("text_sha256", "keep_id", "group_size", "kept")
    groups = exact_duplicates(docs, key, text).withColumnsRenamed({key: "_id", "text_sha256": "_hash"})
    docs = docs.withColumn("text_sha256", F.sha2(normalised(F.col(text)), 256))
    docs = docs if whole else docs.drop(text)
    names = docs.columns
    joined = docs.join(groups, (F.col("text_sha256") == F.col("_hash"))
                       & F.col(key).eqNullSafe(F.col("_id")), "left")
    keep = F.coalesce("keep_id", key)
    return joined.select(*names, keep.alias("keep_id"),
                         F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                         keep.eqNullSafe(F.col(key)).alias("kept"))
