"""Connected components of a large graph of pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each linked node (a, b) is connected with: (node, root).

    Every step points the larger neighbours of a node, then its smaller ones
    and itself, at the least of them, which shrinks each component to a star
    in few steps.  Only pairs are kept; no component is gathered anywhere.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b")
    pairs = pairs.distinct().checkpoint()
    while not _stars(pairs):
        both = pairs.select(F.inline(F.array(F.struct("a", "b"), F.struct(
            F.col("b").alias("a"), F.col("a").alias("b")))))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        pairs = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = pairs.groupBy("a").agg(F.min("b").alias("m"))
        pairs = (pairs.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                 .filter("a != b").distinct().checkpoint())
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _stars(pairs: DataFrame) -> bool:
    """Whether each node points at one other that points nowhere."""
    ends = pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("out")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("out")))))
    uses = ends.groupBy("node").agg(F.sum("out").alias("out"), F.min("out").alias("least"))
    return uses.filter("out > 1 OR out = 1 AND least = 0").isEmpty()
