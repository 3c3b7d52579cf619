"""Quality rules: fixed limits first, then robust multivariate outliers.

Each text becomes a few statistics.  Per language and source, the minimum
covariance determinant estimate (the mean and covariance of the half of the
documents that lies closest together) says what is usual there, and documents
far from it by Mahalanobis distance are rejected, even if they are nearly half.  All of it is DataFrame
expressions and grouped aggregates over one narrow row per document.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.llm.exact import SPACES

#: Shares of a group's documents that the estimate can rest on: one half, or
#: more in a small group, where half of the documents span no covariance.
CORES = [0.5 + i / 20 for i in range(11)]
#: Least standard deviation of each transformed statistic, so that harmless
#: differences in a very uniform group are no outliers.
FLOORS = (0.5, 0.5, 0.1, 0.1)
#: A covariance has settled when its determinant falls by less than this share.
SETTLED = 0.01


def consistency(core: float) -> float:
    """Makes the covariance of the closest share ``core`` of normal 4-vectors fit all of them."""
    low, high = 0.0, 50.0  # half of the squared distance that the share lies within
    for _ in range(60):
        half = (low + high) / 2
        low, high = (half, high) if 1 - math.exp(-half) * (1 + half) < core else (low, half)
    return core / (1 - math.exp(-half) * (1 + half + half * half / 2))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Words are runs of characters other than ASCII white space.  n_dup_lines
    counts lines with a word that equal an earlier one; n_repeat_words counts
    the words inside 3-word windows found twice or more in the text.  A NULL
    text has none of anything; input columns of these names are replaced.
    """
    docs = docs.drop("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    names, body = docs.columns, F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    staged = docs.select(
        *names, F.array_remove(F.split(body, SPACES), "").alias("_words"), lines.alias("_lines"),
        F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
    count, word = F.size("_words"), lambda i: F.get("_words", i)
    windows = F.transform(
        F.when(count >= 3, F.sequence(F.lit(0), count - 3)).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(F.xxhash64(word(i), word(i + 1), word(i + 2)).alias("h"), i.alias("i")))
    staged = staged.select(
        *names, "n_symbols", count.cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(windows).alias("_windows"))
    near = lambda x, i: F.get("_windows", i)["h"].eqNullSafe(x["h"])
    again = F.filter("_windows", lambda x, i: near(x, i - 1) | near(x, i + 1))
    # Windows overlap: each adds only the words after the window before it.
    covered = F.aggregate(
        F.sort_array(F.transform(again, lambda x: x["i"])),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
        lambda seen, i: F.struct((seen["n"] + F.least(F.lit(3), i - seen["last"])).alias("n"),
                                 i.alias("last")),
        lambda seen: seen["n"])
    return staged.select(*names, "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         covered.alias("n_repeat_words"))


def _vector() -> list[Column]:
    """The statistics that are compared: none depends on the length of a text."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return [F.col("word_chars") / n, F.log1p(100 * F.col("n_symbols") / n),
            F.log1p(F.col("n_dup_lines")) / F.log1p(n), F.col("n_repeat_words") / n]


def _cholesky(size: int) -> dict[tuple[int, int], Column]:
    """The lower triangular factor of the covariance c00.."""
    factor: dict[tuple[int, int], Column] = {}
    for i in range(size):
        for j in range(i + 1):
            rest = reduce(lambda a, k: a - factor[i, k] * factor[j, k], range(j), F.col(f"c{j}{i}"))
            factor[i, j] = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / factor[j, j]
    return factor


def _distance(size: int) -> Column:
    """Squared Mahalanobis distance of x0.. from m0.. under the covariance c00.."""
    factor, solved = _cholesky(size), []
    for i in range(size):
        away = reduce(lambda a, k: a - factor[i, k] * solved[k], range(i), F.col(f"x{i}") - F.col(f"m{i}"))
        solved.append(away / factor[i, i])
    return reduce(lambda a, b: a + b, [z * z for z in solved])


def reject_outliers(stats: DataFrame, groups: tuple[str, ...] = ("lang", "source"),
                    passed: str = "passed", limit: float = 40.0) -> DataFrame:
    """Add distance (squared) and kept to rows with the columns of ``text_statistics``.

    Only rows with ``passed`` true shape the estimate or can be kept.  ``limit``
    is the greatest squared distance of a kept row.  NULL groups are a group of
    their own; a group of one or of equal rows keeps them.
    """
    groups = list(groups)
    width, pairs = len(FLOORS), [(i, j) for j in range(len(FLOORS)) for i in range(j + 1)]
    rows = stats.withColumns({f"x{i}": x.cast("double") for i, x in enumerate(_vector())}
                             | {f"_g{i}": F.coalesce(F.col(g).cast("string"), F.lit("\\0"))
                                for i, g in enumerate(groups)}).checkpoint()
    names, by = stats.columns, [f"_g{i}" for i in range(len(groups))]
    sound = rows.filter(F.col(passed))
    middle = sound.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        *(F.percentile_approx(f"x{i}", 0.5, 1000).alias(f"m{i}") for i in range(width)))
    # Half of the documents and half of one more than the statistics.
    core = F.least(F.round(10 * (width + 1) / F.col("_n")), F.lit(len(CORES) - 1)).cast("int")
    fit = middle.withColumns({f"c{i}{j}": F.lit(FLOORS[i] ** 2 if i == j else 0.0) for i, j in pairs}
                             | {"_core": core, "_least": F.lit(float("inf"))}).drop("_n").checkpoint()
    scale = F.get(F.array(*(F.lit(consistency(x)) for x in CORES)), F.col("_core"))
    spread = reduce(lambda a, b: a * b, [_cholesky(width)[i, i] ** 2 for i in range(width)])
    while True:
        away = sound.join(fit, by).select(*by, "_core", "_least", *(f"x{i}" for i in range(width)),
                                          _distance(width).alias("_d"))
        within = away.groupBy(*by).agg(F.percentile_approx("_d", CORES, 1000).alias("_within"))
        fit = away.join(within, by).filter(F.col("_d") <= F.get("_within", F.col("_core"))).groupBy(
            *by, "_core", "_least").agg(
            *(F.avg(f"x{i}").alias(f"m{i}") for i in range(width)),
            *(F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i, j in pairs))
        fit = fit.withColumns({f"c{i}{j}": scale * F.col(f"c{i}{j}") + (FLOORS[i] ** 2 if i == j else 0.0)
                               for i, j in pairs}).withColumn("_spread", spread)
        fit = fit.withColumn("_falls", F.col("_spread") < (1 - SETTLED) * F.col("_least")).withColumn(
            "_least", F.least("_least", "_spread")).drop("_spread").checkpoint()
        if fit.filter("_falls").isEmpty():
            break
        fit = fit.drop("_falls")
    return rows.join(fit, by, "left").select(
        *names, _distance(width).alias("distance"),
        (F.col(passed) & F.coalesce(_distance(width) <= limit, F.lit(True))).alias("kept"))
