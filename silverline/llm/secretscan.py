"""Scan every version of every text for secrets, each distinct content once.

Texts are addressed by their content.  A ledger remembers which rules have seen
which content, so a run reads a text for secrets only if it is new or a rule
has changed since, and copies under any number of paths cost one scan.  What is
found is joined back to every row that holds the content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: the pattern, and how long ``group`` of a match must be.

    Matches are the leftmost ones that do not overlap; too short ones are then
    dropped.  Only A-Z and a-z count as cases of a letter.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        """Changes with whatever changes what the rule finds."""
        return sha256(repr(self).encode()).hexdigest()[:16]


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY-----"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_password", r"[a-z][a-z0-9+.-]{1,20}://[^\s:/@]{1,100}:[^\s:/@]{1,100}@"),
    Rule("service_token", r"(?:gh[opsur]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}"
                          r"|sk_live_[A-Za-z0-9]{16,})"),
)

_SPANS = "array<struct<rule: string, kind: string, start: int, end: int>>"
_LEDGER = f"blob binary, rules array<string>, n_found int, spans {_SPANS}"


def find_secrets(text: str, rules: tuple[Rule, ...] = RULES) -> list[tuple[str, str, int, int]]:
    """Rule version, kind, start and end (exclusive, in code points) of every match."""
    return [(rule.version, rule.kind, *match.span()) for rule in rules
            for match in re.finditer(rule.pattern, text, re.ASCII)
            if len(match[rule.group]) >= rule.least]


def _scan(rules: tuple[Rule, ...]):
    """Scan texts with the rules that each row names."""
    by_version = {rule.version: rule for rule in rules}
    kind = pa.struct([("rule", pa.string()), ("kind", pa.string()),
                      ("start", pa.int32()), ("end", pa.int32())])
    names = ["rule", "kind", "start", "end"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(names, x)) for x in
                      find_secrets(text.as_py(), tuple(by_version[v] for v in todo))]
                     for text, todo in zip(batch.column("text"), batch.column("rules").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("blob"), batch.column("rules"),
                 pa.array([len(x) for x in found], pa.int32()), pa.array(found, pa.list_(kind))],
                ["blob", "rules", "n_found", "spans"])

    return scan


def scan_versions(versions: DataFrame, ledger: str, text: str = "text", key: str = "doc_id",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Bring the ledger up to date and give every row the secrets that its text holds.

    ``ledger`` is a folder on shared storage; the first run makes it.  ``key``
    spreads the work: of rows with one content, those with the smallest key are
    scanned, so it should differ between copies.  The result has every input
    row, repeated ones too, without its text but with ``blob`` (SHA-256 of the
    UTF-8 text) and ``spans`` (rule, kind, start, end), in order of start and
    then of ``rules``; an array without elements if there are none.  A NULL text
    counts as empty.  Texts are scanned whole, whatever their length.  Input
    columns named ``blob`` or ``spans`` are replaced.  No rows give no rows.

    A run that dies before its ledger rows are committed is simply repeated.
    """
    spark = versions.sparkSession
    rows = versions.drop("blob", "spans").withColumn(text, F.coalesce(text, F.lit("")))
    rows = rows.withColumn("blob", F.unhex(F.sha2(text, 256)))
    spark.createDataFrame([], _LEDGER).write.mode("append").parquet(ledger)
    wanted = F.array(*(F.lit(rule.version) for rule in rules))

    seen = spark.read.schema(_LEDGER).parquet(ledger).groupBy("blob").agg(
        F.flatten(F.collect_set("rules")).alias("_seen"))
    missing = F.array_except(wanted, F.coalesce("_seen", F.array().cast("array<string>")))
    unseen = (rows.groupBy("blob").agg(F.min(key).alias("_key")).join(seen, "blob", "left")
              .select("blob", "_key", missing.alias("rules")).filter(F.size("rules") > 0))
    texts = rows.select("blob", F.col(key).alias("_key"), F.col(text).alias("text"))
    same = [texts["blob"] == unseen["blob"], texts["_key"].eqNullSafe(unseen["_key"])]
    (texts.join(unseen, same).select(texts["blob"], "rules", "text").mapInArrow(_scan(rules), _LEDGER)
     .write.mode("append").parquet(ledger))

    place = F.array_position(F.array(*(F.lit(rule.kind) for rule in rules)), F.col("span.kind"))
    found = (spark.read.schema(_LEDGER).parquet(ledger).filter("n_found > 0")
             .select("blob", F.explode("spans").alias("span"))
             .filter(F.array_contains(wanted, F.col("span.rule")))
             .groupBy("blob").agg(F.sort_array(F.collect_set(F.struct(
                 F.col("span.start").alias("start"), place.alias("place"), "span"))).alias("_found")))
    # Written first, so that a content that very many rows share can be split in the join.
    found = found.select("blob", F.transform("_found", lambda x: x["span"]).alias("spans")).checkpoint()
    return (rows.drop(text).join(found, "blob", "left")
            .withColumn("spans", F.coalesce("spans", F.array().cast(_SPANS))))


def written(spans: str | Column, *kinds: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined; only those of ``kinds`` if any are given."""
    spans = F.col(spans) if isinstance(spans, str) else spans
    if kinds:
        spans = F.filter(spans, lambda x: x["kind"].isin(*kinds))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
