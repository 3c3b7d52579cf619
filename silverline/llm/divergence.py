"""How far the sources of a language differ in their use of words.

A first pass counts in how many documents of a language each term occurs and
keeps the frequent ones, exactly.  These get slots by minimal perfect hashing,
in small shards that workers can look up without a table of all strings.  A
second pass over the texts adds up occurrences in dense arrays, one per source,
and each shard then compares its terms between all sources of its language.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.llm.textarrays import mixed
from silverline.session import work_dir

#: Terms are runs of ASCII letters and all characters beyond ASCII, in lower case (ASCII only).
_FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32
                for c in range(256))
#: Terms per shard, about; distinct terms that a task counts before it passes them on.
SHARD_TERMS, BUFFERED = 1024, 200_000
#: Bytes of terms that are broadcast at once; a larger vocabulary takes more passes.
BROADCAST_BYTES = 32 << 20


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(_FOLDED).split()


def hashes(keys: list[bytes]) -> np.ndarray:
    """Three independent 63-bit hashes of every key: for its shard, bucket and slot."""
    digests = b"".join(blake2b(key, digest_size=24).digest() for key in keys)
    return (np.frombuffer(digests, "<u8").reshape(-1, 3) >> np.uint64(1)).astype(np.int64)


def _slots(spread: np.ndarray, pilot: np.ndarray | int, n: np.ndarray | int) -> np.ndarray:
    return (mixed((spread + pilot * (1 << 40)).astype(np.uint64)) >> np.uint64(1)).astype(np.int64) % n


def perfect_hash(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A pilot for each of ``len(keys)`` buckets, and the slot that each key gets.

    Buckets of several keys try pilots until all their slots are free; then the
    pilot of a bucket with one key names a free slot itself, as ``-1 - slot``.
    """
    n, found = len(keys), hashes(keys)
    bucket, spread = found[:, 1] % max(n, 1), found[:, 2]
    order, sizes = np.argsort(bucket, kind="stable"), np.bincount(bucket, minlength=n)
    starts = np.cumsum(sizes) - sizes
    free, pilots, slots = np.ones(n, bool), np.zeros(n, np.int64), np.zeros(n, np.int64)
    for b in np.argsort(-sizes, kind="stable")[:np.count_nonzero(sizes > 1)]:
        own, pilot = order[starts[b]:starts[b] + sizes[b]], 0
        while True:
            tried = _slots(spread[own], pilot, n)
            if free[tried].all() and len(set(tried.tolist())) == len(own):
                break
            pilot += 1
        free[tried], pilots[b], slots[own] = False, pilot, tried
    alone = np.flatnonzero(sizes == 1)
    slots[order[starts[alone]]] = np.flatnonzero(free)
    pilots[alone] = -1 - np.flatnonzero(free)
    return pilots, slots


class Lookup:
    """Slots of the terms of one language, for the shards that are at hand."""

    def __init__(self, shards: int, tables: list[tuple[int, np.ndarray, list[bytes]]]):
        self.sizes, self.first = np.zeros(shards, np.int64), np.zeros(shards, np.int64)
        self.keys = [key for _, _, keys in tables for key in keys]
        self.pilots = np.concatenate([pilots for _, pilots, _ in tables])
        start = 0
        for shard, pilots, _ in tables:
            self.sizes[shard], self.first[shard] = len(pilots), start
            start += len(pilots)

    def find(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Which keys have a slot here, by comparison with the stored key, and the slots."""
        found = hashes(keys)
        shard = found[:, 0] % len(self.sizes)
        there = np.flatnonzero(self.sizes[shard])
        size, first = self.sizes[shard[there]], self.first[shard[there]]
        pilot = self.pilots[first + found[there, 1] % size]
        slot = first + np.where(pilot < 0, -1 - pilot, _slots(found[there, 2], np.maximum(pilot, 0), size))
        same = np.array([self.keys[s] == keys[i] for i, s in zip(there, slot)], bool)
        return there[same], slot[same]


def _frequent(docs: DataFrame, least: int) -> DataFrame:
    """The terms in at least ``least`` documents of their language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = defaultdict(Counter)

        def passed_on() -> Iterator[pa.RecordBatch]:
            for lang, counts in seen.items():
                keys = list(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(keys), pa.string()), pa.array(keys, pa.binary()),
                     pa.array(hashes(keys)[:, 0]), pa.array(list(counts.values()), pa.int64())],
                    ["lang", "term", "hash", "n"])
            seen.clear()

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                seen[lang].update(set(terms(text)))
                if len(seen[lang]) > BUFFERED:
                    yield from passed_on()
            if sum(map(len, seen.values())) > BUFFERED:
                yield from passed_on()
        yield from passed_on()

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, term binary, hash long, n long")
    return counted.groupBy("lang", "term", "hash").agg(F.sum("n").alias("n")).filter(
        F.col("n") >= least).select("lang", "term", "hash")


def _shards(frequent: DataFrame) -> DataFrame:
    """One perfect hash per shard: lang, shards (of that language), shard, pilots and keys by slot."""
    sizes = frequent.groupBy("lang").agg(F.ceil(F.count("*") / SHARD_TERMS).alias("shards"))

    def build(table: pa.Table) -> pa.Table:
        keys = table["term"].to_pylist()
        pilots, slots = perfect_hash(keys)
        ordered = [keys[i] for i in np.argsort(slots)]
        return pa.table({"lang": table["lang"][:1], "shards": table["shards"][:1], "shard": table["shard"][:1],
                         "pilots": pa.array([pilots.tolist()], pa.list_(pa.int64())),
                         "keys": pa.array([ordered], pa.list_(pa.binary()))})

    return frequent.join(sizes, "lang").select("lang", "term", "shards", (F.col("hash") % F.col("shards")).alias("shard")).groupBy(
        "lang", "shard").applyInArrow(
        build, "lang string, shards long, shard long, pilots array<long>, keys array<binary>")


def _passes(shards: DataFrame, limit: int) -> Iterator[list]:
    """The shards, in lists that hold about ``limit`` bytes of terms."""
    held, size = [], 0
    for row in shards.toLocalIterator():
        held.append(row)
        size += sum(map(len, row["keys"])) + 8 * len(row["keys"])
        if size >= limit:
            yield held
            held, size = [], 0
    if held:
        yield held


def _recount(spark: SparkSession, docs: DataFrame, shards: list) -> DataFrame:
    """Occurrences of each term of ``shards`` in each source: lang, source, shard, slot and n."""
    by_lang = defaultdict(list)
    for row in shards:
        by_lang[row["lang"]].append((row["shard"], row["shards"], np.array(row["pilots"], np.int64),
                                     [bytes(key) for key in row["keys"]]))
    shared = spark.sparkContext.broadcast(dict(by_lang))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = {lang: Lookup(own[0][1], [(s, pilots, keys) for s, _, pilots, keys in own])
                   for lang, own in shared.value.items()}
        waiting: dict[tuple[str, str], Counter] = defaultdict(Counter)
        dense: dict[tuple[str, str], np.ndarray] = {}

        def settle(group: tuple[str, str]) -> None:
            counts, lookup = waiting.pop(group), lookups[group[0]]
            if group not in dense:
                dense[group] = np.zeros(len(lookup.keys), np.int64)
            which, slots = lookup.find(list(counts))
            dense[group][slots] += np.array(list(counts.values()), np.int64)[which]

        def passed_on() -> Iterator[pa.RecordBatch]:
            for group in list(waiting):
                settle(group)
            for (lang, source), counts in dense.items():
                slots, lookup = np.flatnonzero(counts), lookups[lang]
                held = np.flatnonzero(lookup.sizes)
                held = held[np.argsort(lookup.first[held])]
                shard = held[np.searchsorted(lookup.first[held], slots, "right") - 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(slots), pa.string()), pa.array([source] * len(slots), pa.string()),
                     pa.array(shard), pa.array(slots - lookup.first[shard]), pa.array(counts[slots])],
                    ["lang", "source", "shard", "slot", "n"])
            dense.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch.column(x).to_pylist() for x in ("lang", "source", "text"))):
                if lang in lookups:
                    waiting[lang, source].update(terms(text))
                    if len(waiting[lang, source]) > BUFFERED:
                        settle((lang, source))
            if sum(map(len, waiting.values())) > BUFFERED:
                for group in list(waiting):
                    settle(group)
            if sum(map(len, dense.values())) > 20 * BUFFERED:
                yield from passed_on()
        yield from passed_on()

    return docs.mapInArrow(count, "lang string, source string, shard long, slot long, n long")


def shares(counts: np.ndarray, totals: np.ndarray, vocabulary: int) -> np.ndarray:
    """1 + floor(10**9 * (count + 5) / (total + 5 * vocabulary)), three digits at a time."""
    rest, below = counts + 5, totals + 5 * vocabulary
    share = np.zeros_like(rest)
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // below, rest % below
    return share + 1


def _compare(most: int):
    """Compare the terms of one shard between the sources of its language."""
    def compare(table: pa.Table) -> pa.Table:
        is_group = table["total"].is_valid()
        groups, cells = table.filter(is_group), table.filter(table["slot"].is_valid())
        lang, sources = table["lang"][0].as_py(), groups["source"].to_pylist()
        keys = next((x for x in table["keys"].to_pylist() if x is not None), [])
        at = {source: i for i, source in enumerate(sources)}
        counts = np.zeros((len(sources), len(keys)), np.int64)
        counts[[at[x] for x in cells["source"].to_pylist()], cells["slot"].to_numpy()] = cells["n"].to_numpy()
        totals, vocabulary = groups["total"].to_numpy(), groups["vocabulary"][0].as_py()
        own = shares(counts, totals[:, None], vocabulary)
        usual = shares(counts.sum(axis=0), totals.sum(), vocabulary)
        rows = []
        for i, source in enumerate(sources):
            away = np.abs(own[i + 1:] - own[i]).sum(axis=1)
            rows += [(source, "pair", other, int(x)) for other, x in zip(sources[i + 1:], away)]
            more = np.where(counts[i] > 0, own[i] - usual, 0)
            over = np.flatnonzero(more > 0)
            top = sorted((-int(more[j]), keys[j]) for j in over)[:most]
            rows += [(source, "term", key.decode(), -x) for x, key in top]
        source, part, item, value = zip(*rows) if rows else ((), (), (), ())
        return pa.table({"lang": pa.array([lang] * len(rows), pa.string()),
                         "source": pa.array(source, pa.string()), "part": pa.array(part, pa.string()),
                         "item": pa.array(item, pa.string()), "value": pa.array(value, pa.int64())})

    return compare


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  least: int = 30, most: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    Returns lang, source, part, item, value and rank.  Part ``pair`` has every
    other source of the language with the sum of the differences between their
    shares of each kept term; part ``term`` has the up to ``most`` terms whose
    share lies farthest above the language's.  Shares are parts per billion,
    rounded down, of smoothed counts; a term is kept if at least ``least``
    documents of its language have it.  Ranks start at 1, greatest value first,
    then by item.

    NULL texts, languages and sources count as empty texts.  A language without
    kept terms has distances of 0; one with a single source has no pairs; no
    documents give no rows.  Repeated rows count each time.  Texts are read
    whole, and other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(F.col(x).cast("string"), F.lit("")).alias(name)
                         for x, name in ((lang, "lang"), (source, "source"))),
                       F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    folder = work_dir(spark, "source-terms")
    _frequent(docs, least).write.parquet(f"{folder}/terms")
    _shards(spark.read.parquet(f"{folder}/terms")).write.parquet(f"{folder}/shards")
    shards = spark.read.parquet(f"{folder}/shards")
    cells = "lang string, source string, shard long, slot long, n long"
    spark.createDataFrame([], cells).write.parquet(f"{folder}/counts")
    for held in _passes(shards, BROADCAST_BYTES):
        _recount(spark, docs, held).groupBy("lang", "source", "shard", "slot").agg(
            F.sum("n").alias("n")).write.mode("append").parquet(f"{folder}/counts")
    counts = spark.read.schema(cells).parquet(f"{folder}/counts")

    sizes = shards.groupBy("lang").agg(F.sum(F.size("keys")).alias("vocabulary"))
    groups = (docs.select("lang", "source").distinct()
              .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(sizes, "lang", "left").join(shards.select("lang", "shard"), "lang", "left")
              .select("lang", "source", F.coalesce("shard", F.lit(0)).alias("shard"),
                      F.coalesce("total", F.lit(0)).alias("total"),
                      F.coalesce("vocabulary", F.lit(0)).alias("vocabulary")))
    rows = counts.unionByName(groups, True).unionByName(shards.select("lang", "shard", "keys"), True)
    compared = rows.groupBy("lang", "shard").applyInArrow(
        _compare(most), "lang string, source string, part string, item string, value long").checkpoint()

    names = ["lang", "source", "part", "item"]
    pairs = compared.filter("part = 'pair'").groupBy(*names).agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"),
                                                                  F.col("source").alias("item"))))
    pairs = pairs.select("lang", "part", "value", both.alias("_x")).select(
        "lang", "_x.source", "part", "_x.item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    marked = compared.filter("part = 'term'").withColumn("rank", rank).filter(F.col("rank") <= most)
    return pairs.withColumn("rank", rank).unionByName(marked).select(*names, "value", "rank")
