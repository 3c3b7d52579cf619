"""Near-duplicate documents by ProbMinHash, banding and exact verification.

Shingles arrive in order of exponential waiting times that depend on their
weight; each register of a signature keeps its first arrival, and a document
stops once no later arrival can matter.  Two signatures agree in a register
with the probability Jaccard similarity of the weighted shingles.  Documents
that share a band of registers are compared by their true shingle sets: first
with a few members of the band, which gathers large groups cheaply, then all
that are still apart by an exact join on their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from silverline.llm.components import connected_components
from silverline.llm.textarrays import mixed, run_hashes, slices, utf8, words

#: Bands of a signature and registers of a band.  Two documents of similarity
#: 0.8 share no band in 2 of a million cases.
BANDS, ROWS = 25, 4
#: Bits of a shingle hash that its estimated frequency is counted by.
COUNTER_BITS = 20
_MIX = mixed(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def signature(elements: np.ndarray, weights: np.ndarray | float = 1.0,
              size: int = BANDS * ROWS) -> np.ndarray:
    """ProbMinHash signature of weighted elements (distinct 64-bit hashes)."""
    first, winner = np.full(size, np.inf), np.zeros(size, np.uint64)
    time, state = np.zeros(len(elements)), elements
    rate = np.broadcast_to(np.asarray(weights, float), elements.shape)
    while len(elements):
        state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
        wait = ((state >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)
        time = time - np.log(wait) / rate
        register = (mixed(state ^ np.uint64(0xD6E8FEB86659FD93)) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, register, time)
        won = first[register] == time
        winner[register[won]] = elements[won]
        going = time < first.max()  # later arrivals of the others change nothing
        elements, time, state, rate = elements[going], time[going], state[going], rate[going]
    return winner


def shingles(part: pa.Table, text: str, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per row, the distinct hashes of its ``width``-word shingles and how often each occurs.

    A text with fewer words is one shingle; one without words has none.
    """
    data, offsets = utf8(part.column(text))
    starts, ends, first = words(data, offsets)
    n = len(starts)
    last = np.repeat(first[1:], np.diff(first))
    end = np.minimum(np.arange(n) + width, last)
    hashes = run_hashes(run_hashes(data, starts, ends), np.arange(n), end)
    for a, b in zip(first[:-1], first[1:]):
        yield np.unique(hashes[a:max(b - width + 1, min(a + 1, b))], return_counts=True)


def _signed(docs: DataFrame, key: str, text: str, width: int, weighted: bool) -> DataFrame:
    """(_key, _node, bands): equal shingle sets have one node; NULL without shingles."""
    fields = docs.select(F.col(key).alias("_key")).schema.fields
    schema = StructType([*fields, *StructType.fromDDL("_node long, bands array<long>").fields])
    arrow = to_arrow_schema(schema)
    place = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                nodes, bands = [], []
                for found, count in shingles(part, text, width):
                    if not len(found):
                        nodes.append(None), bands.append(None)
                        continue
                    own = signature(found, count if weighted else 1.0).reshape(BANDS, ROWS)
                    bands.append(mixed((own * _MIX).sum(1, dtype=np.uint64) ^ place).view(np.int64))
                    whole = run_hashes(found, np.array([0]), np.array([len(found)]))
                    nodes.append(int(whole.view(np.int64)[0]))
                yield from pa.table([part.column(key), pa.array(nodes, pa.int64()),
                                     pa.array(bands, pa.list_(pa.int64()))],
                                    names=schema.names).cast(arrow).to_batches()

    return docs.select(key, text).mapInArrow(sign, schema)


def _sets(docs: DataFrame, text: str, width: int) -> DataFrame:
    """(_node, items): the shingle set of each text, as 32-bit hashes."""
    schema = StructType.fromDDL("_node long, items array<int>")
    arrow = to_arrow_schema(schema)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                found = [x for x, _ in shingles(part, text, width) if len(x)]
                nodes = [int(run_hashes(x, np.array([0]), np.array([len(x)])).view(np.int64)[0])
                         for x in found]
                items = [(x >> np.uint64(32)).astype(np.uint32).view(np.int32) for x in found]
                yield from pa.table([pa.array(nodes, pa.int64()), pa.array(items, pa.list_(pa.int32()))],
                                    names=schema.names).cast(arrow).to_batches()

    return docs.select(text).mapInArrow(collect, schema)


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets have at least this Jaccard similarity."""
    left = sets.select(F.col("_node").alias("a"), F.col("items").alias("_x"))
    right = sets.select(F.col("_node").alias("b"), F.col("items").alias("_y"))
    common = F.size(F.array_intersect("_x", "_y"))
    return (pairs.join(left, "a").join(right, "b")
            .filter(common >= similarity * (F.size("_x") + F.size("_y") - common)).select("a", "b"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                    similarity: float = 0.8, weighted: bool = False) -> DataFrame:
    """The near-duplicate class of every document: its key, class_id and class_size.

    Documents are linked when the Jaccard similarity of their ``width``-word
    shingles is ``similarity`` or more; a class is all that links connect, and
    class_id is its smallest key.  ``weighted`` lets shingles count as often as
    they occur when candidates are sought.

    In each band, documents are compared with one member, then those still
    apart with four others; an exact join finds every link that is left between
    documents of a band.  Equal shingle sets are one class without any
    comparison.  A NULL or blank text is a class of its own; no rows give no rows.
    """
    signed = _signed(docs, key, text, width, weighted).checkpoint()
    distinct = signed.filter("_node IS NOT NULL").groupBy("_node").agg(
        F.first("bands").alias("bands"), F.min("_key").alias("_one"))
    rows = distinct.select("_node", "_one", F.explode("bands").alias("band"))
    crowded = rows.groupBy("band").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    shared = rows.join(crowded, "band", "left_semi").checkpoint()
    chosen = shared.select("_one").distinct()
    sets = _sets(docs.join(chosen, F.col(key).eqNullSafe(F.col("_one")), "left_semi"), text, width)
    sets = sets.dropDuplicates(["_node"]).checkpoint()

    shared = shared.drop("_one")
    roots = connected_components(_verified(_best_heads(shared), sets, similarity))
    for links in (_heads_apart, _rare_pairs_apart):
        found = _verified(links(shared, roots, sets, similarity), sets, similarity).checkpoint()
        if not found.isEmpty():
            roots = connected_components(found.union(roots.select("node", "root")))
    placed = (signed.join(roots.withColumnRenamed("node", "_node"), "_node", "left")
              .withColumn("_root", F.coalesce("root", "_node")))
    classes = placed.filter("_root IS NOT NULL").groupBy("_root").agg(
        F.min("_key").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return placed.join(classes, "_root", "left").select(
        F.col("_key").alias(key), F.coalesce("class_id", "_key").alias("class_id"),
        F.coalesce("class_size", F.lit(1).cast("long")).alias("class_size"))


def _best_heads(shared: DataFrame) -> DataFrame:
    """Each node with the head that it shares most bands with; a band's head is any one member."""
    heads = shared.groupBy("band").agg(F.min_by("_node", F.xxhash64("_node")).alias("b"))
    pairs = (shared.join(heads, "band").filter("_node != b")
             .groupBy(F.col("_node").alias("a"), "b").agg(F.count(F.lit(1)).alias("_n")))
    return pairs.groupBy("a").agg(F.max_by("b", F.struct("_n", "b")).alias("b"))


def _placed(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """(band, _node, _root): the members of each band and their classes so far."""
    return (shared.join(roots.withColumnRenamed("node", "_node"), "_node", "left")
            .select("band", "_node", F.coalesce("root", "_node").alias("_root")))


def _heads_apart(shared: DataFrame, roots: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of nodes not connected yet: each with four members of a band that still holds several classes.

    Two of them are of the band's outermost classes, two are any.
    """
    placed = _placed(shared, roots)
    member, chance = F.struct("_node", "_root"), F.xxhash64("_node", F.lit(1))
    heads = placed.groupBy("band").agg(
        F.min_by(member, F.struct("_root", chance)).alias("_low"),
        F.max_by(member, F.struct("_root", chance)).alias("_high"),
        F.min_by(member, chance).alias("_any"), F.max_by(member, chance).alias("_other"))
    heads = heads.filter("_low._root != _high._root").select(
        "band", F.explode(F.array_distinct(F.array("_low", "_high", "_any", "_other"))).alias("_head"))
    return (placed.join(heads, "band").filter("_root != _head._root")
            .select(F.least("_node", "_head._node").alias("a"),
                    F.greatest("_node", "_head._node").alias("b")).distinct())


def _rare_pairs_apart(shared: DataFrame, roots: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of nodes not connected yet, among them all that are similar enough and share a band.

    Two sets of that similarity have a shingle in common among the rarest of
    each, so only those are joined.  The smaller set needs fewer of them: in
    texts that share a template but are not similar enough, none is of the
    template.  Members of a shingle's largest class never meet each other.
    """
    placed = _placed(shared, roots)
    mixed_bands = placed.groupBy("band").agg(
        F.min("_root").alias("_low"), F.max("_root").alias("_high")).filter("_low != _high")
    apart = placed.join(mixed_bands, "band", "left_semi").select("_node", "_root").distinct()
    apart = sets.join(apart, "_node").checkpoint()
    rare = _rarest(apart, similarity)
    # The class with most rows of each shingle that several classes have.
    classes = rare.groupBy("item", "_root").agg(F.count(F.lit(1)).alias("_n"), F.max("short").alias("_short"))
    main = classes.groupBy("item").agg(
        F.max_by("_root", F.struct("_n", "_root")).alias("_main"), F.count(F.lit(1)).alias("_classes"),
        F.max("_short").alias("_short")).filter("_classes > 1 AND _short").select("item", "_main")
    rare = rare.join(main, "item").withColumn("_own", F.col("_root") == F.col("_main")).drop("_main").checkpoint()
    sides = F.when(F.col("_own"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    row = F.struct("_node", "_root", "size", "left")
    one = rare.filter("short").select("item", F.explode(sides).alias("_own"), row.alias("x"))
    pairs = one.join(rare.select("item", "_own", row.alias("y")), ["item", "_own"])
    common = similarity / (1 + similarity) * (F.col("x.size") + F.col("y.size")) - 1e-6
    return (pairs.filter("x._root != y._root AND (x.size, x._node) < (y.size, y._node)")
            .filter(F.least("x.left", "y.left") >= common)
            .select(F.col("x._node").alias("a"), F.col("y._node").alias("b")).distinct())


def _rarest(sets: DataFrame, similarity: float) -> DataFrame:
    """(_node, _root, item, size, left, short): the rarest shingles of each set.

    ``left`` counts the shingles of the set from this one on, and ``short``
    marks those that suffice when the other set is no smaller.  Frequencies are
    counted by hash prefix; they only order the shingles, alike in every set.
    """
    shift = np.uint32(32 - COUNTER_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            items = batch.column("items").flatten().to_numpy().view(np.uint32)
            total += np.bincount(items >> shift, minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "n"])

    counted = (sets.select("items").mapInArrow(count, "at long, n long")
               .groupBy("at").agg(F.sum("n").alias("n")).toArrow())
    often = np.zeros(1 << COUNTER_BITS, np.int64)
    often[counted.column("at").to_numpy()] = counted.column("n").to_numpy()
    often = sets.sparkSession.sparkContext.broadcast(often)
    schema = StructType.fromDDL("_node long, _root long, item int, size int, left int, short boolean")
    arrow = to_arrow_schema(schema)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                x = np.unique(batch.column("items")[k].values.to_numpy().view(np.uint32))
                x, n = x[np.argsort(often.value[x >> shift], kind="stable")], len(x)
                x = x[:n - int(np.ceil(similarity * n - 1e-6)) + 1]
                at = np.arange(len(x))
                short = at <= n - np.ceil(2 * similarity / (1 + similarity) * n - 1e-6)
                own = [pa.array(np.full(len(x), batch.column(c)[k].as_py())) for c in ("_node", "_root")]
                yield from pa.table([*own, pa.array(x.view(np.int32)), pa.array(np.full(len(x), n)),
                                     pa.array(n - at), pa.array(short)],
                                    names=schema.names).cast(arrow).to_batches()

    return sets.mapInArrow(choose, schema)
