"""Cluster vectors around centroids in exact integer arithmetic.

Vectors become integers once and are stored packed.  Each round then finds the
nearest centroid of a vector by a tournament: the current best centroid meets
each later one at the plane half-way between them, and the sign of one integer
dot product says which of the two is farther.  Integer sums make the result the
same for any partitioning.  Only sums per centroid reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from silverline.session import work_dir

#: Steps per unit of a vector's components.
STEPS = 1024
_LONG = 2**63 - 1
_ADDED = ("cluster", "distance", "cluster_inertia", "inertia", "centroid")


def integers(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold ``size`` finite numbers, and these rows as integers.

    Components are clipped where a squared distance would not fit in 64 bits
    (131,072 for 64 components).
    """
    right = np.flatnonzero(pc.fill_null(pc.list_value_length(column), -1).to_numpy(False) == size)
    flat = column.take(pa.array(right)).flatten().cast(pa.float64())
    values = flat.to_numpy(zero_copy_only=False).reshape(-1, size)
    sound = np.isfinite(values).all(axis=1)
    limit = isqrt(2**60 // size)
    with np.errstate(over="ignore"):
        steps = np.floor(values[sound] * STEPS)
    return right[sound], np.clip(steps, -limit, limit).astype(np.int64)


class Tournament:
    """The planes between each two centroids, and the search for the nearest one."""

    def __init__(self, centroids: np.ndarray):
        squares = (centroids**2).sum(axis=1)
        self.centroids = centroids
        # For each rival, the planes between it and every centroid before it.
        self.normals = [2 * (c - centroids[:i]) for i, c in enumerate(centroids)]
        self.thresholds = [squares[i] - squares[:i] for i in range(len(centroids))]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid (the smaller one of equals) and squared distance."""
        best = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[rival][best])
            best[side > self.thresholds[rival][best]] = rival
        return best, ((vectors - self.centroids[best]) ** 2).sum(axis=1)


def _unpacked(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, size).astype(np.int64)


def _pack(vectors: DataFrame, vector: str, size: int) -> DataFrame:
    """The rows with a sound vector, which ``_packed`` holds as 32-bit integers."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = integers(batch.column(vector), size)
            packed = pa.array([x.tobytes() for x in found.astype("<i4")], pa.binary())
            kept = batch.drop_columns([vector]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([*kept.columns, packed],
                                             [*kept.schema.names, "_packed"])

    rest = StructType([x for x in vectors.schema.fields if x.name != vector])
    return vectors.mapInArrow(pack, StructType([*rest.fields]).add("_packed", "binary"))


def _totals(packed: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Sum of vectors and their number per centroid, and the sum of squared distances."""
    count, size = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes, sums = Tournament(centroids), np.zeros((count, size + 1), np.int64)
        inertia = [0] * count
        for batch in batches:
            vectors = _unpacked(batch.column("_packed"), size)
            best, distance = planes.nearest(vectors)
            for i in np.unique(best):
                own = distance[best == i]
                sums[i, :size] += vectors[best == i].sum(axis=0)
                sums[i, size] += len(own)
                inertia[i] += (int((own >> 32).sum()) << 32) + int((own & 0xFFFFFFFF).sum())
        rows = [(i, j, Decimal(int(x))) for i in np.flatnonzero(sums[:, size])
                for j, x in enumerate([*sums[i], inertia[i]])]
        cluster, part, value = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster, pa.int32()), pa.array(part, pa.int32()),
             pa.array(value, pa.decimal128(38, 0))], ["cluster", "part", "value"])

    parts = packed.select("_packed").mapInArrow(add, "cluster int, part int, value decimal(38,0)")
    table = np.zeros((count, size + 2), object)
    for cluster, part, value in parts.groupBy("cluster", "part").agg(F.sum("value")).collect():
        table[cluster, part] = int(value)
    return table[:, :size + 1], list(table[:, size + 1])


def cluster_vectors(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id",
                    size: int = 64, clusters: int = 8, rounds: int = 10,
                    seed: int = 3) -> DataFrame:
    """Add cluster, distance, cluster_inertia, inertia and centroid to every sound vector.

    A vector is sound if it has exactly ``size`` components, all finite; rows
    with others are left out, and so is the vector column.  The first centroids
    are the vectors whose ``seed:key`` has the smallest SHA-256.  Each round
    moves every centroid to the rounded-down mean of its vectors; one without
    vectors stays.  Equal vectors share a cluster, and ties go to the smaller
    number.  With fewer vectors than ``clusters``, each starts a cluster; with
    none, the result is empty.  A NULL key counts as an empty text.  Input
    columns named like an added one are replaced.  Sums beyond a long are given
    as the greatest long.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "packed-vectors")
    _pack(vectors.drop(*_ADDED), vector, size).write.parquet(folder)
    packed = spark.read.parquet(folder)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    first = packed.select(order.alias("order"), "_packed").orderBy("order", "_packed").limit(clusters)
    centroids = _unpacked(pa.array([x["_packed"] for x in first.collect()], pa.binary()), size)
    for _ in range(rounds):
        sums, _ = _totals(packed, centroids)
        for i in np.flatnonzero(sums[:, size]):
            centroids[i] = sums[i, :size] // sums[i, size]
    _, inertia = _totals(packed, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = Tournament(centroids)
        for batch in batches:
            best, distance = planes.nearest(_unpacked(batch.column("_packed"), size))
            rest = batch.drop_columns(["_packed"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(best.astype(np.int32)), pa.array(distance)],
                [*rest.schema.names, "cluster", "distance"])

    rest = StructType([x for x in packed.schema.fields if x.name != "_packed"])
    done = packed.mapInArrow(assign, StructType([*rest.fields]).add("cluster", "integer").add("distance", "long"))
    found = spark.createDataFrame(
        [(i, min(own, _LONG), min(sum(inertia), _LONG), centroids[i].tolist())
         for i, own in enumerate(inertia)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return done.join(F.broadcast(found), "cluster").select(*rest.names, *_ADDED)
