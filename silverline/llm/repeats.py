"""Which hashes occur more than once in a whole corpus.

Documents are dealt into chunks.  Each chunk sends its sorted distinct hashes
once, cut into ranges; all arrays of a range meet in one task, which tells
each chunk which of its hashes also occur elsewhere (or twice in itself).  A
very common hash costs one entry per chunk, so no range grows hot, and only
packed hashes are shuffled, never one row per window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.textarrays import slices

#: Text bytes of a chunk: what one task holds at a time.
CHUNK_BYTES = 8 << 20

Hasher = Callable[[pa.Table], np.ndarray]


def pack(ordered: np.ndarray) -> bytes:
    """Sorted 64-bit values by byte planes: the high planes hardly change and compress well."""
    return ordered.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(
        np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(">u8").ravel().astype(np.uint64)


def chunk_count(docs: DataFrame, text: str) -> int:
    """Chunks so that each holds about CHUNK_BYTES of text, however large the corpus."""
    total = docs.agg(F.sum(F.octet_length(F.col(text)).cast("long"))).first()[0] or 0
    return total // CHUNK_BYTES + 1


def in_chunks(docs: DataFrame, key: str, text: str, chunks: int) -> DataFrame:
    """Add ``_chunk``; the text takes part so that rows without a key spread too."""
    return docs.withColumn("_chunk", F.pmod(F.xxhash64(key, text), F.lit(chunks)).cast("int"))


def repeated_hashes(chunked: DataFrame, text: str, hasher: Hasher, chunks: int) -> DataFrame:
    """For each ``_chunk``, its hashes that occur twice or more in the corpus.

    ``hasher`` gives the hashes of some rows, one entry per occurrence.
    Returns (_chunk, hashes): several packed, sorted arrays per chunk.
    """
    ranges = chunks // 3 + 1
    edges = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def send(table: pa.Table) -> pa.Table:
        found = [hasher(part) for part in slices(table, text)]
        ordered = np.sort(np.concatenate(found)) if found else np.empty(0, np.uint64)
        # At most two entries of each hash: enough to see that it repeats.
        twice = np.ones(len(ordered), bool)
        twice[2:] = ordered[2:] != ordered[:-2]
        parts = [(i, x) for i, x in enumerate(
            np.split(ordered[twice], np.searchsorted(ordered[twice], edges))) if len(x)]
        chunk = table.column("_chunk")[0].as_py()
        return pa.table({"_range": pa.array([i for i, _ in parts], pa.int32()),
                         "_chunk": pa.array([chunk] * len(parts), pa.int32()),
                         "hashes": pa.array([pack(x) for _, x in parts], pa.binary())})

    def meet(table: pa.Table) -> pa.Table:
        arrays = [unpack(x.as_py()) for x in table.column("hashes")]
        ordered = np.sort(np.concatenate(arrays))
        repeated = ordered[1:][ordered[1:] == ordered[:-1]]
        repeated = repeated[np.append(True, repeated[1:] != repeated[:-1])[:len(repeated)]]
        out = []
        for x in arrays:
            own = x[np.append(True, x[1:] != x[:-1])]
            out.append(pack(own[contains(repeated, own)]))
        return pa.table({"_chunk": table.column("_chunk"), "hashes": pa.array(out, pa.binary())})

    sent = chunked.groupBy("_chunk").applyInArrow(send, "_range int, _chunk int, hashes binary")
    return sent.groupBy("_range").applyInArrow(meet, "_chunk int, hashes binary")


def contains(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which ``values`` are in the sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    at = np.searchsorted(ordered, values)
    return ordered[np.minimum(at, len(ordered) - 1)] == values


def merged(column: pa.ChunkedArray) -> np.ndarray:
    """One sorted array from the packed arrays of a chunk."""
    arrays = [unpack(x.as_py()) for x in column]
    return np.sort(np.concatenate(arrays)) if arrays else np.empty(0, np.uint64)


def tables(parts: Iterator[pa.Table], schema: pa.Schema) -> pa.Table:
    """Concatenate results, or an empty table of ``schema``."""
    found = list(parts)
    return pa.concat_tables(found) if found else schema.empty_table()
