"""Remove passages of words that occur elsewhere in the corpus.

Every window of ``width`` consecutive words gets a Rabin-Karp hash; hashes are
counted over all documents, and the windows whose hash occurs twice merge into
maximal removal intervals.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from silverline.llm.repeats import (
    chunk_count,
    contains,
    in_chunks,
    merged,
    repeated_hashes,
    tables,
)
from silverline.llm.textarrays import (
    covered,
    from_utf8,
    row_sums,
    run_hashes,
    slices,
    utf8,
    window_starts,
    words,
)

RESULTS = "n_words long, n_removed long, removed array<struct<first:long,last:long>>, kept_text string"


def _windows(table: pa.Table, text: str, width: int):
    data, offsets = utf8(table.column(text))
    starts, ends, first = words(data, offsets)
    at = window_starts(first, width)
    return data, offsets, starts, ends, first, at, run_hashes(
        run_hashes(data, starts, ends), at, at + width)


def _hashes(table: pa.Table, text: str, width: int) -> np.ndarray:
    return _windows(table, text, width)[-1]


def _joined(data, offsets, starts, ends, first, keep) -> pa.Array:
    """The kept words of every row, joined by one space."""
    chosen = np.flatnonzero(keep)
    bytes_kept = covered(starts[chosen], ends[chosen], len(data))
    row = np.searchsorted(first, chosen, "right")
    between = ends[chosen[:-1][row[:-1] == row[1:]]]  # the byte after a word with a successor
    data = data.copy()
    data[between], bytes_kept[between] = 0x20, True
    total = np.zeros(len(data) + 1, np.int64)
    np.cumsum(bytes_kept, out=total[1:])
    return from_utf8(data[bytes_kept], total[offsets]).cast(pa.string())


def _intervals(gone: np.ndarray, first: np.ndarray) -> pa.Array:
    """Maximal runs of removed words per row, as word numbers [first, last]."""
    n = len(gone)
    edge = np.zeros(n + 1, bool)
    edge[first] = True
    begin, last = gone.copy(), gone.copy()
    begin[1:] &= ~gone[:-1] | edge[1:-1]
    last[:-1] &= ~gone[1:] | edge[1:-1]
    begin, last = np.flatnonzero(begin), np.flatnonzero(last)
    base = first[np.searchsorted(first, begin, "right") - 1]
    runs = pa.StructArray.from_arrays([pa.array(begin - base), pa.array(last - base)],
                                      names=["first", "last"])
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(begin, first).astype(np.int32)), runs)


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                             width: int = 35) -> DataFrame:
    """Drop every word covered by a ``width``-word window that also starts anywhere else.

    Words are runs of characters other than ASCII white space, compared as
    they are.  Windows lie within one document and are judged on the input,
    not on what is left; of a repeated passage no copy stays.  Adds n_words,
    n_removed, removed (maximal intervals of word numbers) and kept_text (the
    remaining words joined by one space); input columns of these names are
    replaced.  A NULL or blank text has no words and an empty kept_text; rows
    repeated in the input count as copies of each other; no rows give no rows.

    Windows are compared by 64-bit hashes: among n windows, about n**2 / 2**65
    pairs of different ones are expected to look alike.
    """
    result = StructType.fromDDL(RESULTS)
    docs = docs.drop("_chunk", *result.names)
    chunks = chunk_count(docs, text)
    chunked = in_chunks(docs, key, text, chunks)
    repeated = repeated_hashes(chunked, text, partial(_hashes, text=text, width=width), chunks)
    schema = StructType([*docs.schema.fields, *result.fields])
    names, arrow = docs.columns, to_arrow_schema(schema)

    def remove(own: pa.Table, hashes: pa.Table) -> pa.Table:
        common = merged(hashes.column("hashes"))

        def one(part: pa.Table) -> pa.Table:
            data, offsets, starts, ends, first, at, found = _windows(part, text, width)
            at = at[contains(common, found)]
            gone = covered(at, at + width, len(starts))
            return pa.table([*(part.column(c) for c in names), pa.array(np.diff(first)),
                             pa.array(row_sums(gone, first)), _intervals(gone, first),
                             _joined(data, offsets, starts, ends, first, ~gone)],
                            names=schema.names).cast(arrow)

        return tables((one(part) for part in slices(own, text)), arrow)

    return chunked.groupBy("_chunk").cogroup(repeated.groupBy("_chunk")).applyInArrow(remove, schema)
