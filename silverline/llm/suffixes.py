"""Remove long byte passages that already occurred earlier in the corpus.

Suffix arrays find the repeats.  They are kept as a logarithmic family: a new
batch gets a suffix array, is merge-scanned against every level for matches of
``length`` bytes, and levels of like size merge, so a batch is compared with
few sorted arrays however many batches came before.

Spark deals the work so that equal passages meet: every ``length``-byte string
belongs to the smallest hash among the short strings inside it (its anchor).
Consecutive strings with one anchor travel as one segment, anchors that occur
once in the corpus are never sent, and each range of anchors has an index
family of its own.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from silverline.llm.repeats import chunk_count, contains, merged, repeated_hashes, tables
from silverline.llm.textarrays import (
    covered,
    from_utf8,
    ranges,
    row_sums,
    run_hashes,
    slices,
    utf8,
    window_starts,
)

RESULTS = "n_bytes long, n_removed long, n_spans long, kept_bytes binary"
SPAN = ["_row", "first", "last"]
#: Index families per chunk of text; keeps the sorted arrays of one small.
FAMILIES = 16
#: Bytes of text that get one suffix array at a time, and suffixes whose bytes are held at once.
BATCH, BLOCK = 1 << 17, 1 << 14


class SuffixArray:
    """Texts and the positions of their distinct suffixes, in order of the first ``length`` bytes.

    Only positions are sorted and kept, so an array takes about five bytes per
    byte of text.  The suffixes' bytes are looked at in blocks.
    """

    def __init__(self, data: np.ndarray, order: np.ndarray, length: int):
        self.data, self.order, self.length = data, order.astype(np.int32), length

    def heads(self, first: int = 0, last: int | None = None, step: int = 1) -> np.ndarray:
        """The first ``length`` bytes of a range of suffixes."""
        return _heads(self.data, self.order[first:last:step], self.length)

    def places(self, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scan along sorted ``heads``: where each belongs, and whether it is there already."""
        at, there = np.zeros(len(heads), np.int64), np.zeros(len(heads), bool)
        block = np.maximum(np.searchsorted(self.heads(step=BLOCK), heads) - 1, 0)
        edges = np.flatnonzero(np.diff(block, prepend=-1, append=-1))
        for low, high in zip(edges, edges[1:]):
            start = int(block[low]) * BLOCK
            own = self.heads(start, start + BLOCK + 1)
            found = np.searchsorted(own, heads[low:high])
            at[low:high] = start + found
            there[low:high] = own[np.minimum(found, len(own) - 1)] == heads[low:high]
        return at, there

    def merge(self, other: SuffixArray) -> SuffixArray:
        """Both arrays as one; no suffix may be in both."""
        at = np.concatenate([self.places(other.heads(i, i + BLOCK))[0]
                             for i in range(0, len(other.order), BLOCK)])
        order = np.insert(self.order, at, other.order + len(self.data))
        return SuffixArray(np.concatenate([self.data, other.data]), order, self.length)


class SuffixLevels:
    """A logarithmic family of suffix arrays over the passages seen so far."""

    def __init__(self, length: int):
        self.length, self.levels = length, []

    def add(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Which suffixes match an earlier one over the full length; learns the others."""
        heads = _heads(data, starts, self.length)
        order = np.argsort(heads, kind="stable")  # equal suffixes stay in order of arrival
        heads = heads[order]
        seen = np.append(False, heads[1:] == heads[:-1])
        for level in self.levels:
            seen |= level.places(heads)[1]
        found = np.empty(len(starts), bool)
        found[order] = seen
        if not seen.all():
            new = SuffixArray(data, starts[order[~seen]], self.length)
            while self.levels and len(self.levels[-1].order) <= 2 * len(new.order):
                new = self.levels.pop().merge(new)
            self.levels.append(new)
        return found


def _heads(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    return np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))[starts]


def _extreme(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of each ``width`` consecutive values, by doubling."""
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return pick(values[:len(values) - rest], values[rest:])


def _short_hashes(data: np.ndarray, length: int) -> tuple[np.ndarray, int]:
    """Hashes of all short strings, and how many of them a ``length``-byte string holds."""
    short = length // 4
    ends = np.arange(short, len(data) + 1)
    return run_hashes(data, ends - short, ends), length - short + 1


def _anchored(data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of ``length``-byte strings with one anchor: first start, count and anchor hash."""
    starts = window_starts(offsets, length)
    if not len(starts):
        return starts, starts, np.empty(0, np.uint64)
    anchor = _extreme(np.minimum, *_short_hashes(data, length))[starts]
    begin = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (np.diff(starts) != 1)))
    return starts[begin], np.diff(np.append(begin, len(starts))), anchor[begin]


def _ordered(table: pa.Table, *columns: str) -> pa.Table:
    return table.take(pc.sort_indices(table, [(c, "ascending") for c in columns],
                                      null_placement="at_start"))


def _distinct_rows(table: pa.Table) -> pa.Table:
    _, first = np.unique(table.column("_row").to_numpy(), return_index=True)
    return table.take(np.sort(first)) if len(first) < table.num_rows else table


def _anchors(table: pa.Table, text: str, length: int) -> np.ndarray:
    """The anchors in some rows, one entry for each place where an anchor stands."""
    data, offsets = utf8(_distinct_rows(table).column(text))
    starts = window_starts(offsets, length)
    if not len(starts):
        return np.empty(0, np.uint64)
    hashes, width = _short_hashes(data, length)
    anchor = np.zeros(len(hashes) + width - 1, np.uint64)
    anchor[starts + width - 1] = _extreme(np.minimum, hashes, width)[starts]
    # A place is an anchor if its hash is the least of some string around it.
    return hashes[_extreme(np.maximum, anchor, width) == hashes]


def _first_copies(segments: pa.Array) -> np.ndarray:
    """Which entries have not occurred before them."""
    codes = segments.dictionary_encode().indices.to_numpy()
    first = np.zeros(len(codes), bool)
    first[np.unique(codes, return_index=True)[1]] = True
    return first


def _may_repeat(segments: pa.Table, length: int) -> np.ndarray:
    """Segments whose anchor occurs again, in another segment or in themselves."""
    anchor = segments.column("anchor").to_numpy().view(np.uint64)
    _, group, size = np.unique(anchor, return_inverse=True, return_counts=True)
    short, twice = length // 4, []
    for part in slices(segments.select(["anchor", "segment"]), "segment"):
        data, offsets = utf8(part.column("segment"))
        n = np.diff(offsets) - short + 1
        at = ranges(offsets[:-1], n)
        wanted = np.repeat(part.column("anchor").to_numpy().view(np.uint64), n)
        own = run_hashes(data, at, at + short) == wanted
        twice.append(row_sums(own, np.append(0, np.cumsum(n))) > 1)
    return (size[group] > 1) | np.concatenate([np.empty(0, bool), *twice])


def _earlier(segments: pa.Table, seen: SuffixLevels, length: int) -> pa.Table:
    """The byte runs of these segments that match an earlier suffix."""
    data, offsets = utf8(segments.column("segment"))
    n = np.diff(offsets) - length + 1
    found = seen.add(data, ranges(offsets[:-1], n))
    first = np.append(0, np.cumsum(n))
    begin, last = found.copy(), found.copy()
    begin[1:] &= ~found[:-1]
    last[:-1] &= ~found[1:]
    begin[first[:-1]], last[first[1:] - 1] = found[first[:-1]], found[first[1:] - 1]
    begin, last = np.flatnonzero(begin), np.flatnonzero(last)
    segment = np.searchsorted(first, begin, "right") - 1
    base = segments.column("start").to_numpy()[segment] - first[segment]
    return pa.table([segments.column("_row").take(pa.array(segment)), begin + base,
                     last + base + length], names=SPAN)


def remove_earlier_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                            length: int = 100) -> DataFrame:
    """Drop every byte covered by a ``length``-byte string that also starts earlier.

    Texts are UTF-8 bytes.  Earlier means in a document with a smaller key, or
    further left in the same one; the first occurrence stays.  Strings may
    overlap, never cross documents, and are judged on the input.  Adds n_bytes,
    n_removed, n_spans (maximal removed runs) and kept_bytes (binary, as a cut
    may split a character); input columns of these names are replaced.

    A NULL text is empty; NULL keys come first.  Different texts with one key
    are ordered by a hash of the text; rows equal in key and text are one
    document and get the same result.  No rows give no rows.
    """
    result = StructType.fromDDL(RESULTS)
    docs = docs.drop("_chunk", "_row", *result.names)
    names, schema = docs.columns, StructType([*docs.schema.fields, *result.fields])
    arrow = to_arrow_schema(schema)
    chunks = chunk_count(docs, text)
    families = FAMILIES * chunks
    chunked = (docs.withColumn("_row", F.xxhash64(key, text))
               .withColumn("_chunk", F.pmod("_row", F.lit(chunks)).cast("int")))
    repeated = repeated_hashes(chunked, text, partial(_anchors, text=text, length=length), chunks)

    segment_type = StructType([*StructType.fromDDL("_family int").fields,
                               *docs.select(F.col(key).alias("_key")).schema.fields,
                               *StructType.fromDDL("_row long, start long, n long, anchor long, "
                                                   "segment binary").fields])
    segment_arrow = to_arrow_schema(segment_type)

    def cut(own: pa.Table, hashes: pa.Table) -> pa.Table:
        """Segments with a repeated anchor; copies within the chunk leave their bytes out."""
        own = _distinct_rows(own)
        own = _ordered(own, key, "_row")
        common = merged(hashes.column("hashes"))

        def one(part: pa.Table) -> pa.Table:
            data, offsets = utf8(part.column(text))
            start, n, anchor = _anchored(data, offsets, length)
            known = contains(common, anchor)
            start, n, anchor = start[known], n[known], anchor[known]
            doc = np.searchsorted(offsets, start, "right") - 1
            size = n + length - 1
            segments = from_utf8(data[ranges(start, size)], np.append(0, np.cumsum(size)))
            family = ((anchor >> np.uint64(32)) * np.uint64(families)) >> np.uint64(32)
            return pa.table([family.astype(np.int32), part.column(key).take(pa.array(doc)),
                             part.column("_row").take(pa.array(doc)), start - offsets[doc], n,
                             anchor.view(np.int64), segments], names=segment_type.names)

        found = tables((one(part) for part in slices(own, text)), segment_arrow)
        segments = found.column("segment").combine_chunks()
        first = _first_copies(segments)
        # Copies are settled already, so they go anywhere: a hot passage fills no family.
        family = np.where(first, found.column("_family"), np.arange(len(first)) % families)
        segments = pc.if_else(pa.array(first), segments, None)
        return (found.set_column(0, "_family", pa.array(family))
                .set_column(6, "segment", segments).cast(segment_arrow))

    def match(table: pa.Table) -> pa.Table:
        """Runs of bytes that occurred earlier, from all segments of one family."""
        copies = table.filter(pc.is_null(table.column("segment")))
        table = _ordered(table.filter(pc.is_valid(table.column("segment"))), "_key", "_row", "start")
        first = _first_copies(table.column("segment").combine_chunks())
        copies = pa.concat_tables([copies, table.filter(pa.array(~first))])
        table = table.filter(pa.array(first))
        begin = copies.column("start").to_numpy()
        out = [pa.table([copies.column("_row"), begin,
                         begin + copies.column("n").to_numpy() + length - 1], names=SPAN)]
        table = table.filter(pa.array(_may_repeat(table, length)))
        seen = SuffixLevels(length)
        for part in slices(table, "segment", BATCH):
            out.append(_earlier(part, seen, length))
        return pa.concat_tables(out)

    def remove(own: pa.Table, spans: pa.Table) -> pa.Table:
        spans = spans.sort_by("_row")
        row, first, last = (spans.column(c).to_numpy() for c in SPAN)

        def one(part: pa.Table) -> pa.Table:
            data, offsets = utf8(part.column(text))
            rows = part.column("_row").to_numpy()
            low, high = np.searchsorted(row, rows), np.searchsorted(row, rows, "right")
            at, base = ranges(low, high - low), np.repeat(offsets[:-1], high - low)
            gone = covered(first[at] + base, last[at] + base, len(data))
            runs = gone.copy()
            runs[1:] &= ~gone[:-1]
            inner = offsets[:-1][np.diff(offsets) > 0]
            runs[inner] = gone[inner]  # a run ends with its document
            kept = np.append(0, np.cumsum(~gone))
            return pa.table([*(part.column(c) for c in names), np.diff(offsets),
                             row_sums(gone, offsets), row_sums(runs, offsets),
                             from_utf8(data[~gone], kept[offsets])], names=schema.names).cast(arrow)

        return tables((one(part) for part in slices(own, text)), arrow)

    segments = (chunked.groupBy("_chunk").cogroup(repeated.groupBy("_chunk"))
                .applyInArrow(cut, segment_type))
    spans = (segments.groupBy("_family").applyInArrow(match, "_row long, first long, last long")
             .withColumn("_chunk", F.pmod("_row", F.lit(chunks)).cast("int")))
    return chunked.groupBy("_chunk").cogroup(spans.groupBy("_chunk")).applyInArrow(remove, schema)
