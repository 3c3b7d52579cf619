"""Count the tokens of texts without encoding every word again.

Two tiers of lookup run beside the data: a small broadcast table with the
token counts of frequent pieces, keyed by hash, answers most of them at once;
the rest are encoded through each worker's cache.  Only the most frequent pieces
of each partition are ever shuffled, to choose that table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from silverline.llm.bpe import encoder
from silverline.llm.textarrays import from_utf8, ranges, run_hashes, slices, utf8
from silverline.llm.tokens import BATCH_BYTES, piece_offsets


def _most_frequent(found: list[pa.Table], entries: int) -> pa.Table:
    total = pa.concat_tables(found).group_by("values").aggregate([("counts", "sum")])
    top = total.take(pc.select_k_unstable(total, entries, [("counts_sum", "descending")]))
    return pa.table({"values": top.column("values"), "counts": top.column("counts_sum")})


def frequent_pieces(docs: DataFrame, tokenizer: str, text: str,
                    entries: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (sorted) and token counts of the most frequent pieces of all texts.

    Each partition names its own most frequent pieces, in bounded memory.  Only
    speeds up counting: pieces that the table lacks are encoded instead.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            for part in slices(batch, text, BATCH_BYTES):
                data, offsets = utf8(part.column(text))
                if len(data):
                    pieces = from_utf8(data, piece_offsets(data, offsets)).cast(pa.string())
                    found.append(pa.Table.from_struct_array(pieces.value_counts()))
                if sum(map(len, found)) > 16 * entries:
                    found = [_most_frequent(found, 4 * entries)]
        if found:
            yield from _most_frequent(found, entries).rename_columns(["piece", "n"]).to_batches()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("piece"))
            _, n = encoder(tokenizer).pieces(batch.column("piece").cast(pa.binary()).to_pylist())
            hashes = run_hashes(data, offsets[:-1], offsets[1:])
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)],
                                             names=["hash", "n"])

    top = (docs.select(text).mapInArrow(count, "piece string, n long")
           .groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(entries))
    table = top.select("piece").mapInArrow(encode, "hash long, n long").toArrow()
    hashes = table.column("hash").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], table.column("n").to_numpy()[order]


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text",
                 entries: int = 32_768) -> DataFrame:
    """Add ``n_tokens``, the number of tokens of each whole text.

    ``tokenizer`` is the path of a byte-level BPE file that every worker can
    read; no special token is added, nothing is cut off.  The ``entries`` most
    frequent pieces make the broadcast table, which never changes a count.  A NULL or empty text has 0 tokens; an input column ``n_tokens``
    is replaced; no rows give no rows.
    """
    docs = docs.drop("n_tokens")
    schema = StructType([*docs.schema.fields, *StructType.fromDDL("n_tokens long").fields])
    arrow = to_arrow_schema(schema)
    shared = docs.sparkSession.sparkContext.broadcast(
        frequent_pieces(docs, tokenizer, text, entries))

    def lengths(data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        hashes, counts = shared.value
        own = run_hashes(data, cuts[:-1], cuts[1:])
        n, known = np.zeros(len(own), np.int64), np.zeros(len(own), bool)
        if len(hashes):
            at = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
            n, known = counts[at], hashes[at] == own
        rare = np.flatnonzero(~known)
        if len(rare):
            size = cuts[rare + 1] - cuts[rare]
            coded = from_utf8(data[ranges(cuts[rare], size)], np.append(0, np.cumsum(size)))
            coded = coded.dictionary_encode()
            _, found = encoder(tokenizer).pieces(coded.dictionary.to_pylist())
            n[rare] = found[coded.indices.to_numpy()]
        return n

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text, BATCH_BYTES):
                data, offsets = utf8(rows.column(text))
                total = np.zeros(len(offsets), np.int64)
                if len(data):
                    cuts = piece_offsets(data, offsets)
                    total = np.append(0, np.cumsum(lengths(data, cuts)))[
                        np.searchsorted(cuts, offsets)]
                yield from (rows.append_column("n_tokens", pa.array(np.diff(total)))
                            .cast(arrow).to_batches())

    return docs.mapInArrow(count, schema)
