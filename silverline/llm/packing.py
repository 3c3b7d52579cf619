"""Pack tokenised documents into training sequences of one fixed length.

Documents are concatenated and cut.  The first pass tokenises each document
once and notes its offset inside its partition; prefix sums over the partition
totals then give every document its place in the whole stream, and the second
pass cuts at multiples of the sequence length.  Nothing is shuffled but one
total per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from silverline.llm.bpe import encoder
from silverline.llm.textarrays import ranges, slices
from silverline.llm.tokens import BATCH_BYTES, lists
from silverline.session import work_dir


def tokenize(docs: DataFrame, tokenizer: str, key: str, text: str, end_id: int) -> DataFrame:
    """Each document's ids with ``end_id`` last, how many, its partition, and its offset there."""
    columns = [docs.select(F.col(key)).schema[0],
               *StructType.fromDDL("_part int, _at long, doc_tokens long, ids array<int>").fields]
    schema = StructType(columns)
    arrow = to_arrow_schema(schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, text, BATCH_BYTES):
                ids, offsets = encoder(tokenizer).rows(rows.column(text))
                n = np.diff(offsets)
                ends = np.cumsum(n + 1)
                closed = np.full(ends[-1], end_id, np.int32)
                closed[ranges(ends - n - 1, n)] = ids
                yield from pa.table(
                    [rows.column(key), np.full(len(n), part), at + ends - n - 1, n + 1,
                     lists(closed, np.append(0, ends))], names=schema.names).cast(arrow).to_batches()
                at += int(ends[-1])
            # Workers stay while the tokens are cut; Arrow would keep what its largest batch took.
            batch = rows = ids = closed = None
            pa.default_memory_pool().release_unused()

    return docs.select(key, text).mapInArrow(encode, schema)


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                   end_id: int = 1, length: int = 2048) -> DataFrame:
    """Cut the stream of all documents' tokens into sequences of ``length``.

    ``tokenizer`` is the path of a byte-level BPE file that every worker can
    read.  Returns one row per piece of a document that lies in one sequence:
    the key, start (its place in the document), length, ids, doc_tokens,
    sequence_id, offset (its place in the sequence) and continues (whether the
    document goes on in the next sequence).  Every sequence but the last is full.

    A NULL or empty text is its end token alone; rows with equal keys are
    packed one by one; no rows give no pieces.
    """
    folder = work_dir(docs.sparkSession, "tokens")
    tokenize(docs, tokenizer, key, text, end_id).write.parquet(folder)
    tokens = docs.sparkSession.read.parquet(folder)
    # One row per partition of the first pass, small however long the stream is.  The
    # totals come from the stored counts, so the ids are read only once, to be cut.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (tokens.groupBy("_part").agg(F.sum("doc_tokens").alias("_total"))
             .select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base")))
    placed = tokens.join(F.broadcast(bases), "_part").select(
        key, "ids", "doc_tokens",
        (F.col("_base") + F.col("_at")).alias("_first"))
    whole = F.lit(length).cast("long")
    last = F.floor((F.col("_first") + F.col("doc_tokens") - 1) / whole)
    sequences = F.explode(F.sequence(F.floor(F.col("_first") / whole), last))
    start = F.greatest(F.col("sequence_id") * whole - F.col("_first"), F.lit(0))
    end = F.least((F.col("sequence_id") + 1) * whole - F.col("_first"), F.col("doc_tokens"))
    return (placed.withColumn("sequence_id", sequences)
            .withColumn("start", start).withColumn("length", end - F.col("start"))
            .select(key, "start", "length",
                    F.slice("ids", (F.col("start") + 1).cast("int"),
                            F.col("length").cast("int")).alias("ids"),
                    "doc_tokens", "sequence_id",
                    (F.col("_first") + F.col("start") - F.col("sequence_id") * whole).alias("offset"),
                    (F.col("start") + F.col("length") < F.col("doc_tokens")).alias("continues")))
