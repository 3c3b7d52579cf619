"""Corpus jobs over stored tables: ``(spark, tables_dir) -> DataFrame``.

Each applies one operator to the whole table and returns one row per document
(or piece) with digests of what the operator made, so runs can be compared.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.bpe import encode_texts
from silverline.llm.centroids import cluster_vectors
from silverline.llm.counts import count_tokens
from silverline.llm.divergence import audit_sources
from silverline.llm.exact import mark_duplicates
from silverline.llm.kneserney import score_texts, train
from silverline.llm.neardups import near_duplicates
from silverline.llm.outliers import reject_outliers, text_statistics
from silverline.llm.packing import pack_documents
from silverline.llm.quality import score_quality
from silverline.llm.secretscan import scan_versions, written
from silverline.llm.substrings import remove_repeated_passages
from silverline.llm.suffixes import remove_earlier_passages
from silverline.session import work_dir


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The documents table, with only the columns that a job needs."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet").select(*columns)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without the 35-word passages that occur elsewhere."""
    done = remove_repeated_passages(documents(spark, tables_dir, "doc_id", "text"))
    return done.select("doc_id", "n_words", "n_removed",
                       F.sha2("kept_text", 256).alias("kept_sha256"))


def earlier_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without the 100-byte strings that occurred earlier."""
    done = remove_earlier_passages(documents(spark, tables_dir, "doc_id", "text"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept_bytes", 256).alias("kept_sha256"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = pack_documents(documents(spark, tables_dir, "doc_id", "text"),
                            tokenizer_file("word_bpe_49k.json"))

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            ends = 4 * np.append(0, np.cumsum(ids.value_lengths()))
            raw = memoryview(ids.flatten().to_numpy().astype("<u4").tobytes())
            sums = [*map(zlib.crc32, map(raw.__getitem__, map(slice, ends[:-1], ends[1:])))]
            at = batch.schema.get_field_index("ids")
            yield batch.set_column(at, "ids_crc32", pa.array(np.array(sums, np.int64)))

    return pieces.mapInArrow(checksum, "doc_id long, start long, length long, ids_crc32 long, "
                                       "doc_tokens long, sequence_id long, offset long, "
                                       "continues boolean")


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    done = encode_texts(documents(spark, tables_dir, "doc_id", "text"), vocabulary, decode=True)
    return done.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 512."""
    counted = count_tokens(documents(spark, tables_dir, "doc_id", "text"),
                           tokenizer_file("byte_bpe_50k.json"))
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are equal up to white space, and which of them stays."""
    return mark_duplicates(documents(spark, tables_dir, "doc_id", "text"), whole=False).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    stats = text_statistics(documents(spark, tables_dir, "doc_id", "text", "lang", "source"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = stats.drop("text").withColumn("passed", ~failed)
    return reject_outliers(rows).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~F.col("passed")).alias("base_failed"), "kept", "distance")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates(documents(spark, tables_dir, "doc_id", "text"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good each document is by the weakly supervised scorer, and whether it stays."""
    return score_quality(documents(spark, tables_dir, "doc_id", "text")).drop("text")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    docs = documents(spark, tables_dir, "doc_id", "text").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False)))
    return score_texts(docs, train(docs.filter("NOT held_out"))).drop("text")


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far sources of one language differ in their words, and the words that mark each."""
    return audit_sources(documents(spark, tables_dir, "text", "lang", "source"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds passwords, access keys and other secrets.

    The ledger starts empty, so this is the first scan of a history.
    """
    found = scan_versions(documents(spark, tables_dir, "doc_id", "text"),
                          work_dir(spark, "secret-ledger"))
    basic = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in basic),
                        F.sha2(written("spans", *basic), 256).alias("base_sha256"),
                        written("spans").alias("spans"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of the embeddings after ten rounds, with the spread of each."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    return cluster_vectors(vectors).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
