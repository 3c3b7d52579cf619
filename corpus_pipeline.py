"""From raw documents to packed training sequences.

Each stage takes what the one before it kept: poor texts go, then exact and
near copies, then passages that occurred earlier, and the rest is packed.
``run`` writes every stage as Parquet, so a lost executor costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.exact import mark_duplicates
from silverline.llm.jobs import tokenizer_file
from silverline.llm.neardups import near_duplicates
from silverline.llm.packing import pack_documents
from silverline.llm.quality import score_quality
from silverline.llm.suffixes import remove_earlier_passages
from silverline.session import work_dir


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality scorer keeps."""
    return score_quality(docs).filter("kept").select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return mark_duplicates(docs).filter("kept").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    first = near_duplicates(docs).filter(F.col("class_id").eqNullSafe(F.col("doc_id"))).select(
        F.col("doc_id").alias("_first")).distinct()
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi")


def without_earlier_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long passages that an earlier one has."""
    left = F.make_valid_utf8(F.col("kept_bytes").cast("string"))  # a cut may split a character
    return (remove_earlier_passages(docs).withColumn("text", left)
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2048."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_texts),
    ("exact dedup", without_copies),
    ("near-duplicate removal", without_near_copies),
    ("earlier-passage removal", without_earlier_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
