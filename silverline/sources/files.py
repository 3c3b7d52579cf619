"""Readers over raw files in storage, through Spark's own text and CSV readers.

Lines are read where they lie, so a large file is split over tasks.  Only JSON
files without a single record on a line of its own (pretty-printed exports) are
read whole; which files those are is found from the lines themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from silverline.schemas import RAW_ORDER
from silverline.sources import landed, parsing


def _decoded(path: str) -> Column:
    # File paths in the scan metadata are URI-encoded; '+' is a literal plus.
    return F.url_decode(F.regexp_replace(path, r"\+", "%2B"))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file below ``path``: ``(file_path, content)``.  A file must fit in 2 GB."""
    return (spark.read.text(path, wholetext=True)
            .select(_decoded("_metadata.file_path").alias("file_path"), F.col("value").alias("content")))


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.text(path).filter(F.col("value") != "")
            .select(F.col("_metadata.file_path").alias("_uri"), F.col("value").alias("line")))


def read_json_lines(spark: SparkSession, path: str, schema: StructType = RAW_ORDER) -> DataFrame:
    """JSON Lines files read line by line (splittable), unparseable lines kept."""
    lines = _lines(spark, path).select(_decoded("_uri").alias("file_path"), "line")
    return parsing.parse_json_lines(lines, schema)


def read_json_multiline(spark: SparkSession, path: str,
                        schema: StructType = RAW_ORDER) -> DataFrame:
    """Each file read whole as one JSON value."""
    return landed.read_json_multiline(read_files(spark, path), schema)


def read_json(spark: SparkSession, path: str, schema: StructType = RAW_ORDER) -> DataFrame:
    """JSON files line by line, or whole where no line is a record; corrupt ones kept.

    One aggregate with a row per file finds the files to read whole.  Their paths
    come to the driver, which lists all files anyway; the scan then opens only
    those files.
    """
    rows = parsing.parse_json_lines(_lines(spark, path), schema, "_uri")
    is_record = F.col(parsing.CORRUPT).isNull()
    per_file = rows.groupBy("_uri").agg(F.bool_or(is_record).alias("_by_line"))
    whole = [row["_uri"] for row in per_file.filter("NOT _by_line").collect()]
    if whole:
        # Records never need the comparison: their files are read by line.
        apart = spark.createDataFrame([(uri,) for uri in whole], "_uri string")
        corrupt = rows.filter(~is_record).join(apart, "_uri", "left_anti")
        rows = rows.filter(is_record).unionByName(corrupt)
        files = (spark.read.text(path, wholetext=True).filter(F.col("_metadata.file_path").isin(whole))
                 .select(F.col("_metadata.file_path").alias("_uri"), F.col("value").alias("content")))
        rows = rows.unionByName(parsing.parse_json_documents(files, schema, "_uri"))
    return rows.select(_decoded("_uri").alias("file_path"), *schema.fieldNames(), parsing.CORRUPT)


def read_csv(spark: SparkSession, path: str, schema: StructType = RAW_ORDER,
             quoted_line_ends: bool = True) -> DataFrame:
    """CSV files with a header row, columns matched by name.

    The files of one call share their header; another one is an error.  Without
    ``quoted_line_ends`` every line is a record, and large files are split.
    """
    options = {"header": True, "escape": '"', "enforceSchema": False, "multiLine": quoted_line_ends}
    header = spark.read.options(**options).csv(path).columns
    layout = StructType()
    for name in header:
        layout = layout.add(name, "string")
    rows = spark.read.options(**options).schema(layout).csv(path)
    found = {name: F.col(f"`{name}`") if name in header else F.lit(None).cast("string")
             for name in schema.fieldNames()}
    return rows.select(_decoded("_metadata.file_path").alias("file_path"), *parsing.typed_text(found, schema))


def read_raw(spark: SparkSession, path: str, file_type: str,
             schema: StructType = RAW_ORDER) -> DataFrame:
    """Read by declared type; an unsupported type fails before anything is read."""
    if landed.check_file_type(file_type) == "csv":
        return read_csv(spark, path, schema)
    return read_json(spark, path, schema).drop(parsing.CORRUPT)
