"""Which fields and value types raw files really hold, and reads without a declared schema."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.functions.json import is_json_object, parse_json_or_null
from silverline.sources import landed, parsing

# Numbers as JSON writes them, without and with a fraction or exponent.
_INTEGER = r"^-?(0|[1-9][0-9]*)$"
_NUMBER = r"^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?$"


def _json_objects(files: DataFrame) -> DataFrame:
    """The JSON objects of each file: their text and the parsed value."""
    by_line = parsing.has_json_object_line(F.col("content"))
    lines = parsing.lines_of(files.filter(by_line)).select(
        "file_path", F.col("line").alias("_text"), parse_json_or_null(F.col("line")).alias("_value"))
    whole = files.filter(~by_line).select("file_path", "content", F.try_parse_json("content").alias("_value"))
    kind = F.schema_of_variant("_value")
    single = whole.filter(kind.startswith("OBJECT")).select("file_path", F.col("content").alias("_text"), "_value")
    texts, values = F.from_json("content", "array<string>"), F.try_variant_get("_value", "$", "array<variant>")
    pairs = F.transform(values, lambda x, i: F.struct(F.get("_texts", i).alias("_text"), x.alias("_value")))
    listed = (whole.filter(kind.startswith("ARRAY")).withColumn("_texts", texts)
              .select("file_path", F.explode(pairs).alias("_pair")).select("file_path", "_pair.*"))
    return lines.unionByName(single).unionByName(listed).filter(is_json_object(F.col("_value")))


def _json_values(files: DataFrame) -> DataFrame:
    objects = _json_objects(files).withColumn("_texts", F.from_json("_text", "map<string, string>"))
    explode = files.sparkSession.tvf.variant_explode(F.col("_value").outer())
    kind = F.schema_of_variant("value")
    # A parsed number may have lost its fraction, as 1.0 does; its text has not.
    number = F.when(F.col("_texts")[F.col("key")].rlike(_INTEGER), "integer").otherwise("number")
    value_type = (F.when(kind == "VOID", "null").when(kind == "BOOLEAN", "boolean").when(kind == "STRING", "string")
                  .when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object").otherwise(number))
    return objects.lateralJoin(explode).select("file_path", F.col("key").alias("field_name"),
                                               value_type.alias("value_type"))


def _csv_values(files: DataFrame) -> DataFrame:
    rows = parsing.csv_records(files, parsing.csv_columns(files))
    cells = rows.select("file_path", "header", F.posexplode("cells").alias("_at", "_cell"))
    value_type = (F.when(F.col("_cell").isNull(), "null").when(F.col("_cell").rlike(_INTEGER), "integer")
                  .when(F.col("_cell").rlike(_NUMBER), "number").otherwise("string"))
    return cells.select("file_path", F.get("header", "_at").alias("field_name"),
                        value_type.alias("value_type")).filter(F.col("field_name").isNotNull())


def discover_fields(files: DataFrame) -> DataFrame:
    """Records and files per entity, file type, field and value type.

    ``files`` has one row per landed file, ``(file_path, content)``.  Files are
    split into records as on the way to bronze, but records keep all their
    fields.  Missing fields and unreadable text count nowhere.  A file of an
    unknown type is an error.
    """
    landed.check_extensions(files)
    values = None
    for kind, read in (("json", _json_values), ("csv", _csv_values)):
        found = read(files.filter(landed.extension("file_path") == kind)).withColumn("file_type", F.lit(kind))
        values = found if values is None else values.unionByName(found)
    entity = F.when(F.col("file_path").contains(landed.ENTITY_FOLDERS["orders"]), "orders").otherwise("products")
    keys = ["entity_type", "file_type", "field_name", "value_type"]
    # A file is read by one task, which so passes on one row per field and type.
    per_file = values.withColumn("entity_type", entity).groupBy(*keys, "file_path").agg(F.count("*").alias("n"))
    return per_file.groupBy(*keys).agg(F.sum("n").alias("records"), F.count("*").alias("files"))


def _best_type(kinds: set[str]) -> str:
    """The narrowest type that holds all values of a field."""
    kinds = kinds - {"null"}
    if kinds == {"integer"}:
        return "long"
    if kinds and kinds <= {"integer", "number"}:
        return "double"
    return "boolean" if kinds == {"boolean"} else "string"


def read_undeclared(files: DataFrame, entity_type: str) -> DataFrame:
    """All records of an entity's files with every field that occurs, typed by its values.

    Integers become longs, other numbers doubles; fields of mixed types and
    nested values are kept as text.  The files are looked through once to find
    the fields, of which there must be no more than a table can have columns.
    """
    found = defaultdict(set)
    for row in discover_fields(files).filter(F.col("entity_type") == entity_type).collect():
        found[row["field_name"]].add(row["value_type"])
    mine = files.filter(landed.entity_of("file_path") == entity_type)
    json_files, csv_files = (mine.filter(landed.extension("file_path") == kind) for kind in ("json", "csv"))
    rows = _json_objects(json_files).select("file_path", F.from_json("_text", "map<string, string>").alias("_found"))
    cells = parsing.csv_records(csv_files, parsing.csv_columns(csv_files))

    def typed(value: Column, name: str) -> Column:
        return value.try_cast(_best_type(found[name])).alias(name)

    names = sorted(found)
    return rows.select("file_path", *(typed(F.col("_found")[F.lit(name)], name) for name in names)).unionByName(
        cells.select("file_path", *(typed(F.get("cells", (F.array_position("header", name) - 1).cast("int")), name)
                                    for name in names)))
