"""Parsing of raw file text into declared-schema rows.

Readers hand over either one row per file, ``(file_path, content)``, or one
row per line, ``(file_path, line)``.  Everything here is a narrow projection
or an explode of built-in expressions, so files are parsed where they are
read, with no shuffle and no Python per row.

Typing is strict: a value keeps its place only when its JSON type matches the
declared type (an integer for a bigint, any number for a double, a string for
a string); otherwise it is NULL.  A line or file that is not JSON at all
becomes a row with every field NULL and the text in ``corrupt_record``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from silverline.functions.json import (
    is_json_object,
    json_double,
    json_long,
    json_string,
    parse_json_or_null,
)

CORRUPT = "corrupt_record"
# One CSV record: a line, or several if a double-quoted field holds the line ends.
_CSV_CELL = r'(?:"[^"]*+(?:""[^"]*+)*+"[^,\n]*+|[^,\n]*+)'
_CSV_RECORD = f"{_CSV_CELL}(?:,{_CSV_CELL})*+"
# Stands behind the last field of a record, so that short records can be told.
_CSV_END = "\u0001"
# Whole-text patterns of the two CSV measures.
_CSV_INTEGER = r"^[+-]?[0-9]+$"
_CSV_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _typed_json(v: Column, schema: StructType) -> list[Column]:
    cols = []
    for field in schema.fields:
        if isinstance(field.dataType, LongType):
            value = json_long(v, field.name)
        elif isinstance(field.dataType, DoubleType):
            value = json_double(v, field.name)
        elif isinstance(field.dataType, StringType):
            value = json_string(v, field.name)
        else:
            raise TypeError(f"unsupported declared type {field.dataType} for {field.name}")
        cols.append(value.cast(field.dataType).alias(field.name))
    return cols


def _object_rows(df: DataFrame, value_col: str, text: Column, schema: StructType,
                 path_col: str, carry: Sequence[str] = ()) -> DataFrame:
    """Typed fields of a JSON object per row; non-objects become corrupt rows."""
    obj = is_json_object(F.col(value_col))
    typed = [F.when(obj, c).alias(f.name) for c, f in
             zip(_typed_json(F.col(value_col), schema), schema.fields)]
    return df.select(path_col, *carry, *typed, F.when(~obj, text).alias(CORRUPT))


def lines_of(files: DataFrame, path_col: str = "file_path", content_col: str = "content",
             carry: Sequence[str] = ()) -> DataFrame:
    """One row per non-empty line (split on '\\n') of each file."""
    return (files.select(path_col, *carry, F.explode(F.split(content_col, "\n")).alias("line"))
            .filter(F.col("line") != ""))


def parse_json_lines(lines: DataFrame, schema: StructType, path_col: str = "file_path",
                     line_col: str = "line", carry: Sequence[str] = ()) -> DataFrame:
    """One row per line: a JSON object's typed fields, else a corrupt row."""
    parsed = lines.select(path_col, *carry, line_col,
                          parse_json_or_null(F.col(line_col)).alias("_v"))
    return _object_rows(parsed, "_v", F.col(line_col), schema, path_col, carry)


def parse_json_documents(files: DataFrame, schema: StructType, path_col: str = "file_path",
                         content_col: str = "content", carry: Sequence[str] = ()) -> DataFrame:
    """Each file's whole content as one JSON value.

    An array gives one row per object in it, an object one row; text holding
    several JSON values (JSON Lines) gives its first value only; empty content
    gives nothing; anything else is one corrupt row holding the content.
    """
    content = F.col(content_col)
    first_line = F.substring_index(content, "\n", 1)
    doc = F.coalesce(F.try_parse_json(content), F.try_parse_json(first_line))
    kind = F.schema_of_variant(doc)
    elements = (F.when(kind.startswith("ARRAY"), F.try_variant_get(doc, "$", "array<variant>"))
                .when(kind.startswith("OBJECT"), F.array(doc)))
    docs = (files.filter(F.trim(F.regexp_replace(content, r"\s", " ")) != "")
            .select(path_col, *carry, content_col, elements.alias("_elements")))
    values = docs.filter(F.col("_elements").isNotNull()).select(
        path_col, *carry, F.explode("_elements").alias("_v")).filter(is_json_object(F.col("_v")))
    rows = _object_rows(values, "_v", F.col("_v").cast("string"), schema, path_col, carry)
    not_json = docs.filter(F.col("_elements").isNull()).select(
        path_col, *carry, *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields],
        F.col(content_col).alias(CORRUPT))
    return rows.unionByName(not_json)


def has_json_object_line(content: Column) -> Column:
    """True when at least one line of the text is a JSON object."""
    return F.exists(F.split(content, "\n"),
                    lambda line: (line != "") & is_json_object(parse_json_or_null(line)))


def parse_json_with_fallback(files: DataFrame, schema: StructType, path_col: str = "file_path",
                             content_col: str = "content",
                             carry: Sequence[str] = ()) -> DataFrame:
    """Line-by-line JSON; a file whose lines give no object is read whole instead.

    The choice is made per file from its own text, so no file's rows ever
    need to meet in one place.
    """
    usable = has_json_object_line(F.col(content_col))
    by_line = parse_json_lines(lines_of(files.filter(usable), path_col, content_col, carry),
                               schema, path_col, carry=carry)
    whole = parse_json_documents(files.filter(~usable), schema, path_col, content_col, carry)
    return by_line.unionByName(whole)


def csv_columns(files: DataFrame, names: Sequence[str] = (), content_col: str = "content") -> int:
    """Columns to read so that every file's columns of these names (or all) are covered."""
    header = F.regexp_extract(content_col, _CSV_RECORD, 0)
    if names:
        known = "|".join(rf"\Q{name}\E" for name in names)
        header = F.regexp_extract(header, f"(?s)^.*(?:{known})", 0)
    return (files.agg(F.max(F.regexp_count(header, F.lit(",")))).first()[0] or 0) + 1


def csv_records(files: DataFrame, columns: int, path_col: str = "file_path",
                content_col: str = "content", carry: Sequence[str] = ()) -> DataFrame:
    """The records of CSV files as arrays ``header`` and ``cells``, read by Spark's CSV parser.

    The first record of a file is its header; empty lines are skipped.  Each
    record has the cells it was written with, at most ``columns``; empty ones
    are NULL.
    """
    layout = ", ".join(f"c{i} STRING" for i in range(columns + 1))

    def cells(record: str) -> Column:
        return F.array(*(F.col(f"{record}.c{i}") for i in range(columns + 1)))

    def parsed(text: Column) -> Column:
        ended = F.concat(F.regexp_replace(text, "\r$", ""), F.lit("," + _CSV_END))
        return F.from_csv(ended, F.lit(layout), {"escape": '"'})

    found = F.regexp_extract_all(F.regexp_replace(content_col, "^\ufeff", ""), F.lit(_CSV_RECORD), F.lit(0))
    # The header is read once per file, before the records are told apart.
    split = files.select(path_col, *carry, found.alias("_texts")).withColumn(
        "_header", parsed(F.get("_texts", F.lit(0))))
    texts = split.select(path_col, *carry, "_header", F.posexplode("_texts").alias("_at", "_text"))
    rows = texts.filter((F.col("_at") > 0) & ~F.col("_text").isin("", "\r")).select(
        path_col, *carry, "_header", parsed(F.col("_text")).alias("_cells"))
    rows = rows.select(path_col, *carry, cells("_header").alias("header"), cells("_cells").alias("cells"))
    end = F.array_position("cells", _CSV_END).cast("int")
    # No end is seen behind more cells than columns, nor behind a quote that is never closed.
    unclosed = F.transform(F.slice("cells", 1, columns), lambda x: F.regexp_replace(x, f",{_CSV_END}$", ""))
    return rows.withColumn("cells", F.when(end > 0, F.slice("cells", 1, end - 1)).otherwise(unclosed))


def parse_csv(files: DataFrame, schema: StructType, path_col: str = "file_path",
              content_col: str = "content", carry: Sequence[str] = (),
              columns: int | None = None) -> DataFrame:
    """CSV files with a header, matched to ``schema`` by column name.

    Absent columns, empty fields and fields that a short row lacks are NULL;
    quoted fields may hold line ends.  Integers and decimals must be written as
    such or they are NULL; text columns keep their exact text.  ``columns`` says
    how many columns of a file are read; without it the files' headers are
    looked at first, which a stream cannot do.
    """
    columns = columns or csv_columns(files, schema.fieldNames(), content_col)
    rows = csv_records(files, columns, path_col, content_col, carry)
    found = {name: F.get("cells", (F.array_position("header", name) - 1).cast("int"))
             for name in schema.fieldNames()}
    return rows.select(path_col, *carry, *typed_text(found, schema))


def typed_text(found: dict[str, Column], schema: StructType) -> list[Column]:
    """CSV texts as the declared types, NULL if they are not written that way."""
    out = []
    for field in schema.fields:
        text = found[field.name]
        if isinstance(field.dataType, LongType):
            value = F.when(text.rlike(_CSV_INTEGER), text.try_cast("long"))
        elif isinstance(field.dataType, DoubleType):
            value = F.when(text.rlike(_CSV_DECIMAL), text.try_cast("double"))
        else:
            value = text
        out.append(value.cast(field.dataType).alias(field.name))
    return out
