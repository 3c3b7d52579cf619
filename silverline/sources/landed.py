"""Readers over landed raw files: JSON Lines, whole-file JSON and CSV.

Input is a frame with one row per landed file, ``(file_path, content)``, for
example the landing table of an object store.  The
file type comes from the caller or from each file's extension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from silverline.schemas import RAW_ORDER
from silverline.sources import parsing

FILE_TYPES = ("json", "csv")
ENTITY_FOLDERS = {"orders": "/orders/", "products": "/products/"}


def extension(path: Column | str) -> Column:
    """Lower-cased text after the last '.' of a path."""
    path = F.col(path) if isinstance(path, str) else path
    return F.lower(F.substring_index(path, ".", -1))


def entity_of(path: Column | str) -> Column:
    """'orders' for a path containing '/orders/', else 'products' for '/products/'."""
    path = F.col(path) if isinstance(path, str) else path
    return (F.when(path.contains(ENTITY_FOLDERS["orders"]), F.lit("orders"))
            .when(path.contains(ENTITY_FOLDERS["products"]), F.lit("products")))


def check_file_type(file_type: str) -> str:
    """The lower-cased file type; an unsupported one is an error."""
    kind = (file_type or "").lower()
    if kind not in FILE_TYPES:
        raise ValueError(f"unsupported file type {file_type!r}; expected one of {FILE_TYPES}")
    return kind


def check_extensions(files: DataFrame) -> None:
    """Fail if a landed file has a type that no reader knows, before anything is read."""
    unknown = files.filter(~F.coalesce(extension("file_path").isin(*FILE_TYPES), F.lit(False)))
    found = unknown.select("file_path").first()
    if found:
        raise ValueError(f"unsupported file type: {found[0]!r}; expected one of {FILE_TYPES}")


def read_json_lines(files: DataFrame, schema: StructType = RAW_ORDER) -> DataFrame:
    """One row per non-empty line, keeping unparseable lines in ``corrupt_record``."""
    return parsing.parse_json_lines(parsing.lines_of(files), schema)


def read_json_multiline(files: DataFrame, schema: StructType = RAW_ORDER) -> DataFrame:
    """Each file read whole as one JSON value (pretty-printed exports)."""
    return parsing.parse_json_documents(files, schema)


def read_csv(files: DataFrame, schema: StructType = RAW_ORDER) -> DataFrame:
    """CSV files with a header row, columns matched by name."""
    return parsing.parse_csv(files, schema)


def read_raw(files: DataFrame, file_type: str | None = None,
             schema: StructType = RAW_ORDER, carry: Sequence[str] = (),
             csv_columns: int | None = None) -> DataFrame:
    """Read files by type: CSV, or JSON Lines with a whole-file fallback per file.

    ``file_type`` is compared case-insensitively and checked before anything
    is read.  Without it each file's own extension decides.  Unparseable
    records are rows with every payload field NULL.  Columns in ``carry``
    (file-level values such as the landing time) are kept on every row.
    ``csv_columns`` is the width of the widest CSV file; a stream needs it.
    """
    fields = ["file_path", *carry, *schema.fieldNames()]
    if file_type is not None:
        kind = check_file_type(file_type)
        if kind == "csv":
            return parsing.parse_csv(files, schema, carry=carry, columns=csv_columns).select(*fields)
        return parsing.parse_json_with_fallback(files, schema, carry=carry).select(*fields)
    ext = extension("file_path")
    csv_rows = parsing.parse_csv(files.filter(ext == "csv"), schema, carry=carry,
                                 columns=csv_columns).select(*fields)
    json_rows = parsing.parse_json_with_fallback(files.filter(ext == "json"), schema,
                                                 carry=carry)
    return csv_rows.unionByName(json_rows.select(*fields))
