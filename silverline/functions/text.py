"""String helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other white space stay."""
    return F.trim(_col(c))


def blank_to_null(c: Column | str) -> Column:
    """NULL for an empty or all-space string; every other value unchanged, untrimmed."""
    c = _col(c)
    return F.when(F.trim(c) != F.lit(""), c)


def form_decode(c: Column | str) -> Column:
    """Form-decode an object key: '+' is a space and %XX are UTF-8 bytes.

    A key with an invalid escape is returned exactly as given.
    """
    c = _col(c)
    broken = c.rlike("%(?![0-9A-Fa-f]{2})")
    return F.when(broken, c).otherwise(F.coalesce(F.try_url_decode(F.when(~broken, c)), c))


def base_name(path: Column | str) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(_col(path), "/", -1)
