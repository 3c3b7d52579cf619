"""Column-level building blocks, all composed of Spark built-ins.

Every helper returns a ``Column`` so that it stays inside whole-stage code
generation; none of them runs Python per row.
"""

from silverline.functions.json import (
    json_double,
    json_long,
    json_string,
    is_json_object,
    parse_json_or_null,
)
from silverline.functions.quality import dq_score
from silverline.functions.text import base_name, blank_to_null, form_decode, strip_spaces
from silverline.functions.time import format_utc, run_id_from_time, strict_timestamp, utc_date

__all__ = [
    "base_name", "blank_to_null", "dq_score", "form_decode", "format_utc",
    "is_json_object", "json_double", "json_long", "json_string",
    "parse_json_or_null", "run_id_from_time", "strict_timestamp", "strip_spaces",
    "utc_date",
]
