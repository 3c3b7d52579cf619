"""Quarantine of rejected rows as JSON payloads with reason and lineage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.operators.rules import REASON
from silverline.schemas import LINEAGE_FIELDS, ORDER_FIELDS, PRODUCT_FIELDS

# The order payload kept in a quarantined order's record.
ORDER_PAYLOAD = ORDER_FIELDS
# A quarantined product keeps its whole prepared row, reason included.
PRODUCT_PAYLOAD = (*PRODUCT_FIELDS, *LINEAGE_FIELDS, REASON)


def quarantine(labelled: DataFrame, payload_cols: Sequence[str], run_id: str,
               reason_col: str = REASON) -> DataFrame:
    """Rows with a reason, packed as ``raw_record`` JSON (NULL fields left out)."""
    rejected = labelled.filter(F.col(reason_col).isNotNull())
    return rejected.select(
        F.to_json(F.struct(*payload_cols)).alias("raw_record"),
        F.col(reason_col).alias("rejection_reason"),
        "source_file_name",
        "load_date",
        F.lit(run_id).alias("pipeline_run_id"),
    )
