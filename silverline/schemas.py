"""Declared schemas of every layer.

Bronze keeps the raw payload as strings except the two measures.  Silver and
gold schemas are fixed by projection in the operators; they are stated here so
that readers and tests can refer to them.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Payload of a raw order record.
ORDER_FIELDS = ("order_id", "customer_id", "product_id", "order_date",
                "quantity", "unit_price", "order_status")
RAW_ORDER = _schema(
    ("order_id", StringType()), ("customer_id", StringType()),
    ("product_id", StringType()), ("order_date", StringType()),
    ("quantity", LongType()), ("unit_price", DoubleType()),
    ("order_status", StringType()))

# Payload of a raw product record.
PRODUCT_FIELDS = ("product_id", "product_name", "category", "brand")
RAW_PRODUCT = _schema(*[(name, StringType()) for name in PRODUCT_FIELDS])

# Lineage columns added on the way into bronze.
LINEAGE_FIELDS = ("source_file_name", "ingestion_timestamp", "pipeline_run_id", "load_date")
LINEAGE = _schema(
    ("source_file_name", StringType()), ("ingestion_timestamp", TimestampType()),
    ("pipeline_run_id", StringType()), ("load_date", DateType()))

BRONZE_ORDER = StructType(RAW_ORDER.fields + LINEAGE.fields)
BRONZE_PRODUCT = StructType(RAW_PRODUCT.fields + LINEAGE.fields)

CURATED_ORDER = _schema(
    ("order_id", StringType()), ("customer_id", StringType()),
    ("product_id", StringType()), ("product_name", StringType()),
    ("category", StringType()), ("brand", StringType()),
    ("order_timestamp", TimestampType()), ("order_date", DateType()),
    ("quantity", IntegerType()), ("unit_price", DoubleType()),
    ("order_amount", DoubleType()), ("order_status", StringType()),
    ("load_date", DateType()), ("pipeline_run_id", StringType()))

QUARANTINE = _schema(
    ("raw_record", StringType()), ("rejection_reason", StringType()),
    ("source_file_name", StringType()), ("load_date", DateType()),
    ("pipeline_run_id", StringType()))

# Versioned (type-2) product dimension.
PRODUCT_DIMENSION = _schema(
    ("product_id", StringType()), ("product_name", StringType()),
    ("category", StringType()), ("brand", StringType()),
    ("effective_date", DateType()), ("end_date", DateType()),
    ("is_current", BooleanType()))

# Audit document of a silver run, as stored in JSON.
AUDIT_DOCUMENT = _schema(
    ("pipeline_run_id", StringType()), ("raw_orders_count", LongType()),
    ("valid_orders_count", LongType()), ("rejected_orders_count", LongType()),
    ("duplicate_orders_count", LongType()), ("dq_score", DoubleType()),
    ("top_rejection_reason", StringType()), ("load_date", StringType()))

# Work item passed from file routing to ingestion.
WORK_ITEM_FIELDS = ("source_file_path", "entity_type", "file_type", "pipeline_run_id")
WORK_ITEM = _schema(*[(name, StringType()) for name in WORK_ITEM_FIELDS])

# Five-field analysis of a run, as returned by a language model.
ANALYSIS_FIELDS = ("summary", "root_cause", "business_impact", "recommendation", "priority")

# Object-store notification record.
FILE_EVENT_RECORD = StructType([
    StructField("event_name", StringType()),
    StructField("s3", StructType([
        StructField("bucket", StructType([StructField("name", StringType())])),
        StructField("object", StructType([
            StructField("key", StringType()), StructField("size", LongType())])),
    ])),
])
