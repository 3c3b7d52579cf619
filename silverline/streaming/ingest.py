"""Continuous ingestion of landed raw files into bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from silverline.functions.text import base_name
from silverline.functions.time import run_id_from_time
from silverline.operators.lineage import check_load_date_mode, load_date_column
from silverline.plans.bronze import BRONZE_SCHEMAS, RAW_SCHEMAS, check_entity
from silverline.sources import landed
from silverline.streaming.common import append_to_files, stream_table

#: Columns that are read of a CSV file in a stream, where headers can't be looked at first.
STREAM_CSV_COLUMNS = 50
LANDED_FILE = StructType([
    StructField("file_path", StringType()), StructField("content", StringType()),
    StructField("landed_at", TimestampType())])


def arrivals_to_bronze(files: DataFrame, entity: str = "orders",
                       load_date_mode: str = "FROM_PATH") -> DataFrame:
    """Bronze rows of a stream of landed files.

    Each file's run id comes from its landing time, so a file always gets the
    same id; the ingestion time is the processing time.
    """
    check_entity(entity)
    check_load_date_mode(load_date_mode)
    mine = (files.filter((landed.entity_of("file_path") == F.lit(entity))
                         & landed.extension("file_path").isin(*landed.FILE_TYPES))
            .withColumn("pipeline_run_id", run_id_from_time("landed_at")))
    rows = landed.read_raw(mine, None, RAW_SCHEMAS[entity], carry=["pipeline_run_id"],
                           csv_columns=STREAM_CSV_COLUMNS)
    stamped = rows.withColumns({
        "source_file_name": base_name("file_path"),
        "ingestion_timestamp": F.current_timestamp(),
        "load_date": load_date_column(load_date_mode),
    })
    return stamped.select(*BRONZE_SCHEMAS[entity].fieldNames())


def ingest_arrivals(spark: SparkSession, landing_folder: str, landing_name: str,
                    target: str, checkpoint: str, entity: str = "orders",
                    files_per_trigger: int | None = None) -> StreamingQuery:
    """Bring every new landed file of ``entity`` into ``target`` exactly once.

    ``target`` is this stream's own bronze table (partitioned by load day); the
    file sink's commit log makes each file's rows appear once even when the
    query is stopped and restarted, and a rerun with nothing new adds nothing.
    """
    files = stream_table(spark, landing_folder, landing_name, LANDED_FILE, files_per_trigger)
    return append_to_files(arrivals_to_bronze(files, entity), target, checkpoint, ["load_date"])
