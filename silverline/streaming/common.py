"""Stream sources, keyed-update sinks and their latest-per-key view."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

BATCH = "_batch_id"


def stream_table(spark: SparkSession, folder: str, name: str, schema: StructType,
                 files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the table ``<name>.parquet`` in ``folder``.

    The path is a glob, ``<name>.parquet*``, so the table may be one file or a
    folder of files, and later deliveries such as ``<name>.parquet-<n>`` are
    picked up by later triggers.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet*")


def run_available(writer) -> StreamingQuery:
    """Process everything available now, then stop; returns the finished query."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def append_to_files(stream: DataFrame, path: str, checkpoint: str,
                    partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once file commits."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return run_available(writer)


def upsert_batches(stream: DataFrame, path: str, checkpoint: str,
                   fold: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> StreamingQuery:
    """Write each micro-batch of an update-mode stream to its own folder.

    A replayed batch rewrites exactly its own folder, so the table is the same
    whether or not a batch ran twice.  ``latest_per_key`` gives the current
    value of every key.  ``fold`` reduces a batch before it is written; then the
    reader combines the batches and the stream itself needs no state.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fold(batch).withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{path}/{BATCH}={batch_id}")

    writer = (stream.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return run_available(writer)


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str],
                   schema: StructType) -> DataFrame:
    """The last written value of every key of an upsert table (``schema`` without the batch)."""
    schema = StructType(list(schema.fields))
    rows = spark.read.schema(schema.add(BATCH, LongType())).parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return rows.withColumn("_pos", F.row_number().over(w)).filter("_pos = 1").drop("_pos", BATCH)
