"""Structured Streaming jobs: continuous ingestion, routing, dedup and validation.

Every query keeps its progress and state in a checkpoint folder, so a stopped
query resumes where it left off: files already read are not read again and
keys already seen stay seen.  Stateful steps use Spark's state store (set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider for
large state); no Python runs per row.
"""
