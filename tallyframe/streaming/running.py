"""Running aggregates over files read as a stream, kept in an update-log table.

A running report is a Structured Streaming aggregation in ``update`` mode:
Spark keeps the per-key state in its state store (checkpointed), and each
micro-batch emits only the keys whose aggregate changed. The sink
(``foreachBatch``) appends those rows to ``<table>/batch_id=<n>``. The current
result is, per key, the row of the highest batch id.

Restarts are safe: the checkpoint records which batches were committed, and a
batch that ran but was not committed is replayed with the same id and the
same content, so its rows duplicate exactly and collapse on read. Nothing is
ever overwritten or deleted.

A long-running stream's log grows with every micro-batch. ``compact_update_log``
writes the latest row per key up to batch M into ``<table>.compacted/upto=M``;
readers then take the newest compaction plus only the log partitions after
M (partition pruning on ``batch_id``), so a read costs the key count plus the
recent batches, not the whole history.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH_ID = "batch_id"
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """New Parquet files arriving in ``folder`` (matching ``file_glob``) as a streaming frame.

    A stateful query keeps as many state partitions as the shuffle partition
    setting it starts with, for the life of its checkpoint. ``state_partitions``
    fixes that number for this stream only and keeps its state in RocksDB, on
    disk instead of in executor memory: the stream is built in a new session
    (same cluster, own SQL settings), so the caller's settings stay as they
    are. ``None`` keeps the caller's settings.

    ``max_files_per_trigger`` bounds a micro-batch; further files wait for the next one.
    """
    if state_partitions:
        spark = spark.newSession()
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start_update_log(
    aggregated: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start writing a streaming aggregation's changed rows to an update-log table.

    ``available_now`` processes everything present and stops; otherwise the
    query keeps running with the default trigger.
    """

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_ID, F.lit(batch_id).cast("long")).write.mode("append").partitionBy(BATCH_ID).parquet(
            table_path
        )

    writer = aggregated.writeStream.outputMode("update").foreachBatch(append_batch).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _compactions_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}.compacted"


def _latest_compaction(
    spark: SparkSession, table_path: str, full: T.StructType, before: int | None = None
) -> int | None:
    """The highest batch id folded into a compaction (one below ``before`` if given), from the folder names alone."""
    try:
        files = spark.read.schema(full).parquet(_compactions_path(table_path)).inputFiles()
    except AnalysisException:
        return None
    found = [int(m.group(1)) for f in files if (m := re.search(r"/upto=(\d+)/", f))]
    return max((upto for upto in found if before is None or upto < before), default=None)


def read_update_log(
    spark: SparkSession, table_path: str, schema: T.StructType, keys: Sequence[str], before: int | None = None
) -> DataFrame:
    """The current result of an update-log table: per key (nulls included), its latest row.

    With ``before``, only batches with smaller ids count: what the table held when that batch began.
    """
    values = [f.name for f in schema.fields if f.name not in keys]
    full = T.StructType([*schema.fields, T.StructField(BATCH_ID, T.LongType())])
    try:
        log = spark.read.schema(full).parquet(table_path)
    except AnalysisException:
        # No micro-batch has written yet: the result is empty.
        log = spark.createDataFrame([], full)
    if before is not None:
        log = log.where(F.col(BATCH_ID) < before)
    upto = _latest_compaction(spark, table_path, full, before)
    if upto is not None:
        compacted = spark.read.schema(full).parquet(f"{_compactions_path(table_path)}/upto={upto}")
        log = compacted.unionByName(log.where(F.col(BATCH_ID) > upto))
    latest = F.max(F.struct(F.col(BATCH_ID), *[F.col(v) for v in values])).alias("__latest")
    return log.groupBy(*keys).agg(latest).select(
        *keys, *[F.col(f"__latest.{v}").alias(v) for v in values]
    )


def compact_update_log(spark: SparkSession, table_path: str, schema: T.StructType, keys: Sequence[str]) -> int | None:
    """Fold the log up to its newest batch into one row per key; return that batch id (None if empty).

    Safe while the stream runs: batches written later have higher ids and
    are still read from the log.
    """
    full = T.StructType([*schema.fields, T.StructField(BATCH_ID, T.LongType())])
    try:
        log = spark.read.schema(full).parquet(table_path)
    except AnalysisException:
        return None
    newest = log.agg(F.max(BATCH_ID)).first()[0]
    if newest is None:
        return None
    values = [f.name for f in schema.fields if f.name not in keys]
    latest_ids = log.where(F.col(BATCH_ID) <= newest)
    upto = _latest_compaction(spark, table_path, full)
    if upto is not None:
        latest_ids = spark.read.schema(full).parquet(f"{_compactions_path(table_path)}/upto={upto}").unionByName(
            latest_ids.where(F.col(BATCH_ID) > upto)
        )
    latest = F.max(F.struct(F.col(BATCH_ID), *[F.col(v) for v in values])).alias("__latest")
    folded = latest_ids.groupBy(*keys).agg(latest).select(
        *keys, *[F.col(f"__latest.{v}").alias(v) for v in values], F.col(f"__latest.{BATCH_ID}").alias(BATCH_ID)
    )
    folded.write.parquet(f"{_compactions_path(table_path)}/upto={newest}")
    return newest


def run_to_completion(
    spark: SparkSession, aggregated: DataFrame, table_path: str, checkpoint: str, keys: Sequence[str]
) -> DataFrame:
    """Process all available input into the update log, then return the current result read with ``spark``."""
    query = start_update_log(aggregated, table_path, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_update_log(spark, table_path, aggregated.schema, keys)
