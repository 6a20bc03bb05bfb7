"""Keyed merges of batches into a stored table (copy-on-write, per key bucket).

Without a table format that supports ``MERGE`` (Delta Lake, Iceberg), a
keyed upsert is a rewrite. To keep a merge's cost proportional to its batch,
not to the table, keys are hashed into a fixed number of buckets and a merge
rewrites only the buckets its batch touches. Layout under the table path:

* ``snapshots/<id>/key_bucket=<b>/``: the rows of bucket b as written by
  commit ``<id>``, never modified;
* ``log/``: an append-only Parquet log, one row per (applied batch, touched
  bucket): ``seq``, ``batch_id``, ``bucket``, ``snapshot``, and the table's
  number of ``buckets``; opening the table with another number is an error.

The current table is, per bucket, the snapshot of its latest log row. A
commit's log rows are written in one file after its data, so a job that dies
mid-write leaves an unreferenced folder and the table as it was. A batch
whose id is already in the log is skipped, which makes re-applying a batch
harmless even for additive merges. Old snapshots stay until an operator
removes them; nothing here deletes files. One writer at a time per table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("buckets", T.IntegerType()),
    ]
)
BUCKET_COL = "key_bucket"
# Size the bucket count so a bucket holds about a task's worth of data (say
# 0.5-1 GB); a merge then rewrites only the buckets its keys fall into.
DEFAULT_BUCKETS = 16


class SnapshotTable:
    """A keyed table stored as per-bucket snapshots plus a commit log (see module docstring)."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key
        self.buckets = buckets

    def bucket_of(self) -> Column:
        """The bucket of each row's key (stable across runs and machines)."""
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int")

    def _log_frame(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/log")
        except AnalysisException:
            return None

    def _state(self, batch_id: str | None = None) -> tuple[bool, dict[int, str], int]:
        """(batch applied?, latest snapshot per bucket, highest seq) from one aggregate over the log.

        At most one row per bucket reaches the driver, however long the log.
        """
        log = self._log_frame()
        if log is None:
            return False, {}, 0
        rows = (
            log.groupBy("bucket")
            .agg(
                F.max(F.when(F.col("snapshot").isNotNull(), F.struct("seq", "snapshot"))).alias("latest"),
                F.max("seq").alias("seq"),
                F.max((F.col("batch_id") == F.lit(batch_id)).cast("int")).alias("applied"),
                F.max("buckets").alias("buckets"),
            )
            .collect()
        )
        stored = max((r.buckets for r in rows if r.buckets), default=self.buckets)
        if stored != self.buckets:
            raise ValueError(f"{self.path} has {stored} key buckets, not {self.buckets}; open it with buckets={stored}")
        applied = any(r.applied == 1 for r in rows)
        latest = {r.bucket: r.latest.snapshot for r in rows if r.latest is not None}
        return applied, latest, max((r.seq for r in rows), default=0)

    def applied_batches(self) -> set[str]:
        """Ids of the batches merged so far (for inspection; reads the whole log)."""
        log = self._log_frame()
        return set() if log is None else {r.batch_id for r in log.select("batch_id").distinct().collect()}

    def _read(self, parts: dict[int, str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.path}/snapshots/{snap}/{BUCKET_COL}={b}" for b, snap in sorted(parts.items())]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def current(self) -> DataFrame:
        """The current table; an empty frame before the first commit."""
        return self._read(self._state()[1])

    def merge(self, batch: DataFrame, batch_id: str, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
        """Merge ``batch`` with ``combine(current, batch)`` unless ``batch_id`` was applied; return the table.

        Only the buckets holding the batch's keys are read and rewritten.
        """
        applied, latest, last_seq = self._state(batch_id)
        if applied:
            return self._read(latest)
        # At most ``buckets`` small integers reach the driver.
        touched = sorted(r[0] for r in batch.select(self.bucket_of().alias("b")).distinct().collect())
        seq = last_seq + 1
        if not touched:
            entries = [(seq, batch_id, -1, None, self.buckets)]
        else:
            before = self._read({b: latest[b] for b in touched if b in latest})
            merged = combine(before, batch).select(*[f.name for f in self.schema.fields])
            snapshot = uuid.uuid4().hex
            # One shuffle groups each bucket's rows, so a bucket becomes one file,
            # not one per task; adaptive execution splits a large bucket over several tasks.
            bucketed = merged.withColumn(BUCKET_COL, self.bucket_of()).hint("rebalance", F.col(BUCKET_COL))
            bucketed.write.partitionBy(BUCKET_COL).parquet(f"{self.path}/snapshots/{snapshot}")
            entries = [(seq, batch_id, b, snapshot, self.buckets) for b in touched]
            latest.update({b: snapshot for b in touched})
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return self._read(latest)


def keep_latest(key: str, order: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Combine rule: per non-null ``key``, keep the row with the highest ``order`` (an idempotent merge)."""

    def combine(current: DataFrame, batch: DataFrame) -> DataFrame:
        rows = current.unionByName(batch.select(*current.columns)).where(F.col(key).isNotNull())
        values = [c for c in current.columns if c not in (key, order)]
        latest = F.max(F.struct(F.col(order), *[F.col(v) for v in values])).alias("__latest")
        return rows.groupBy(key).agg(latest).select(key, *[F.col(f"__latest.{c}").alias(c) for c in (order, *values)])

    return combine


def add_totals(key: str, sums: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Combine rule: per ``key``, add the batch's partial sums to the stored ones (null + null stays null)."""

    def combine(current: DataFrame, batch: DataFrame) -> DataFrame:
        rows = current.unionByName(batch.select(*current.columns))
        return rows.groupBy(key).agg(*[F.sum(c).alias(c) for c in sums])

    return combine
