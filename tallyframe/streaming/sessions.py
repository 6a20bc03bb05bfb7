"""Rating sessions of users over ratings that arrive as a stream, late ones included.

A session is a run of a user's ratings with no pause longer than ``PAUSE``
seconds. A late rating can lengthen a session or join two, so no watermark closes
one. The sessions are the stream's state and its result at once: an update log
whose rows are written per micro-batch. Each batch is reduced to one row per user and
half hour before it is shuffled, since ratings of the same half hour always share
a session; it then meets the sessions of its own users only. A session that is
joined to an earlier one stays in the log as a row without ratings, which readers skip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyframe.session import fresh_dir
from tallyframe.sources.tables import SCHEMAS
from tallyframe.streaming.jobs import FILES_PER_BATCH
from tallyframe.streaming.running import BATCH_ID, read_file_stream, read_update_log

PAUSE = 1_800
KEYS = ["user_id", "session_start"]
SESSIONS = T.StructType([T.StructField(name, T.LongType()) for name in [*KEYS, "session_end", "n_ratings"]])


def sessions_of_batch(ratings: DataFrame, known: DataFrame) -> DataFrame:
    """The sessions that new ratings open or change, given all ``known`` ones.

    Known sessions that end up inside an earlier one come back with no ratings.
    Rows without a user or a time are ignored; equal rows count each time.
    """
    timed = ratings.where("user_id IS NOT NULL AND ts IS NOT NULL")
    half_hour = F.col("ts") - F.pmod("ts", F.lit(PAUSE))
    new = timed.groupBy("user_id", half_hour.alias("half_hour")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("n_ratings")
    )
    new = new.drop("half_hour").withColumn("known_start", F.lit(None).cast("long"))
    known = known.join(new.select("user_id").distinct(), "user_id", "left_semi")
    parts = new.unionByName(known.withColumn("known_start", F.col("session_start")))

    in_order = Window.partitionBy("user_id").orderBy("session_start")
    before = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("session_start") - before <= PAUSE, 0).otherwise(1)
    numbered = parts.withColumn("opens", opens).withColumn("session", F.sum("opens").over(in_order))
    merged = numbered.groupBy("user_id", "session").agg(
        F.min("session_start").alias("first"),
        F.max("session_end").alias("last"),
        F.sum("n_ratings").alias("n"),
        F.collect_set("known_start").alias("known_starts"),
        F.max(F.col("known_start").isNull()).alias("changed"),
    )
    starts = F.explode(F.array_union(F.array("first"), "known_starts")).alias("session_start")
    rows = merged.where("changed").select("user_id", starts, "first", "last", "n")
    stays = F.col("session_start") == F.col("first")
    return rows.select(
        *KEYS,
        F.when(stays, F.col("last")).otherwise(F.col("session_start")).alias("session_end"),
        F.when(stays, F.col("n")).otherwise(0).alias("n_ratings"),
    )


def start_rating_sessions(ratings: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Add all ratings that wait in a stream to the sessions in ``table_path``, then stop.

    Started again with the same checkpoint, it goes on after the last finished batch. A
    batch that was cut off runs again on the sessions of the batches before it.
    """

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        known = read_sessions(batch.sparkSession, table_path, before=batch_id)
        changed = sessions_of_batch(batch, known).withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
        changed.write.mode("append").partitionBy(BATCH_ID).parquet(table_path)

    writer = ratings.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def read_sessions(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame:
    """The current sessions, or those that the batches ``before`` a given one left."""
    return read_update_log(spark, table_path, SESSIONS, KEYS, before).where("n_ratings > 0")


def stream_rating_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions in which users rate films, over ratings read as a stream: when each began and ended, and its ratings."""
    ratings = read_file_stream(spark, tables_dir, SCHEMAS["ratings"], "ratings.parquet", FILES_PER_BATCH)
    work = fresh_dir(spark, "stream_rating_sessions")
    query = start_rating_sessions(ratings, f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    return read_sessions(spark, f"{work}/table")


STREAM_RATING_SESSIONS_SQL = """
WITH r AS (
  SELECT user_id, ts, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pause
  FROM ratings WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (
  SELECT user_id, ts, count(*) FILTER (pause IS NULL OR pause > 1800) OVER (PARTITION BY user_id ORDER BY ts) AS session
  FROM r)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_ratings
FROM s GROUP BY user_id, session
"""
