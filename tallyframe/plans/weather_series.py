"""Weather series per station: gaps with their last valid reading, cold spells, and yearly quantiles.

Readings are first reduced to one row per station and day (and kind), so a station
with a third of all readings still has at most one row per calendar day. The
windows that follow the days of a station therefore stay small at any data size.

Quantiles come from summaries: one KLL sketch per station, kind and month, stored as
a table. A longer period merges the sketches of its months and never reads the
readings again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.plans.ingest import MISSING_VALUE
from tallyframe.session import stored
from tallyframe.sources.tables import read_table

SKETCH_SIZE = 1_600  # items a sketch keeps; ranks are then off by about 0.2 %, and exact for fewer readings
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def usable_value() -> Column:
    """Whether ``value`` is a finite number other than the missing marker; never null."""
    value = F.col("value")
    return F.coalesce(~F.isnan(value) & (F.abs(value) != float("inf")) & (value != MISSING_VALUE), F.lit(False))


def calendar_date(day: Column) -> Column:
    """The date of a yyyymmdd number, or null if there is no such day."""
    text = F.when(day.between(10_000_000, 99_999_999), day.cast("string"))
    return F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)).try_cast("date")


# --- gaps ---------------------------------------------------------------------


def last_valid_before_gaps(readings: DataFrame) -> DataFrame:
    """Per station, kind and day with an unusable reading: the day and value of the latest valid reading before it.

    Of several valid readings on that day, the lowest counts. Both are null if there is none.
    """
    days = readings.where(F.col("day").isNotNull()).groupBy("station", "kind", "day").agg(
        F.min(F.when(usable_value(), F.col("value"))).alias("lowest"), F.bool_or(~usable_value()).alias("has_gap")
    )
    earlier = Window.partitionBy("station", "kind").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    valid = F.when(F.col("lowest").isNotNull(), F.struct("day", "lowest"))
    found = days.withColumn("last", F.last(valid, ignorenulls=True).over(earlier)).where("has_gap")
    return found.select("station", "kind", "day", F.col("last.day").alias("last_day"), F.col("last.lowest").alias("last_value"))


def last_valid_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest valid reading before each unusable one, to fill gaps."""
    return last_valid_before_gaps(read_table(spark, tables_dir, "readings"))


LAST_VALID_READING_SQL = """
WITH days AS (
  SELECT station, kind, day,
         min(value) FILTER (WHERE isfinite(value) AND value <> -9999) AS lowest,
         bool_or(NOT coalesce(isfinite(value) AND value <> -9999, false)) AS has_gap
  FROM readings WHERE day IS NOT NULL GROUP BY ALL),
gaps AS (SELECT * FROM days WHERE has_gap),
valid AS (SELECT * FROM days WHERE lowest IS NOT NULL)
SELECT g.station, g.kind, g.day, max(v.day) AS last_day, arg_max(v.lowest, v.day) AS last_value
FROM gaps g LEFT JOIN valid v ON v.station = g.station AND v.kind = g.kind AND v.day < g.day
GROUP BY g.station, g.kind, g.day
"""


# --- cold spells --------------------------------------------------------------


def longest_cold_spells(readings: DataFrame) -> DataFrame:
    """Per station with a day below zero: its longest run of such days on consecutive dates, ties to the earliest.

    A day is below zero if the lowest of its valid TMIN readings is. Days without a reading end a run.
    """
    dated = readings.where((F.col("kind") == "TMIN") & usable_value()).withColumn("date", calendar_date(F.col("day")))
    lowest = dated.where(F.col("date").isNotNull()).groupBy("station", "date").agg(F.min("value").alias("lowest"))
    # Consecutive dates are equally far ahead of their place among the station's cold days.
    place = F.row_number().over(Window.partitionBy("station").orderBy("date"))
    cold = lowest.where("lowest < 0").withColumn("run", F.date_sub("date", place))
    runs = cold.groupBy("station", "run").agg(
        F.count(F.lit(1)).alias("n_days"), F.min("date").alias("first"), F.max("date").alias("last")
    )
    earliest_longest = F.struct("n_days", -F.unix_date("first"))
    best = runs.groupBy("station").agg(F.max_by(F.struct("first", "last", "n_days"), earliest_longest).alias("best"))
    number = lambda date: F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)
    return best.select(
        "station", number("best.first").alias("first_day"), number("best.last").alias("last_day"), F.col("best.n_days").alias("n_days")
    )


def station_cold_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest run of days below zero at each station."""
    return longest_cold_spells(read_table(spark, tables_dir, "readings"))


_DATE = "CASE WHEN day BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(day AS VARCHAR), '%Y%m%d') AS DATE) END"

STATION_COLD_SPELLS_SQL = f"""
WITH dated AS (
  SELECT station, {_DATE} AS date, value FROM readings WHERE kind = 'TMIN' AND isfinite(value) AND value <> -9999),
cold AS (
  SELECT station, date FROM dated WHERE date IS NOT NULL GROUP BY station, date HAVING min(value) < 0),
starts AS (
  SELECT station, date,
         lag(date) OVER w IS NULL OR date - lag(date) OVER w > 1 AS begins
  FROM cold WINDOW w AS (PARTITION BY station ORDER BY date)),
numbered AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY station ORDER BY date) AS run FROM starts),
runs AS (SELECT station, min(date) AS f, max(date) AS l, count(*) AS n_days FROM numbered GROUP BY station, run)
SELECT station, CAST(strftime(f, '%Y%m%d') AS INTEGER) AS first_day, CAST(strftime(l, '%Y%m%d') AS INTEGER) AS last_day, n_days
FROM runs QUALIFY row_number() OVER (PARTITION BY station ORDER BY n_days DESC, f) = 1
"""


# --- quantiles ----------------------------------------------------------------


def monthly_summaries(readings: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One mergeable sketch of the values per station, kind (TMAX, TMIN) and month (yyyymm)."""
    dated = readings.where(F.col("kind").isin("TMAX", "TMIN") & usable_value() & calendar_date(F.col("day")).isNotNull())
    month = F.floor(F.col("day") / 100).cast("int").alias("month")
    return dated.groupBy("station", "kind", month).agg(F.kll_sketch_agg_float("value", size).alias("summary"))


def period_quantiles(summaries: DataFrame, period: Column, size: int = SKETCH_SIZE) -> DataFrame:
    """Number of readings and quantiles per station, kind and period, from monthly summaries alone.

    ``period`` is made from ``month`` and names the column, such as a year, a season or a decade.
    """
    merged = summaries.groupBy("station", "kind", period).agg(F.kll_merge_agg_float("summary", size).alias("summary"))
    quantile = lambda share: F.kll_sketch_get_quantile_float("summary", F.lit(share))
    return merged.select(
        *[name for name in merged.columns if name != "summary"],
        F.kll_sketch_get_n_float("summary").alias("n_readings"),
        *[quantile(share).alias(name) for name, share in QUANTILES.items()],
    )


def station_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store monthly temperature summaries, then answer yearly quantiles from them."""
    summaries = stored(monthly_summaries(read_table(spark, tables_dir, "readings")), "temperature_summaries")
    return period_quantiles(summaries, F.floor(F.col("month") / 100).cast("int").alias("year"))
