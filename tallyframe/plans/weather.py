"""Weather reports: lowest minimum-temperature reading per station.

The kind filter is a plain column predicate, so it is pushed into the Parquet
scan (``PushedFilters`` shows it for the exact match) and only the station,
kind and value columns are read. The per-station minimum combines map-side;
the five hot stations holding a tenth of all rows cost one partial row per
input partition each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.aggregate import match_counts
from tallyframe.operators.quarantine import failed_checks, write_with_quarantine
from tallyframe.plans.ingest import MISSING_VALUE
from tallyframe.sources.tables import READINGS, read_table

MIN_TEMP_KIND = "TMIN"
TENTHS_PER_DEGREE = 10.0


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


def kind_matches(kind: str, match: str = "equals") -> Column:
    """Predicate on the ``kind`` column: exact (``equals``) or case-sensitive substring (``contains``)."""
    if match == "equals":
        return F.col("kind") == kind
    if match == "contains":
        return F.col("kind").contains(kind)
    raise ValueError(f"match must be 'equals' or 'contains', not {match!r}")


def min_reading(readings: DataFrame, kind: str, match: str, divisor: float | None, out_col: str) -> DataFrame:
    """Per station with matching rows: the smallest value, optionally divided (in double)."""
    value = F.col("value") if divisor is None else F.col("value").cast("double") / F.lit(divisor)
    return readings.where(kind_matches(kind, match)).groupBy("station").agg(F.min(value).alias(out_col))


def min_temp_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest reading per station in degrees, kind matched by substring."""
    return min_reading(_readings(spark, tables_dir), MIN_TEMP_KIND, "contains", TENTHS_PER_DEGREE, "min_temp")


def min_temp_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest reading per station in tenths, kind matched exactly."""
    return min_reading(_readings(spark, tables_dir), MIN_TEMP_KIND, "equals", None, "min_value")


def reading_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after the substring filter on the kind, in one pass."""
    return match_counts(_readings(spark, tables_dir).select("kind"), kind_matches(MIN_TEMP_KIND, "contains"))


MIN_TEMP_SCALED_SQL = """
SELECT station, min(CAST(value AS DOUBLE) / 10) AS min_temp
FROM readings WHERE contains(kind, 'TMIN') GROUP BY station
"""

MIN_TEMP_RAW_SQL = """
SELECT station, min(value) AS min_value FROM readings WHERE kind = 'TMIN' GROUP BY station
"""

READING_COUNTS_SQL = """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE contains(kind, 'TMIN')) AS n_matching FROM readings
"""


def daily_range(readings: DataFrame) -> DataFrame:
    """Per station and day with usable exact TMAX and TMIN readings: the highest TMAX, lowest TMIN and their gap.

    Null values and the -9999 missing marker are skipped. One conditional
    aggregate over (station, day) after a kind filter that reaches the scan.
    """
    usable = F.col("value").isNotNull() & (F.col("value") != F.lit(-9999.0))
    pairs = readings.where(F.col("kind").isin("TMAX", "TMIN") & F.col("day").isNotNull())
    per_day = pairs.groupBy("station", "day").agg(
        F.max(F.when((F.col("kind") == "TMAX") & usable, F.col("value"))).alias("tmax"),
        F.min(F.when((F.col("kind") == "TMIN") & usable, F.col("value"))).alias("tmin"),
    )
    return per_day.where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull()).select(
        "station", "day", "tmax", "tmin", (F.col("tmax").cast("double") - F.col("tmin").cast("double")).alias("range")
    )


def station_daily_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily temperature range per station, in tenths, from exact TMAX and TMIN readings."""
    return daily_range(_readings(spark, tables_dir))


STATION_DAILY_RANGE_SQL = """
WITH d AS (
  SELECT station, day,
         max(value) FILTER (WHERE kind = 'TMAX' AND value IS NOT NULL AND value <> -9999) AS tmax,
         min(value) FILTER (WHERE kind = 'TMIN' AND value IS NOT NULL AND value <> -9999) AS tmin
  FROM readings WHERE kind IN ('TMAX', 'TMIN') AND day IS NOT NULL GROUP BY station, day)
SELECT station, day, tmax, tmin, CAST(tmax AS DOUBLE) - CAST(tmin AS DOUBLE) AS range
FROM d WHERE tmax IS NOT NULL AND tmin IS NOT NULL
"""


# --- climate from raw lines ---------------------------------------------------

NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def monthly_climate(lines: DataFrame, path: str) -> DataFrame:
    """Temperature means and precipitation per station and month, from comma-separated observation lines.

    ``value`` holds one line with the eight fields of a reading. Lines without
    eight fields, a real day and a value go to the quarantine table under
    ``path``. Readings that failed a quality check are left out, and equal lines
    count once.
    """
    fields = F.split("value", ",")
    named = [F.get(fields, place).alias(field.name) for place, field in enumerate(READINGS.fields)]
    parsed = lines.select("value", F.size(fields).alias("n_fields"), F.struct(*named).alias("field"))
    day, number = F.col("field.day"), F.col("field.value")
    date = F.concat_ws("-", F.substring(day, 1, 4), F.substring(day, 5, 2), F.substring(day, 7, 2)).try_cast("date")
    reading = F.when(number.rlike(NUMBER), number.try_cast("double"))
    bad = failed_checks(
        [
            ((F.col("n_fields") != len(READINGS.fields)) | F.col("value").rlike("[\\r\\n]"), "not one line of eight fields"),
            (~F.coalesce(day.rlike(r"^[0-9]{8}\z") & date.isNotNull(), F.lit(False)), "no real day"),
            (F.coalesce(F.abs(reading) == float("inf"), F.lit(True)) | (reading == MISSING_VALUE), "no value"),
        ]
    )
    usable = write_with_quarantine(parsed, bad, path).valid
    passed = usable.where((F.col("field.qflag") == "") & F.col("field.kind").isin("TMAX", "TMIN", "PRCP"))
    readings = passed.select("value", "field").dropDuplicates(["value"]).select(
        "field.station",
        F.substring("field.day", 1, 6).cast("int").alias("month"),
        F.col("field.day").alias("day"),
        F.col("field.kind").alias("kind"),
        (F.col("field.value").cast("double") / 10).alias("amount"),
    )
    of = lambda kind: F.when(F.col("kind") == kind, F.col("amount"))
    return readings.groupBy("station", "month").agg(
        F.avg(of("TMAX")).alias("mean_tmax"),
        F.avg(of("TMIN")).alias("mean_tmin"),
        F.sum(of("PRCP")).alias("precip_mm"),
        F.countDistinct("day").alias("n_days"),
    )


STATION_MONTHLY_CLIMATE_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM readings
  WHERE TRY_CAST(try_strptime(CAST(day AS VARCHAR), '%Y%m%d') AS DATE) IS NOT NULL AND length(CAST(day AS VARCHAR)) = 8
    AND isfinite(value) AND value <> -9999 AND coalesce(qflag, '') = '' AND kind IN ('TMAX', 'TMIN', 'PRCP')
    AND NOT regexp_matches(concat(station, mflag, sflag, obs_time), '[,\\r\\n]'))
SELECT station, CAST(day // 100 AS INTEGER) AS month,
       avg(CAST(CAST(value AS VARCHAR) AS DOUBLE) / 10) FILTER (WHERE kind = 'TMAX') AS mean_tmax,
       avg(CAST(CAST(value AS VARCHAR) AS DOUBLE) / 10) FILTER (WHERE kind = 'TMIN') AS mean_tmin,
       sum(CAST(CAST(value AS VARCHAR) AS DOUBLE) / 10) FILTER (WHERE kind = 'PRCP') AS precip_mm,
       count(DISTINCT day) AS n_days
FROM r GROUP BY station, day // 100
"""
