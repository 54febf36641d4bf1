"""Flight-leg jobs: exact, list and range filters, saved counts and carrier buckets.

All predicates here are plain comparisons on scalar columns, so Spark pushes
them into the Parquet scan (``PushedFilters``) and reads only the selected
columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import facets, filters
from quarry.sources.tables import read_table


def _legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flight_legs")


def cancelled_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs whose cancelled flag is exactly true."""
    df = _legs(spark, tables_dir).select("flight_num", "departed_at", "carrier", "cancelled")
    return df.where(filters.term("cancelled", True))


def legs_to_weather(
    spark: SparkSession, tables_dir: str, weather: tuple[str, ...] = ("Rain", "Snow", "Heavy Fog")
) -> DataFrame:
    """Legs whose destination weather is one of the exact values."""
    df = _legs(spark, tables_dir).select("flight_num", "departed_at", "dest_weather")
    return df.where(filters.terms("dest_weather", weather))


def carrier_weather_delays(
    spark: SparkSession,
    tables_dir: str,
    carrier: str = "Pelican Air",
    weather: str = "Sunny",
    min_delay: int = 60,
) -> DataFrame:
    """Legs meeting a carrier, a destination weather and a minimum delay; unscored."""
    df = _legs(spark, tables_dir).select(
        "flight_num", "departed_at", "flight_delay_min", "carrier", "dest_weather"
    )
    return df.where(
        filters.term("carrier", carrier)
        & filters.term("dest_weather", weather)
        & filters.value_range("flight_delay_min", gte=min_delay)
    ).select("flight_num", "departed_at", "flight_delay_min", F.lit(0.0).alias("_score"))


def weather_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs whose origin and destination weather differ (both known)."""
    df = _legs(spark, tables_dir).select("flight_num", "departed_at", "origin_weather", "dest_weather")
    return df.where(filters.compare_fields("origin_weather", "dest_weather"))


def _count_flights(df: DataFrame) -> DataFrame:
    return df.agg(facets.value_count("flight_num").alias("flights_count"))


def short_flights(spark: SparkSession, tables_dir: str, low: float = 0, high: float = 1000) -> DataFrame:
    """One row: legs strictly between ``low`` and ``high`` kilometres."""
    df = _legs(spark, tables_dir).select("flight_num", "distance_km")
    return _count_flights(df.where(filters.value_range("distance_km", gt=low, lt=high)))


def cancelled_abroad(
    spark: SparkSession, tables_dir: str, weather: tuple[str, ...] = ("Clear", "Cloudy")
) -> DataFrame:
    """One row: cancelled international legs to the given weather."""
    df = _legs(spark, tables_dir).select(
        "flight_num", "origin_country", "dest_country", "cancelled", "dest_weather"
    )
    return _count_flights(
        df.where(
            filters.compare_fields("origin_country", "dest_country")
            & filters.term("cancelled", True)
            & filters.terms("dest_weather", weather)
        )
    )


def monday_delays(spark: SparkSession, tables_dir: str, day: int = 0, over: int = 60) -> DataFrame:
    """One row: legs on weekday ``day`` (Monday = 0) delayed more than ``over`` minutes."""
    df = _legs(spark, tables_dir).select("flight_num", "day_of_week", "flight_delay_min")
    return _count_flights(
        df.where(filters.term("day_of_week", day) & filters.value_range("flight_delay_min", gt=over))
    )


def carrier_metrics(spark: SparkSession, tables_dir: str, candidates: int = 10) -> DataFrame:
    """Metrics of the carriers with the most legs.

    Per carrier: legs, mean and maximum delay, total distance and cancelled
    legs. Only the ``candidates`` largest carriers are formed (ties by name).
    """
    df = _legs(spark, tables_dir).select("carrier", "flight_delay_min", "distance_km", "cancelled")
    return facets.bucket_metrics(
        df,
        "carrier",
        [
            F.count(F.lit(1)).alias("legs"),
            F.avg("flight_delay_min").alias("avg_delay_min"),
            F.max("flight_delay_min").alias("max_delay_min"),
            F.sum("distance_km").alias("sum_distance_km"),
            F.count(F.when(F.col("cancelled"), F.lit(1))).alias("cancelled_legs"),
        ],
        candidates=candidates,
    ).select("carrier", "legs", "avg_delay_min", "max_delay_min", "sum_distance_km", "cancelled_legs")


def carrier_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's cancellations and mean delay beside what the weather it met leads one to expect.

    What to expect of a leg is the share of cancelled legs, and the mean delay of the others,
    among all carriers' legs with the same weather at both ends. Legs whose cancelled flag is
    unknown are left out; unknown weather is a weather of its own.

    Legs are summed up per carrier and weather first, so only these few sums are shuffled.
    """
    legs = _legs(spark, tables_dir).where("cancelled is not null")
    delay = F.when(~F.col("cancelled"), F.col("flight_delay_min"))
    sums = legs.groupBy("carrier", "origin_weather", "dest_weather").agg(
        F.count("*").alias("legs"),
        F.count_if("cancelled").alias("cancelled"),
        F.sum(delay).alias("delay"),
        F.count(delay).alias("timed"),
    )
    met = Window.partitionBy("origin_weather", "dest_weather")
    usual_delay = F.try_divide(F.sum("delay").over(met), F.sum("timed").over(met))
    usual = sums.select(
        "*",
        (F.sum("cancelled").over(met) / F.sum("legs").over(met)).alias("usual_share"),
        usual_delay.alias("usual_delay"),
        (F.col("legs") - F.col("cancelled")).alias("flown"),
    )
    expected = F.sum(F.col("flown") * F.col("usual_delay"))
    return usual.groupBy("carrier").agg(
        F.sum("legs").alias("legs"),
        F.sum("cancelled").alias("cancelled"),
        F.sum(F.col("legs") * F.col("usual_share")).alias("expected_cancelled"),
        F.try_divide(F.sum("delay"), F.sum("timed")).alias("mean_delay_min"),
        F.try_divide(expected, F.sum(F.when(F.col("usual_delay").isNotNull(), F.col("flown")))).alias("expected_delay_min"),
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables registered as views under their names) for the
# jobs above with their default parameters; the tests compare the two.

CANCELLED_LEGS_SQL = "SELECT flight_num, departed_at, carrier, cancelled FROM flight_legs WHERE cancelled = true"

LEGS_TO_WEATHER_SQL = """
SELECT flight_num, departed_at, dest_weather FROM flight_legs WHERE dest_weather IN ('Rain', 'Snow', 'Heavy Fog')
"""

CARRIER_WEATHER_DELAYS_SQL = """
SELECT flight_num, departed_at, flight_delay_min, 0.0::DOUBLE AS _score FROM flight_legs
WHERE carrier = 'Pelican Air' AND dest_weather = 'Sunny' AND flight_delay_min >= 60
"""

WEATHER_CHANGES_SQL = """
SELECT flight_num, departed_at, origin_weather, dest_weather FROM flight_legs WHERE origin_weather <> dest_weather
"""

SHORT_FLIGHTS_SQL = "SELECT count(flight_num) AS flights_count FROM flight_legs WHERE distance_km > 0 AND distance_km < 1000"

CANCELLED_ABROAD_SQL = """
SELECT count(flight_num) AS flights_count FROM flight_legs
WHERE origin_country <> dest_country AND cancelled = true AND dest_weather IN ('Clear', 'Cloudy')
"""

MONDAY_DELAYS_SQL = "SELECT count(flight_num) AS flights_count FROM flight_legs WHERE day_of_week = 0 AND flight_delay_min > 60"

CARRIER_METRICS_SQL = """
SELECT carrier, count(*) AS legs, avg(flight_delay_min) AS avg_delay_min, max(flight_delay_min) AS max_delay_min,
       sum(distance_km) AS sum_distance_km, count(*) FILTER (WHERE cancelled) AS cancelled_legs
FROM flight_legs WHERE carrier IS NOT NULL GROUP BY carrier ORDER BY legs DESC, carrier LIMIT 10
"""

CARRIER_RELIABILITY_SQL = """
WITH legs AS (
  SELECT *, avg(cancelled::INT) OVER met AS share, avg(flight_delay_min) FILTER (WHERE NOT cancelled) OVER met AS delay
  FROM flight_legs WHERE cancelled IS NOT NULL WINDOW met AS (PARTITION BY origin_weather, dest_weather)
)
SELECT carrier, count(*) AS legs, count(*) FILTER (WHERE cancelled) AS cancelled, sum(share) AS expected_cancelled,
       avg(flight_delay_min) FILTER (WHERE NOT cancelled) AS mean_delay_min, avg(delay) FILTER (WHERE NOT cancelled) AS expected_delay_min
FROM legs GROUP BY 1
"""
