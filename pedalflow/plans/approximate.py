"""Approximate monthly summaries of the stored final trips.

Percentiles of trip duration, distinct bikes and distinct routes per month
come from mergeable sketches; frequent start stations from partial counts.
All of them take ``(spark, tables_dir)`` and read ``final_trips``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.operators import sketches
from pedalflow.plans.indicators import final_trips

# Duration percentiles reported per month and their column names.
DURATION_QUANTILES = (0.5, 0.9, 0.99)
DURATION_QUANTILE_NAMES = ("p50", "p90", "p99")

# Share of a month's trips above which a start station is reported.
HEAVY_STATION_SHARE = 0.01


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of trip duration per month."""
    trips = final_trips(spark, tables_dir)
    return sketches.monthly_quantiles(trips, "trip_duration", DURATION_QUANTILES, DURATION_QUANTILE_NAMES)


def approx_distinct_bikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct bikes used per month."""
    trips = final_trips(spark, tables_dir)
    return sketches.monthly_distinct(trips, F.col("bike_id"), "distinct_bikes")


def approx_distinct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct directed station pairs per month."""
    trips = final_trips(spark, tables_dir)
    pair = sketches.pair_or_null("start_station_id", "end_station_id")
    return sketches.monthly_distinct(trips, pair, "distinct_routes")


def approx_heavy_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start stations holding more than 1% of their month's trips, with trip counts."""
    trips = final_trips(spark, tables_dir)
    return sketches.monthly_heavy_hitters(trips, "start_station_id", HEAVY_STATION_SHARE, "est_trips")


# Stations above the share, with their exact counts.
APPROX_HEAVY_STATIONS_SQL = f"""
WITH counts AS (
  SELECT year_month, start_station_id, count(*)::BIGINT AS est_trips
  FROM final_trips WHERE start_station_id IS NOT NULL GROUP BY ALL
), totals AS (
  SELECT year_month, count(*) AS month_rows FROM final_trips GROUP BY year_month
)
SELECT year_month, start_station_id, est_trips
FROM counts JOIN totals USING (year_month)
WHERE est_trips > month_rows * {HEAVY_STATION_SHARE}
"""
