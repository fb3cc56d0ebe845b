"""Station-level views of trips: names, flows, variants and the station table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.schemas import MONTH

SIDES = ("start", "end")


def station_uses(trips: DataFrame) -> DataFrame:
    """One row per trip and side: ``(year_month, side, station_id, station_name)``.

    Built with ``stack`` inside one projection, so both sides come from a
    single scan and no join is needed.
    """
    return trips.select(
        MONTH,
        F.expr(
            "stack(2, 'start', start_station_id, start_station_name, "
            "'end', end_station_id, end_station_name) as (side, station_id, station_name)"
        ),
    )


def lookup_station_names(trips: DataFrame) -> DataFrame:
    """One display name per month, side and station id: the smallest by binary order.

    ``names_seen`` counts the distinct names of that id on that side in that
    month. A NULL id is one group.
    """
    return station_uses(trips).groupBy(MONTH, "side", "station_id").agg(
        F.min("station_name").alias("station_name"),
        F.count_distinct("station_name").alias("names_seen"),
    )


def station_net_flow(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and net inflow (arrivals - departures) per month and station."""
    uses = station_uses(trips)
    return (
        uses.groupBy(MONTH, "station_id")
        .agg(
            F.count_if(F.col("side") == "start").alias("departures"),
            F.count_if(F.col("side") == "end").alias("arrivals"),
        )
        .withColumn("net", F.col("arrivals") - F.col("departures"))
    )


def station_name_variants(trips: DataFrame) -> DataFrame:
    """Every (station id, exact name) pair with its uses and first and last month."""
    return station_uses(trips).groupBy("station_id", "station_name").agg(
        F.count(F.lit(1)).alias("trips"),
        F.min(MONTH).alias("first_month"),
        F.max(MONTH).alias("last_month"),
    )


def station_summary(trips: DataFrame) -> DataFrame:
    """Station table of one batch of trips, keyed by id (NULL ids left out).

    Per id: ``station_name`` is the name most used in the latest month the id
    occurs in (ties to the smallest name); first and last month; trips counts
    start plus end uses. The name choice needs only per-(id, month, name)
    counts, which are small next to the trips.
    """
    uses = station_uses(trips).where(F.col("station_id").isNotNull())
    by_name = uses.groupBy("station_id", MONTH, "station_name").agg(F.count(F.lit(1)).alias("uses"))
    return summarise_name_counts(by_name)


def summarise_name_counts(by_name: DataFrame) -> DataFrame:
    """Station rows from ``(station_id, year_month, station_name, uses)`` counts."""
    pick = Window.partitionBy("station_id").orderBy(
        F.desc(MONTH), F.desc("uses"), F.asc_nulls_last("station_name")
    )
    per_id = by_name.groupBy("station_id").agg(
        F.min(MONTH).alias("first_month"),
        F.max(MONTH).alias("last_month"),
        F.sum("uses").alias("trips"),
    )
    named = (
        by_name.withColumn("pick", F.row_number().over(pick))
        .where(F.col("pick") == 1)
        .select("station_id", "station_name")
    )
    return per_id.join(named, "station_id").select(
        "station_id", "station_name", "first_month", "last_month", F.col("trips").cast("bigint")
    )


def station_name_counts(trips: DataFrame) -> DataFrame:
    """``(station_id, year_month, station_name, uses)`` over both sides, NULL ids left out."""
    uses = station_uses(trips).where(F.col("station_id").isNotNull())
    return uses.groupBy("station_id", MONTH, "station_name").agg(F.count(F.lit(1)).alias("uses"))


def round_trip_share(trips: DataFrame) -> DataFrame:
    """Trips, round trips (same non-NULL start and end id) and their percentage per month."""
    same = F.col("start_station_id") == F.col("end_station_id")
    return (
        trips.groupBy(MONTH)
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.coalesce(same, F.lit(False))).alias("round_trips"),
        )
        .withColumn("pct", F.try_divide(F.col("round_trips"), F.col("trips")) * 100)
    )


def merge_name_counts(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored and new ``(station_id, year_month, station_name, uses)`` counts added by key.

    Keys only in the stored counts keep their value, so stations absent from
    the new data keep their history; a month present in both adds up.
    """
    cols = ["station_id", MONTH, "station_name", "uses"]
    both = stored.select(*cols).unionByName(fresh.select(*cols))
    return both.groupBy("station_id", MONTH, "station_name").agg(F.sum("uses").alias("uses"))
