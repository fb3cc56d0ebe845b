"""Sweeps over time: running totals of bikes and trips, and their extremes per day.

A running total needs its events in order, and one station or one day may hold
a large share of them. Events of one instant are therefore added up first, the
order is kept only within a minute, and each minute is reduced to its total and
its extremes. Those combine: the total of the minutes before shifts the
extremes of a minute. So no task sorts more than the instants of one minute,
and what a day or a station needs in one place is at most 1,440 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.parsing import parse_int, parse_timestamp
from pedalflow.operators.quality import distinct_trips


def daily_extremes(events: DataFrame, keys: list[str]) -> DataFrame:
    """Extremes of the running total of ``change`` on each day, from 0 at midnight.

    ``events`` has ``keys``, the time ``at`` and the number ``change``. Events
    of one instant count together. Returns for each key and ``day`` with events
    the sums of what was ``gained`` and ``lost``, the ``lowest`` and ``highest``
    running total after any event, the first time of the highest
    (``highest_at``), and what changed at midnight itself (``at_midnight``).
    """
    minute = [*keys, "day", "minute"]
    gained = F.sum(F.greatest("change", F.lit(0)))
    instants = events.groupBy(*keys, "at").agg(F.sum("change").alias("change"), gained.alias("gained"))
    instants = instants.withColumn("day", F.to_date("at")).withColumn("minute", F.hour("at") * 60 + F.minute("at"))
    running = instants.withColumn("level", F.sum("change").over(Window.partitionBy(*minute).orderBy("at")))
    minutes = running.groupBy(*minute).agg(
        F.sum("change").alias("total"),
        F.sum("gained").alias("gained"),
        F.min("level").alias("lowest"),
        F.min(F.struct((-F.col("level")).alias("below"), "at")).alias("top"),
        F.sum(F.when(F.col("at") == F.col("day").cast("timestamp_ntz"), F.col("change")).otherwise(0)).alias("at_midnight"),
    )
    earlier = Window.partitionBy(*keys, "day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    placed = minutes.withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
    days = placed.groupBy(*keys, "day").agg(
        F.sum("gained").alias("gained"),
        (F.sum("gained") - F.sum("total")).alias("lost"),
        F.min(F.col("before") + F.col("lowest")).alias("lowest"),
        F.min(F.struct((F.col("top.below") - F.col("before")).alias("below"), F.col("top.at").alias("at"))).alias("top"),
        F.sum("at_midnight").alias("at_midnight"),
    )
    return days.select(*keys, "day", "gained", "lost", "lowest", (-F.col("top.below")).alias("highest"), F.col("top.at").alias("highest_at"), "at_midnight")


def peak_trips_underway(rows: DataFrame) -> DataFrame:
    """The most trips underway at one moment of each day, and the first such moment.

    Takes raw trip rows; those the cleaning job keeps count, exact repeats
    once. A trip is underway from its start up to, but not including, its end,
    and never if it ends before it starts. Trips from earlier days count on; a
    day in which no trip is underway has no row.
    """
    times = distinct_trips(rows, start=parse_timestamp("start_time"), end=parse_timestamp("end_time")).where("end > start")
    events = times.select(F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))))
    # One row for each day of the calendar, however many trips there are.
    calendar = Window.orderBy("day")
    days = daily_extremes(events, []).withColumn("total", F.col("gained") - F.col("lost"))
    days = days.withColumn("after", F.sum("total").over(calendar)).withColumn("next", F.lead("day").over(calendar))
    carried = F.col("after") - F.col("total")
    at_midnight, midnight = carried + F.col("at_midnight"), F.col("day").cast("timestamp_ntz")
    peaks = days.select(
        "day",
        F.greatest(at_midnight, carried + F.col("highest")).alias("peak_trips"),
        F.when(at_midnight >= carried + F.col("highest"), midnight).otherwise(F.col("highest_at")).alias("peak_time"),
    )
    # Days without an event, while trips are underway.
    between = days.where("after > 0 AND next > date_add(day, 1)").select(F.explode(F.expr("sequence(date_add(day, 1), date_sub(next, 1))")).alias("day"), F.col("after").alias("peak_trips"))
    return peaks.unionByName(between.withColumn("peak_time", midnight)).where("peak_trips > 0")


def station_daily_stock(rows: DataFrame) -> DataFrame:
    """Bikes and free docks that each station needs at midnight to serve the day's trips.

    Takes raw trip rows; those the cleaning job keeps count, exact repeats
    once. A trip takes a bike from its start station when it starts and brings
    one to its end station when it ends; a station without a valid number is
    left out. ``bikes_needed`` is the most that departures are ahead of
    arrivals at any time since midnight, ``docks_needed`` the reverse.
    """

    def move(station: str, time: str, change: int):
        return F.struct(F.col(station).alias("station_id"), F.col(time).alias("at"), F.lit(change).alias("change"))

    places = {"from": parse_int("start_station_id"), "to": parse_int("end_station_id")}
    trips = distinct_trips(rows, start=parse_timestamp("start_time"), end=parse_timestamp("end_time"), **places)
    moves = trips.select(F.inline(F.array(move("from", "start", -1), move("to", "end", 1))))
    moves = moves.where("station_id IS NOT NULL")
    return daily_extremes(moves, ["station_id"]).select(
        "station_id",
        "day",
        F.col("lost").alias("departures"),
        F.col("gained").alias("arrivals"),
        F.greatest(-F.col("lowest"), F.lit(0)).alias("bikes_needed"),
        F.greatest("highest", F.lit(0)).alias("docks_needed"),
    )
