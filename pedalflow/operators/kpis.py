"""The monthly indicator row and its parts.

Final trips are read once. Each task adds up its trips by month and key (age,
generation, bike, station, gender, day slot); only these counts are shuffled.
They can be stored and merged, and the indicator rows of all months are built
from them. A month without trips still gets its row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.operators import rankings
from pedalflow.schemas import KPI_COLUMNS, KPI_LIST_TYPES, MONTH, SLOT_FLAGS

# Gender codes of the trip data and the label each gets, in report order.
GENDER_LABELS = [("m", 1), ("w", 2), ("d", 0)]


def monthly_aggregates(trips: DataFrame) -> DataFrame:
    """Per month: trips, mean duration (s) and distance, gender counts and slot counts."""
    aggs = [
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_duration").alias("mean_duration"),
        F.avg(F.col("trip_distance").cast("double")).alias("mean_distance"),
    ]
    aggs += [F.count_if(F.col("gender") == code).alias(label) for label, code in GENDER_LABELS]
    aggs += [F.count_if(F.col(flag) == 1).alias(f"slot_{i}") for i, flag in enumerate(SLOT_FLAGS)]
    return trips.groupBy(MONTH).agg(*aggs)


def duration_minutes(mean_seconds: Column) -> Column:
    """Mean duration in whole minutes, truncated; 0 without trips."""
    return F.coalesce(F.floor(mean_seconds / 60), F.lit(0)).cast("bigint")


def mean_distance(mean_km: Column) -> Column:
    """Unrounded mean distance; 0.0 without trips."""
    return F.coalesce(mean_km, F.lit(0.0)).cast("double")


def _shares(counts: list[tuple[Column, Column]], key_name: str, list_type: T.ArrayType) -> Column:
    """Array of (key, count / total * 100) in the given order, empty if the total is 0."""
    safe = [F.coalesce(c, F.lit(0)) for _, c in counts]
    total = reduce(lambda a, b: a + b, safe)
    items = [
        F.struct(key.alias(key_name), (F.try_divide(c, total) * 100).alias("pct"))
        for (key, _), c in zip(counts, safe)
    ]
    shares = F.when(total > 0, F.array(*items).cast(list_type))
    return F.coalesce(shares, F.array().cast(list_type))


def gender_share(m: Column, w: Column, d: Column) -> Column:
    """``[(m, pct), (w, pct), (d, pct)]`` of the three gender counts; other codes are ignored."""
    pairs = [(F.lit("m"), m), (F.lit("w"), w), (F.lit("d"), d)]
    return _shares(pairs, "gender", KPI_LIST_TYPES["gender_share"])


def timeslot_share(slot_counts: list[Column]) -> Column:
    """``[(0, pct), .., (3, pct)]``: each slot's share of all slot hits, not of trips."""
    pairs = [(F.lit(i), c) for i, c in enumerate(slot_counts)]
    return _shares(pairs, "slot", KPI_LIST_TYPES["time_slots"])


def month_list(spark: SparkSession, months: list[str]) -> DataFrame:
    """A one-column DataFrame of month keys."""
    return spark.createDataFrame([(m,) for m in months], T.StructType([T.StructField(MONTH, T.StringType())]))


def _month_frame(trips: DataFrame, base: DataFrame, months: list[str] | DataFrame | None) -> DataFrame:
    if months is None:
        return base.select(MONTH)
    if isinstance(months, DataFrame):
        return months.select(MONTH).distinct()
    return month_list(trips.sparkSession, sorted(set(months)))


# Kinds of counts, and the trip columns that give a kind's key and name.
KEYED_KINDS = {
    "gender": ("gender", None),
    "age": ("age", None),
    "generation": ("generation", None),
    "bike": ("bike_id", None),
    "start": ("start_station_id", "start_station_name"),
    "end": ("end_station_id", "end_station_name"),
}

PARTIALS_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("key", T.IntegerType()),
        T.StructField("trips", T.LongType()),
        T.StructField("duration_sum", T.LongType()),
        T.StructField("distance_sum", T.DoubleType()),
        T.StructField("name", T.StringType()),
        T.StructField(MONTH, T.StringType()),
    ]
)


def merge_counts(counts: DataFrame) -> DataFrame:
    """Add up partial counts: one row per month, kind and key."""
    sums = [F.sum(c).cast(PARTIALS_SCHEMA[c].dataType).alias(c) for c in ("trips", "duration_sum", "distance_sum")]
    return counts.groupBy(MONTH, "kind", "key").agg(*sums, F.min("name").alias("name")).select(*PARTIALS_SCHEMA.names)


def partial_counts(trips: DataFrame) -> DataFrame:
    """Per month, counts from which :func:`kpis_from_partials` rebuilds the indicator rows.

    Kind ``month`` has the number of trips and the sums of duration and
    distance. Kinds ``gender``, ``age``, ``generation``, ``bike``, ``start`` and
    ``end`` have the trips of each code or id, the last two with the smallest
    station name; kind ``slot`` has the trips that touch each day slot. Counts
    of separate sets of trips add up to those of all (:func:`merge_counts`).

    The trips are read once. Each gives a small row for every kind, which is
    added up within the task before anything is shuffled. Names are part of the
    key at first: Spark would sort all these rows to find the smallest name.
    """
    none, no_name = F.lit(None).cast("int"), F.lit(None).cast("string")

    def entry(kind: str, key: Column, name: Column = no_name) -> Column:
        return F.struct(F.lit(kind).alias("kind"), key.cast("int").alias("key"), name.alias("name"))

    entries = [entry("month", none)]
    entries += [entry(kind, F.col(key), F.col(name) if name else no_name) for kind, (key, name) in KEYED_KINDS.items()]
    entries += [F.when(F.col(flag) == 1, entry("slot", F.lit(i))) for i, flag in enumerate(SLOT_FLAGS)]
    rows = trips.select(MONTH, "trip_duration", "trip_distance", F.explode(F.array(*entries)).alias("entry")).where("entry IS NOT NULL")
    whole = F.col("entry.kind") == "month"
    named = rows.groupBy(MONTH, "entry.kind", "entry.key", "entry.name").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.when(whole, F.col("trip_duration").cast("bigint"))).alias("duration_sum"),
        F.sum(F.when(whole, F.col("trip_distance").cast("double"))).alias("distance_sum"),
    )
    return merge_counts(named)


def kpis_from_partials(counts: DataFrame, months: list[str] | DataFrame | None = None) -> DataFrame:
    """Indicator rows from partial counts, equal to :func:`monthly_kpis` over the same trips.

    Keys are ranked within their month and kind, and each month's ranked keys
    are gathered into its row: ten of a kind, but all of the few generations,
    genders and slots.
    """
    window = Window.partitionBy(MONTH, "kind").orderBy(F.desc("trips"), F.asc_nulls_last("key"))
    ranked = merge_counts(counts).withColumn("rank", F.row_number().over(window))
    ranked = ranked.where((F.col("rank") <= rankings.TOP_K) | F.col("kind").isin("generation", "gender", "slot"))

    def total(kind: str, value: str | Column, key: int | None = None) -> Column:
        chosen = F.col("kind") == kind
        return F.max(F.when(chosen if key is None else chosen & (F.col("key") == key), value if isinstance(value, Column) else F.col(value)))

    def listed(kind: str, column: str) -> Column:
        first, last = KPI_LIST_TYPES[column].elementType.names
        shown = "name" if KEYED_KINDS[kind][1] else "key"
        items = F.sort_array(F.collect_list(F.when(F.col("kind") == kind, F.struct("rank", F.col(shown).alias(first), F.col("trips").alias(last)))))
        return F.transform(items, lambda x: F.struct(x[first].alias(first), x[last].alias(last))).cast(KPI_LIST_TYPES[column]).alias(column)

    lists = {"age": "age_share", "generation": "generation_share", "bike": "top_used_bikes", "start": "top_start_stations", "end": "top_end_stations"}
    base = ranked.groupBy(MONTH).agg(
        total("month", F.col("duration_sum") / F.col("trips")).alias("mean_duration"),
        total("month", F.col("distance_sum") / F.col("trips")).alias("mean_distance"),
        *[F.coalesce(total("gender", "trips", code), F.lit(0)).alias(label) for label, code in GENDER_LABELS],
        *[F.coalesce(total("slot", "trips", i), F.lit(0)).alias(f"slot_{i}") for i in range(len(SLOT_FLAGS))],
        *[listed(kind, column) for kind, column in lists.items()],
    )
    if months is not None:
        base = _month_frame(counts, base, months).join(base, MONTH, "left")
    slots = [F.col(f"slot_{i}") for i in range(len(SLOT_FLAGS))]
    return base.select(
        MONTH,
        duration_minutes(F.col("mean_duration")).alias("avg_trip_duration"),
        mean_distance(F.col("mean_distance")).alias("avg_trip_distance"),
        gender_share(F.col("m"), F.col("w"), F.col("d")).alias("gender_share"),
        *[F.coalesce(F.col(c), F.array().cast(KPI_LIST_TYPES[c])).alias(c) for c in lists.values()],
        timeslot_share(slots).alias("time_slots"),
    ).select(*KPI_COLUMNS)


def monthly_kpis(trips: DataFrame, months: list[str] | DataFrame | None = None) -> DataFrame:
    """The ten-column indicator row of every month, from one pass over final trips.

    ``months`` defaults to the months present in ``trips``; a listed month
    without trips gets ``0``, ``0.0`` and empty lists. Rankings break ties by
    ascending key and label stations with their smallest name.
    """
    if months is not None and not isinstance(months, DataFrame):
        trips = trips.where(F.col(MONTH).isin(sorted(set(months))))
    return kpis_from_partials(partial_counts(trips), months)


def combine_kpis(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL of indicator frames by column name; duplicates stay, no order.

    An empty list is an error: there is no schema to return.
    """
    if not frames:
        raise ValueError("combine_kpis needs at least one frame")
    return reduce(lambda a, b: a.unionByName(b), frames)

