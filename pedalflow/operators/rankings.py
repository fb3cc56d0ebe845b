"""Per-month rankings: most frequent ages, generations, bikes, stations and routes.

A ranking counts trips per (month, key), then numbers the keys of each month
by trips descending, ties by ascending key with NULL last. ``row_number`` makes
ranks unique, so a top-k never returns more than k rows per month.

Plan shape: the count is a hash aggregate with map-side partial aggregation,
so a hot key (one station can hold a tenth of all trips) is combined in every
task before the shuffle. With a rank limit Spark also inserts a group limit
before the window's shuffle, so each task sends at most k keys per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.schemas import MONTH

TOP_K = 10


def _order(keys: list[str]) -> list[Column]:
    return [F.desc("trips")] + [F.asc_nulls_last(k) for k in keys]


def rank_keys(
    trips: DataFrame,
    keys: str | list[str],
    k: int | None = TOP_K,
    names: dict[str, Column] | None = None,
) -> DataFrame:
    """``(year_month, rank, *keys, trips, *names)`` for the top ``k`` keys of each month.

    ``k=None`` ranks every key. ``names`` adds per-key aggregates (for example
    the smallest station name of an id) computed in the same aggregation.
    A NULL key is one group.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    extra = [expr.alias(name) for name, expr in (names or {}).items()]
    counted = trips.groupBy(MONTH, *keys).agg(F.count(F.lit(1)).alias("trips"), *extra)
    return rank_counted(counted, keys, k, list((names or {}).keys()))


def rank_counted(
    counted: DataFrame, keys: str | list[str], k: int | None = TOP_K, extra: list[str] | None = None
) -> DataFrame:
    """Rank keys already counted per month (``year_month``, keys, ``trips``, extra columns)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    window = Window.partitionBy(MONTH).orderBy(*_order(keys))
    ranked = counted.withColumn("rank", F.row_number().over(window))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select(MONTH, "rank", *keys, "trips", *(extra or []))


def top_ages(trips: DataFrame, k: int = TOP_K) -> DataFrame:
    """Ten most frequent single-year ages per month; sentinel age 0 is a normal key."""
    return rank_keys(trips, "age", k)


def generation_ranking(trips: DataFrame) -> DataFrame:
    """Every generation code of each month by trips, sentinel -1 included, no limit."""
    return rank_keys(trips, "generation", None)


def top_bikes(trips: DataFrame, k: int = TOP_K) -> DataFrame:
    """Ten most used bikes per month."""
    return rank_keys(trips, "bike_id", k)


def top_stations(trips: DataFrame, side: str, k: int = TOP_K) -> DataFrame:
    """Busiest stations of one side (``start`` or ``end``) per month.

    Stations are grouped by id, not by name; ``station_name`` is the smallest
    name the id carries on that side in that month.
    """
    key = f"{side}_station_id"
    return rank_keys(trips, key, k, {"station_name": F.min(f"{side}_station_name")})


def top_routes(trips: DataFrame, k: int = TOP_K) -> DataFrame:
    """Ten most used directed (start id, end id) pairs per month; round trips count."""
    return rank_keys(trips, ["start_station_id", "end_station_id"], k)


def pack_ranking(ranked: DataFrame, fields: dict[str, str], alias: str) -> DataFrame:
    """One row per month with the ranking as an ordered array of structs.

    ``fields`` maps output field names to columns of ``ranked``. The array is
    ordered by rank. At most k items per month are collected, so the packed
    row stays small however many trips the month has.
    """
    item = F.struct(F.col("rank"), *[F.col(src).alias(dst) for dst, src in fields.items()])
    collected = F.sort_array(F.collect_list(item))
    dropped = F.transform(collected, lambda x: F.struct(*[x[dst].alias(dst) for dst in fields]))
    return ranked.groupBy(MONTH).agg(dropped.alias(alias))
