"""Routes: directed pairs of start and end coordinates and their distance.

The cleaning job can attach distances in two ways that give the same result.
Inline (:func:`pedalflow.operators.cleaning.with_trip_distance`) evaluates the
formula per trip inside the scan stage, without a shuffle. Joined
(:func:`join_route_distance`) evaluates it once per distinct route and joins
it back, for callers that keep a route table anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.geo import EARTH_RADIUS_KM, trip_distance
from pedalflow.functions.parsing import parse_double
from pedalflow.schemas import COORD_COLUMNS, MONTH

PARSED_PREFIX = "_coord_"


def route_counts(trips: DataFrame) -> DataFrame:
    """Trips per month and ordered quadruple of parsed coordinates.

    Coordinates are parsed after trimming, so 42.35 and 42.350 are one value;
    unparseable text is NULL, and NULL is one value for grouping.
    """
    parsed = trips.select(MONTH, *[parse_double(c).alias(c) for c in COORD_COLUMNS])
    return parsed.groupBy(MONTH, *COORD_COLUMNS).agg(F.count(F.lit(1)).alias("trips"))


def route_distances(trips: DataFrame, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """One row per distinct parsed coordinate quadruple with its ``trip_distance``.

    The route table is bounded by the number of station pairs, not by trips.
    """
    parsed = trips.select(*[parse_double(c).alias(f"{PARSED_PREFIX}{c}") for c in COORD_COLUMNS])
    cols = [F.col(f"{PARSED_PREFIX}{c}") for c in COORD_COLUMNS]
    return parsed.distinct().withColumn("trip_distance", trip_distance(*cols, radius_km=radius_km))


def join_route_distance(trips: DataFrame, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Every trip with the distance of its route, computed once per route.

    The join is a many-to-one equi-join on the four parsed coordinates with
    NULL-safe equality, so a trip whose coordinate does not parse keeps its
    row (and gets 0.0). Spark plans it as a broadcast join when the route
    table is small and as a sort-merge join otherwise.
    """
    with_keys = trips.withColumns({f"{PARSED_PREFIX}{c}": parse_double(c) for c in COORD_COLUMNS})
    routes = route_distances(trips, radius_km)
    cond = [
        with_keys[f"{PARSED_PREFIX}{c}"].eqNullSafe(routes[f"{PARSED_PREFIX}{c}"]) for c in COORD_COLUMNS
    ]
    joined = with_keys.join(routes, cond, "inner")
    return joined.select(*[with_keys[c] for c in trips.columns], routes["trip_distance"])
