"""Each job over the stored tables equals its SQL statement run by DuckDB.

Both the regular small table set and the set with nulls, repeated rows and
repeated keys are checked.
"""

from __future__ import annotations

import pytest

from oracle import assert_same_rows, duckdb_over
from pedalflow.plans import cleaning as C
from pedalflow.plans import indicators as I

PAIRS = {
    "normalize_columns": (C.normalize_columns, C.NORMALIZE_COLUMNS_SQL),
    "drop_incomplete": (C.drop_incomplete, C.DROP_INCOMPLETE_SQL),
    "filter_duration": (C.filter_duration, C.FILTER_DURATION_SQL),
    "lenient_casts": (C.lenient_casts, C.LENIENT_CASTS_SQL),
    "trip_distance": (C.trip_distance, C.TRIP_DISTANCE_SQL),
    "rider_age": (C.rider_age, C.RIDER_AGE_SQL),
    "rider_generation": (C.rider_generation, C.RIDER_GENERATION_SQL),
    "hour_slot": (C.hour_slot, C.HOUR_SLOT_SQL),
    "timeslot_flags": (C.timeslot_flags, C.TIMESLOT_FLAGS_SQL),
    "enrich_trips": (C.enrich_trips, C.ENRICH_TRIPS_SQL),
    "filter_valid": (C.filter_valid, C.FILTER_VALID_SQL),
    "project_final": (C.project_final, C.PROJECT_FINAL_SQL),
    "month_key": (C.month_key, C.MONTH_KEY_SQL),
    "route_counts": (C.route_counts, C.ROUTE_COUNTS_SQL),
    "join_route_distance": (C.join_route_distance, C.JOIN_ROUTE_DISTANCE_SQL),
    "clean_rows": (C.clean_rows, C.CLEAN_TRIPS_SQL),
    "dedupe_trip_rows": (C.dedupe_trip_rows, C.DEDUPE_TRIP_ROWS_SQL),
    "late_trip_rows": (C.late_trip_rows, C.LATE_TRIP_ROWS_SQL),
    "monthly_trip_counts": (C.monthly_trip_counts, C.MONTHLY_TRIP_COUNTS_SQL),
    "hourly_departures": (C.hourly_departures, C.HOURLY_DEPARTURES_SQL),
    "bike_relocations": (C.bike_relocations, C.BIKE_RELOCATIONS_SQL),
    "peak_trips_underway": (C.peak_trips_underway, C.PEAK_TRIPS_UNDERWAY_SQL),
    "station_morning_stock": (C.station_morning_stock, C.STATION_MORNING_STOCK_SQL),
    "avg_trip_duration": (I.avg_trip_duration, I.AVG_TRIP_DURATION_SQL),
    "avg_trip_distance": (I.avg_trip_distance, I.AVG_TRIP_DISTANCE_SQL),
    "gender_counts": (I.gender_counts, I.GENDER_COUNTS_SQL),
    "gender_share": (I.gender_share, I.GENDER_SHARE_SQL),
    "timeslot_counts": (I.timeslot_counts, I.TIMESLOT_COUNTS_SQL),
    "timeslot_share": (I.timeslot_share, I.TIMESLOT_SHARE_SQL),
    "monthly_kpis": (I.monthly_kpis, I.MONTHLY_KPIS_SQL),
    "filter_valid_strict": (I.filter_valid_strict, I.FILTER_VALID_STRICT_SQL),
    "strict_monthly_kpis": (I.strict_monthly_kpis, I.STRICT_MONTHLY_KPIS_SQL),
    "top_ages": (I.top_ages, I.TOP_AGES_SQL),
    "generation_ranking": (I.generation_ranking, I.GENERATION_RANKING_SQL),
    "top_bikes": (I.top_bikes, I.TOP_BIKES_SQL),
    "top_start_stations": (I.top_start_stations, I.TOP_START_STATIONS_SQL),
    "top_end_stations": (I.top_end_stations, I.TOP_END_STATIONS_SQL),
    "top_routes": (I.top_routes, I.TOP_ROUTES_SQL),
    "lookup_station_names": (I.lookup_station_names, I.LOOKUP_STATION_NAMES_SQL),
    "preview_trips": (I.preview_trips, I.PREVIEW_TRIPS_SQL),
    "kpi_month_over_month": (I.kpi_month_over_month, I.KPI_MONTH_OVER_MONTH_SQL),
    "round_trip_share": (I.round_trip_share, I.ROUND_TRIP_SHARE_SQL),
    "station_net_flow": (I.station_net_flow, I.STATION_NET_FLOW_SQL),
    "station_name_variants": (I.station_name_variants, I.STATION_NAME_VARIANTS_SQL),
}


@pytest.mark.parametrize("table_set", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_equals_sql(spark, request, table_set, name):
    tables_dir = request.getfixturevalue(table_set)
    job, sql = PAIRS[name]
    con = duckdb_over(tables_dir)
    assert_same_rows(job(spark, tables_dir), con, sql)
