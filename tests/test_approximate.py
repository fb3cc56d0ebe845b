"""Approximate monthly summaries checked against exact counts of the same rows.

Each estimate is held to its stated bound: percentile ranks within 1% of the
month's rows, distinct counts within 5%, frequent stations by their share.
"""

from __future__ import annotations

import pytest

from oracle import assert_same_rows, duckdb_over
from pedalflow.operators.sketches import monthly_heavy_hitters
from pedalflow.plans import approximate as A


def exact(tables_dir: str, sql: str):
    return duckdb_over(tables_dir).sql(sql).fetchall()


@pytest.mark.parametrize("table_set", ["small", "odd"])
def test_duration_quantiles_are_month_values_of_the_right_rank(spark, request, table_set):
    tables_dir = request.getfixturevalue(table_set)
    got = {r["year_month"]: r for r in A.approx_duration_quantiles(spark, tables_dir).collect()}
    months = exact(tables_dir, "SELECT year_month, list(trip_duration) FROM final_trips GROUP BY year_month")
    assert set(got) == {m for m, _ in months}
    for month, values in months:
        n = len(values)
        for q, name in zip(A.DURATION_QUANTILES, A.DURATION_QUANTILE_NAMES):
            v = got[month][name]
            assert v in values
            below = sum(x < v for x in values)
            at_most = sum(x <= v for x in values)
            assert below <= q * n + 0.01 * n, (month, name)
            assert at_most >= q * n - 0.01 * n, (month, name)


@pytest.mark.parametrize("table_set", ["small", "odd"])
@pytest.mark.parametrize(
    "job, column, sql",
    [
        (A.approx_distinct_bikes, "distinct_bikes", "count(DISTINCT bike_id)"),
        (
            A.approx_distinct_routes,
            "distinct_routes",
            "count(DISTINCT (start_station_id, end_station_id)) FILTER "
            "(WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL)",
        ),
    ],
)
def test_distinct_counts_within_five_percent(spark, request, table_set, job, column, sql):
    tables_dir = request.getfixturevalue(table_set)
    got = {r["year_month"]: r[column] for r in job(spark, tables_dir).collect()}
    want = dict(exact(tables_dir, f"SELECT year_month, {sql} FROM final_trips GROUP BY year_month"))
    assert set(got) == set(want)
    for month, count in want.items():
        assert abs(got[month] - count) <= 0.05 * count, month


@pytest.mark.parametrize("table_set", ["small", "odd"])
def test_heavy_stations_equal_exact_shares(spark, request, table_set):
    tables_dir = request.getfixturevalue(table_set)
    assert_same_rows(A.approx_heavy_stations(spark, tables_dir), duckdb_over(tables_dir), A.APPROX_HEAVY_STATIONS_SQL)


def test_heavy_stations_on_a_skewed_month(spark):
    # Made-up trips: one station holds most of the month, one sits exactly on the share.
    rows = [("202001", 1)] * 890 + [("202001", 2)] * 10 + [("202001", i) for i in range(3, 103)] + [("202001", None)]
    trips = spark.createDataFrame(rows, "year_month string, start_station_id int")
    got = sorted(map(tuple, monthly_heavy_hitters(trips, "start_station_id", 0.01, "est_trips").collect()))
    assert got == [("202001", 1, 890)]
