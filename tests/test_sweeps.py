"""Running totals over time on small rows with values worked out by hand."""

from __future__ import annotations

import datetime

import pytest
from pedalflow.operators.sweeps import peak_trips_underway, station_daily_stock
from pedalflow.plans.cleaning import trip_rows
from pedalflow.schemas import TRIP_ROWS_SCHEMA


def trips(spark, *rows):
    """Raw rows from start time, end time, start station and end station."""
    full = [("201705-tripdata.csv", "600", start, end, a, "A", "42.1", "-71.1", b, "B", "42.2", "-71.2", str(i), "Customer", "1980", "1") for i, (start, end, a, b) in enumerate(rows)]
    return spark.createDataFrame(full, TRIP_ROWS_SCHEMA)


ROWS = [
    ("2017-05-01 10:00:00", "2017-05-01 11:00:00", "1", "2"),
    ("2017-05-01 11:00:00", "2017-05-01 12:00:00", "1", "1"),
    ("2017-05-01 10:59:59.5", "2017-05-01 10:59:59.7", "2", "1"),
    ("2017-05-01 23:00:00", "2017-05-04 00:00:00", "2", "n/a"),
    ("2017-05-06 09:00:00", "2017-05-06 08:00:00", "3", "3"),
]


def test_peaks_count_trips_of_earlier_days(spark):
    found = [tuple(r) for r in peak_trips_underway(trips(spark, *ROWS)).orderBy("day").collect()]
    day, at = datetime.date, datetime.datetime
    assert found == [
        (day(2017, 5, 1), 2, at(2017, 5, 1, 10, 59, 59, 500_000)),
        (day(2017, 5, 2), 1, at(2017, 5, 2)),
        (day(2017, 5, 3), 1, at(2017, 5, 3)),
    ]
    assert peak_trips_underway(trips(spark, *ROWS).limit(0)).count() == 0


def test_stock_covers_the_worst_moment_of_the_day(spark):
    found = {(r[0], r.day.day): tuple(r)[2:] for r in station_daily_stock(trips(spark, *ROWS)).collect()}
    assert found == {(1, 1): (2, 2, 1, 0), (2, 1): (2, 1, 1, 0), (3, 6): (1, 1, 0, 1)}


@pytest.mark.parametrize("job", [peak_trips_underway, station_daily_stock])
def test_repeats_are_found_without_whole_rows(spark, small, capsys, job):
    job(trip_rows(spark, small)).explain()
    shuffled = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffled and not any("station_name" in line for line in shuffled)
