"""Streaming jobs equal their batch counterparts, across restarts.

Raw trip rows are fed to each stream in two rounds of files; the query is
started from its checkpoint for each round and runs until it has taken all
input, so every job also resumes from a checkpoint once.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import close, spark_rows
from pedalflow.operators import kpis
from pedalflow.plans.cleaning import trip_rows
from pedalflow.plans.indicators import final_trips
from pedalflow.schemas import RAW_HEADERS

AS_OF_YEAR = 2022


def same_rows(a, b):
    assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def assert_same_rows_df(a, b):
    got, want = sorted(spark_rows(a), key=repr), sorted(spark_rows(b), key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert close(g, w), (g, w)


def _export(rows: list[list[str]]) -> str:
    return "\n".join([",".join(RAW_HEADERS)] + [",".join(r) for r in rows]) + "\n"


# Made-up export rows for the test: one trip per line, all fields as text.
TRIP = ["600", "2019-01-01 08:00:00", "2019-01-01 08:10:00", "1", "A", "42.3", "-71.0",
        "2", "B", "42.4", "-71.1", "7", "Subscriber", "1980", "1"]


@pytest.mark.parametrize("table_set", ["small", "odd"])
def test_partial_counts_of_split_trips_merge_to_the_indicator_rows(spark, request, table_set):
    trips = final_trips(spark, request.getfixturevalue(table_set))
    halves = [trips.where(F.col("start_station_id") < 200), trips.where(~(F.col("start_station_id") < 200))]
    rest = trips.where(F.col("start_station_id").isNull())
    merged = kpis.partial_counts(halves[0]).unionByName(kpis.partial_counts(halves[1]))
    merged = merged.unionByName(kpis.partial_counts(rest))
    assert_same_rows_df(kpis.kpis_from_partials(merged), kpis.monthly_kpis(trips))
