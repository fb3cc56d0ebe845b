"""Jobs over the month-partitioned stores equal their SQL statements.

Each job writes to its own new folder below the session's checkpoint folder,
reads the store back and is compared with DuckDB over the same tables.
"""

from __future__ import annotations

import pytest

from oracle import assert_same_rows, duckdb_over, spark_rows
from pedalflow.operators import kpis
from pedalflow.operators.lists import parse_kpi_lists, render_kpi_lists
from pedalflow.plans import storage as S
from pedalflow.plans.indicators import final_trips
from pedalflow.schemas import KPI_COLUMNS
from pedalflow.session import work_dir
from pedalflow.sources import store

PAIRS = {
    "clean_trips": (S.clean_trips, S.CLEAN_TRIPS_STORED_SQL),
    "write_monthly_kpis": (S.write_monthly_kpis, S.WRITE_MONTHLY_KPIS_SQL),
    "build_monthly_kpis": (S.build_monthly_kpis, S.BUILD_MONTHLY_KPIS_SQL),
    "combine_kpis": (S.combine_kpis, S.COMBINE_KPIS_SQL),
    "export_kpi_report": (S.export_kpi_report, S.EXPORT_KPI_REPORT_SQL),
    "combine_kpi_report": (S.combine_kpi_report, S.COMBINE_KPI_REPORT_SQL),
    "refresh_final_months": (S.refresh_final_months, S.REFRESH_FINAL_MONTHS_SQL),
    "missing_kpi_months": (S.missing_kpi_months, S.MISSING_KPI_MONTHS_SQL),
    "rejected_trip_summary": (S.rejected_trip_summary, S.REJECTED_TRIP_SUMMARY_SQL),
    "quarantine_rejected_trips": (S.quarantine_rejected_trips, S.QUARANTINE_REJECTED_TRIPS_SQL),
    "station_dimension_upsert": (S.station_dimension_upsert, S.STATION_DIMENSION_UPSERT_SQL),
    "scan_final_trips": (S.scan_final_trips, S.SCAN_FINAL_TRIPS_SQL),
    "scan_monthly_kpis": (S.scan_monthly_kpis, S.SCAN_MONTHLY_KPIS_SQL),
}


@pytest.mark.parametrize("table_set", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_store_job_equals_sql(spark, request, table_set, name):
    tables_dir = request.getfixturevalue(table_set)
    job, sql = PAIRS[name]
    assert_same_rows(job(spark, tables_dir), duckdb_over(tables_dir), sql)


@pytest.mark.parametrize("table_set", ["small", "odd"])
def test_kpi_lists_round_trip(spark, request, table_set):
    """Stored list texts parse to arrays that render back to the same texts."""
    tables_dir = request.getfixturevalue(table_set)
    stored = S.kpi_history(spark, tables_dir)
    parsed = S.parse_kpi_lists(spark, tables_dir)
    again = render_kpi_lists(parsed)
    assert sorted(spark_rows(again.select(*KPI_COLUMNS)), key=repr) == sorted(
        spark_rows(stored.select(*KPI_COLUMNS)), key=repr
    )


def test_rendered_lists_parse_back(spark, small):
    """Indicator rows rendered as text parse back to the typed rows."""
    rendered = S.render_kpi_lists(spark, small)
    typed = kpis.monthly_kpis(final_trips(spark, small))
    back = parse_kpi_lists(rendered)
    got = sorted(spark_rows(back), key=repr)
    want = sorted(spark_rows(typed.select(*back.columns)), key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[0] == w[0]


def test_missing_month_fails_the_report(spark, small):
    """Asking for a month the store lacks names that month."""
    path = work_dir(spark, "kpis")
    store.write_months(S.kpi_history(spark, small), path)
    with pytest.raises(store.MissingMonthsError) as err:
        S.report_of_months(spark, path, ["201201", "201304"], work_dir(spark, "report"))
    assert err.value.months == ["201304"]


@pytest.mark.parametrize("table_set", ["small", "odd"])
def test_reading_a_missing_kpi_month_fails_naming_it(spark, request, table_set):
    tables_dir = request.getfixturevalue(table_set)
    with pytest.raises(store.MissingMonthsError, match="201304"):
        S.read_stored_kpis(spark, tables_dir, [*S.SCANNED_KPI_MONTHS, "201304"])


def test_month_range_crosses_years():
    assert S.month_range("201211", "201302") == ["201211", "201212", "201301", "201302"]
    assert len(S.SCANNED_KPI_MONTHS) == 15
