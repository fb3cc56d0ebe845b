"""Jobs that write and read the month-partitioned stores.

Each function takes ``(spark, tables_dir)``, reads the given tables and works
in a new folder below the session's shared checkpoint folder
(``spark.checkpoint.dir``), so runs never share state. Stores are Parquet
partitioned by ``year_month``; a write replaces exactly the months it names.
The ``*_SQL`` constants state the results as SQL over views named after the
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.functions.parsing import month_key as month_of_file
from pedalflow.operators import cleaning as C
from pedalflow.operators import kpis, stations
from pedalflow.operators.lists import missing_months
from pedalflow.operators.lists import parse_kpi_lists as parse_lists
from pedalflow.operators.lists import render_kpi_lists as render_lists
from pedalflow.plans.cleaning import (
    AS_OF_YEAR,
    CLEAN_TRIPS_SQL,
    COMPLETE_SQL,
    DURATION_SQL,
    MONTH_SQL,
    TIMES_SQL,
    trip_rows,
)
from pedalflow.plans.indicators import MONTHLY_KPIS_SQL, final_trips
from pedalflow.schemas import (
    FINAL_TRIPS_SCHEMA,
    KPI_SCHEMA,
    KPI_TEXT_SCHEMA,
    MONTH,
    SOURCE_FILE,
    TRIP_ROWS_SCHEMA,
)
from pedalflow.session import read_table, work_dir
from pedalflow.sources import store


def kpi_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator rows stored by earlier runs, lists as Python-literal text."""
    return read_table(spark, tables_dir, "kpi_history", KPI_TEXT_SCHEMA)


def file_months(raw: DataFrame) -> list[str]:
    """The month keys of the export files of ``raw``; one value per month."""
    keys = raw.select(month_of_file(F.col(SOURCE_FILE)).alias(MONTH)).where(F.col(MONTH).isNotNull())
    return sorted(r[0] for r in keys.distinct().collect())


def clean_and_store(raw: DataFrame, path: str, as_of_year: int = AS_OF_YEAR) -> list[str]:
    """Clean raw trip rows and store them by month; returns the months written.

    Every month of the input files is replaced, also one whose rows were all
    dropped, which is then stored empty. Other stored months stay.
    """
    months = file_months(raw)
    store.write_months(C.clean_trips(raw, as_of_year=as_of_year), path, months)
    return months


def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trip rows cleaned into final trips, stored by month and read back."""
    path = work_dir(spark, "final-trips")
    clean_and_store(trip_rows(spark, tables_dir), path)
    return store.read_months(spark, path, FINAL_TRIPS_SCHEMA)


CLEAN_TRIPS_STORED_SQL = CLEAN_TRIPS_SQL

# Months whose stored indicator rows are written a second time.
REWRITTEN_KPI_MONTHS = ["201201", "201207"]


def write_monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the indicator history, then rewrite two of its months from the same rows."""
    path = work_dir(spark, "monthly-kpis")
    history = kpi_history(spark, tables_dir)
    store.write_months(history, path)
    store.write_months(history.where(F.col(MONTH).isin(REWRITTEN_KPI_MONTHS)), path, REWRITTEN_KPI_MONTHS)
    return store.read_months(spark, path, KPI_TEXT_SCHEMA)


WRITE_MONTHLY_KPIS_SQL = "SELECT * FROM kpi_history"


def build_kpis_and_store(trips_path: str, kpi_path: str, months: list[str], spark: SparkSession) -> None:
    """Indicator rows of ``months`` from the final trips store, stored by month.

    Only the requested month partitions of the trips store are scanned; a
    requested month without trips gets its empty-month row.
    """
    trips = store.read_months(spark, trips_path, FINAL_TRIPS_SCHEMA, months)
    store.write_months(kpis.monthly_kpis(trips, months=months), kpi_path, months)


def build_monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator rows of every month of the final trips, stored by month and read back."""
    trips = final_trips(spark, tables_dir)
    rows = kpis.monthly_kpis(trips)
    path = work_dir(spark, "monthly-kpis")
    store.write_months(rows, path)
    return store.read_months(spark, path, KPI_SCHEMA)


BUILD_MONTHLY_KPIS_SQL = MONTHLY_KPIS_SQL


def combine_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union of the stored indicator rows taken as one frame per stored month.

    The month keys are few (one per month), so listing them is cheap; each
    frame is a filter of the same scan and the union keeps every row.
    """
    history = kpi_history(spark, tables_dir)
    months = sorted(r[0] for r in history.select(MONTH).distinct().collect())
    frames = [history.where(F.col(MONTH) == m) for m in months]
    return kpis.combine_kpis(frames)


COMBINE_KPIS_SQL = "SELECT * FROM kpi_history"


def export_kpi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator rows written as one CSV report file and read back."""
    path = work_dir(spark, "kpi-report")
    report = store.export_report(kpi_history(spark, tables_dir), path)
    return store.read_report(spark, report, KPI_TEXT_SCHEMA)


EXPORT_KPI_REPORT_SQL = "SELECT * FROM kpi_history"


def combine_kpi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored indicator rows of every stored month, checked and exported as one report.

    The history is first stored by month; the month list defaults to its
    distinct months (one value per month).
    """
    history = kpi_history(spark, tables_dir)
    kpi_path = work_dir(spark, "monthly-kpis")
    store.write_months(history, kpi_path)
    months = sorted(r[0] for r in history.select(MONTH).distinct().collect())
    return report_of_months(spark, kpi_path, months, work_dir(spark, "kpi-report"))


def report_of_months(spark: SparkSession, kpi_path: str, months: list[str], report_dir: str) -> DataFrame:
    """Export the stored text indicator rows of ``months`` as one report; fail if one is missing."""
    rows = store.read_months_checked(spark, kpi_path, KPI_TEXT_SCHEMA, months)
    report = store.export_report(rows, report_dir)
    return store.read_report(spark, report, KPI_TEXT_SCHEMA)


COMBINE_KPI_REPORT_SQL = "SELECT * FROM kpi_history ORDER BY year_month"


def refresh_final_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored final trips refreshed with newly cleaned months of the raw trip rows.

    Each month present in the raw files is replaced by its newly cleaned
    rows; every other stored month keeps its rows.
    """
    path = work_dir(spark, "final-trips")
    store.write_months(final_trips(spark, tables_dir), path)
    clean_and_store(trip_rows(spark, tables_dir), path)
    return store.read_months(spark, path, FINAL_TRIPS_SCHEMA)


REFRESH_FINAL_MONTHS_SQL = f"""
WITH fresh AS ({CLEAN_TRIPS_SQL})
SELECT * FROM final_trips
WHERE year_month NOT IN (SELECT DISTINCT {MONTH_SQL} FROM trip_rows WHERE {MONTH_SQL} IS NOT NULL)
UNION ALL SELECT * FROM fresh
"""


def render_kpi_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator rows of the final trips with every list rendered as Python-literal text."""
    return render_lists(kpis.monthly_kpis(final_trips(spark, tables_dir)))


def parse_kpi_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored indicator rows with their list texts parsed into typed arrays."""
    return parse_lists(kpi_history(spark, tables_dir))


def missing_kpi_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar months between the first and last stored indicator month without a row."""
    return missing_months(kpi_history(spark, tables_dir))


MISSING_KPI_MONTHS_SQL = """
WITH b AS (
  SELECT strptime(min(year_month) || '01', '%Y%m%d') AS lo, strptime(max(year_month) || '01', '%Y%m%d') AS hi
  FROM kpi_history
), m AS (
  SELECT strftime(d, '%Y%m') AS year_month FROM b, generate_series(lo, hi, INTERVAL 1 MONTH) AS g(d)
)
SELECT year_month FROM m WHERE year_month NOT IN (SELECT year_month FROM kpi_history)
"""


def stored_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw rows with ``reason`` and month, stored by file month and read back.

    The kept and rejected counts are observed while the quarantine is
    written and must add up to the input rows.
    """
    raw = trip_rows(spark, tables_dir)
    path = work_dir(spark, "quarantine")
    counts = C.quarantine(raw, path)
    if counts["kept"] + counts["rejected"] != counts["rows"]:
        raise RuntimeError(f"kept and rejected rows do not add up: {counts}")
    schema = T.StructType(
        [*TRIP_ROWS_SCHEMA.fields, T.StructField("reason", T.StringType()), T.StructField(MONTH, T.StringType())]
    )
    return spark.read.schema(schema).parquet(path)


def quarantine_rejected_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored rejected raw rows with their reason."""
    return stored_rejections(spark, tables_dir).select(*[c.name for c in TRIP_ROWS_SCHEMA.fields], "reason")


def rejected_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rejected rows per file month and reason, to watch the quality of the exports."""
    counted = stored_rejections(spark, tables_dir).groupBy(MONTH, "reason")
    return counted.agg(F.count(F.lit(1)).alias("rejected_rows"))


QUARANTINE_REJECTED_TRIPS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN NOT coalesce({COMPLETE_SQL}, false) THEN 'missing_value'
                 WHEN NOT coalesce({DURATION_SQL}, false) THEN 'bad_duration'
                 WHEN NOT coalesce({TIMES_SQL}, false) THEN 'bad_timestamp' END AS reason
  FROM trip_rows
) WHERE reason IS NOT NULL
"""


REJECTED_TRIP_SUMMARY_SQL = f"""
SELECT {MONTH_SQL} AS year_month, reason, count(*)::BIGINT AS rejected_rows
FROM ({QUARANTINE_REJECTED_TRIPS_SQL}) GROUP BY ALL
"""


def station_dimension_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station table of the stored final trips, merged with the newly cleaned raw trips.

    The stored state is the per-(id, month, name) use counts with the
    station table derived from them. New data adds its counts, the merged
    counts are re-aggregated by key, and the station table is derived again,
    so an id absent from the new data keeps its row. Both are written to a
    new version folder.
    """
    root = work_dir(spark, "stations")
    old_counts = stations.station_name_counts(final_trips(spark, tables_dir))
    old_counts.write.parquet(f"{root}/v1/name_counts")
    stored = spark.read.parquet(f"{root}/v1/name_counts")
    new_trips = C.clean_trips(trip_rows(spark, tables_dir), as_of_year=AS_OF_YEAR)
    merged = stations.merge_name_counts(stored, stations.station_name_counts(new_trips))
    merged.write.parquet(f"{root}/v2/name_counts")
    table = stations.summarise_name_counts(spark.read.parquet(f"{root}/v2/name_counts"))
    table.write.parquet(f"{root}/v2/stations")
    return spark.read.parquet(f"{root}/v2/stations")


STATION_DIMENSION_UPSERT_SQL = f"""
WITH fresh AS ({CLEAN_TRIPS_SQL}),
t AS (SELECT * FROM final_trips UNION ALL SELECT * FROM fresh),
u AS (
  SELECT start_station_id AS station_id, year_month, start_station_name AS station_name FROM t
  UNION ALL SELECT end_station_id, year_month, end_station_name FROM t
),
c AS (SELECT station_id, year_month, station_name, count(*) AS uses FROM u WHERE station_id IS NOT NULL GROUP BY ALL),
p AS (
  SELECT station_id, station_name, row_number() OVER (
    PARTITION BY station_id ORDER BY year_month DESC, uses DESC, station_name ASC NULLS LAST) AS k
  FROM c
)
SELECT c.station_id, p.station_name, min(year_month) AS first_month, max(year_month) AS last_month,
       sum(uses)::BIGINT AS trips
FROM c JOIN p ON c.station_id = p.station_id AND p.k = 1
GROUP BY c.station_id, p.station_name
"""


# Months read back from the stored final trips; the last one is not stored.
SCANNED_TRIP_MONTHS = ["201406", "201512", "201699"]


def scan_final_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the final trips by month, then read back only the partitions of three months.

    The month filter prunes partitions, so files of other months are never
    opened; a month that is not stored adds no rows and no error.
    """
    path = work_dir(spark, "final-trips")
    store.write_months(final_trips(spark, tables_dir), path)
    return store.read_months(spark, path, FINAL_TRIPS_SCHEMA, SCANNED_TRIP_MONTHS)


SCAN_FINAL_TRIPS_SQL = f"""
SELECT * FROM final_trips WHERE year_month IN ({", ".join(f"'{m}'" for m in SCANNED_TRIP_MONTHS)})
"""


def month_range(first: str, last: str) -> list[str]:
    """Every ``yyyymm`` key from ``first`` to ``last``, both included."""
    y, m = int(first[:4]), int(first[4:])
    out = []
    while f"{y:04d}{m:02d}" <= last:
        out.append(f"{y:04d}{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


# Months of indicator rows read back from the store.
SCANNED_KPI_MONTHS = month_range("201201", "201303")


def read_stored_kpis(spark: SparkSession, tables_dir: str, months: list[str]) -> DataFrame:
    """Store the indicator history by month, then read ``months``, failing on any missing one."""
    path = work_dir(spark, "monthly-kpis")
    store.write_months(kpi_history(spark, tables_dir), path)
    return store.read_months_checked(spark, path, KPI_TEXT_SCHEMA, months)


def scan_monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored indicator rows of January 2012 to March 2013; a missing month is an error."""
    return read_stored_kpis(spark, tables_dir, SCANNED_KPI_MONTHS)


SCAN_MONTHLY_KPIS_SQL = "SELECT * FROM kpi_history WHERE year_month BETWEEN '201201' AND '201303'"
