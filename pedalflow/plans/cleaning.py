"""Jobs over raw trip rows: each cleaning step, the derived columns and quality views.

Every function takes ``(spark, tables_dir)`` and reads ``trip_rows``: one row
per data line of a monthly export, every value text, NULL where the line had
the null token or an empty field. The ``*_SQL`` constants state the same
results as SQL over a view named ``trip_rows``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions.parsing import month_key as month_of_file
from pedalflow.functions.parsing import parse_timestamp, parse_year
from pedalflow.functions.rider import rider_age as age_of
from pedalflow.functions.rider import rider_generation as generation_of
from pedalflow.functions.timeslots import hour_slot as slot_of
from pedalflow.functions.timeslots import timeslot_flags as flags_of
from pedalflow.operators import bikes, quality, routes, sweeps
from pedalflow.operators import cleaning as C
from pedalflow.schemas import COORD_COLUMNS, MONTH, SLOT_FLAGS, SOURCE_FILE, TRIP_ROWS_SCHEMA
from pedalflow.session import read_table

# Reference year of rider ages in the stored data.
AS_OF_YEAR = 2022


def trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw trip rows of ``tables_dir`` (16 text columns)."""
    return read_table(spark, tables_dir, "trip_rows", TRIP_ROWS_SCHEMA)


def _raw(trips: DataFrame) -> DataFrame:
    """Back to the raw-row column names after working with canonical ones."""
    return C.denormalize_columns(trips)


# SQL building blocks over trip_rows; a value is trimmed of the same white
# space as in the library before it is parsed.
def _t(c: str) -> str:
    return f"trim({c}, ' ' || chr(9) || chr(13) || chr(10))"


def _int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({_t(c)}, '[+-]?[0-9]+') THEN TRY_CAST({_t(c)} AS INTEGER) END"


def _dbl(c: str) -> str:
    return f"TRY_CAST({_t(c)} AS DOUBLE)"


def _ts(c: str) -> str:
    pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
    return f"CASE WHEN regexp_full_match({_t(c)}, '{pattern}') THEN TRY_CAST({_t(c)} AS TIMESTAMP) END"


def _year(c: str) -> str:
    return f"CASE WHEN NOT isnan({_dbl(c)}) AND abs({_dbl(c)}) < 1e9 THEN trunc({_dbl(c)})::INTEGER END"


def _age(c: str) -> str:
    return f"coalesce({AS_OF_YEAR} - {_year(c)}, 0)"


def _generation(c: str) -> str:
    y = _year(c)
    return (
        f"CASE WHEN {y} IS NULL THEN -1 WHEN {y} < 1945 THEN 0 WHEN {y} < 1964 THEN 1 "
        f"WHEN {y} < 1980 THEN 2 WHEN {y} < 1996 THEN 3 WHEN {y} < 2012 THEN 4 ELSE 5 END"
    )


def _slot(c: str) -> str:
    return f"coalesce(hour({_ts(c)}) // 6, -1)"


def _flag(t: int) -> str:
    s, e = _slot("starttime"), _slot("stoptime")
    return (
        f"CASE WHEN {s} < 0 OR {e} < 0 THEN -1 WHEN {s} = {t} OR {e} = {t} OR ({s} < {t} AND {t} < {e}) "
        f"OR ({t} < {e} AND {e} < {s}) THEN 1 ELSE 0 END"
    )


def _distance() -> str:
    lat1, lon1 = _dbl("start_station_latitude"), _dbl("start_station_longitude")
    lat2, lon2 = _dbl("end_station_latitude"), _dbl("end_station_longitude")
    a = (
        f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin(radians({lon2} - {lon1}) / 2), 2))"
    )
    finite = " AND ".join(f"isfinite({x})" for x in (lat1, lon1, lat2, lon2))
    return (
        f"(CASE WHEN {finite} AND {a} BETWEEN 0 AND 1 "
        f"THEN round(6373.0 * 2 * atan2(sqrt({a}), sqrt(1 - {a})), 2) ELSE 0.0 END)::FLOAT"
    )


_NUMERIC_RAW = [
    "tripduration",
    "start_station_id",
    "start_station_latitude",
    "start_station_longitude",
    "end_station_id",
    "end_station_latitude",
    "end_station_longitude",
    "bikeid",
    "gender",
]
_TRIP_RAW = [c.name for c in TRIP_ROWS_SCHEMA.fields if c.name != SOURCE_FILE]

COMPLETE_SQL = " AND ".join(
    [f"{c} IS NOT NULL" for c in _TRIP_RAW] + [f"{_t(c)} <> 'NaN'" for c in _NUMERIC_RAW]
)
DURATION_SQL = f"{_int('tripduration')} > 0 AND {_int('tripduration')} < 86400"
TIMES_SQL = f"{_ts('starttime')} IS NOT NULL AND {_ts('stoptime')} IS NOT NULL"
KEPT_SQL = f"{COMPLETE_SQL} AND {DURATION_SQL} AND {TIMES_SQL}"
MONTH_SQL = "CASE WHEN regexp_matches(source_file, '^[0-9]{6}') THEN substr(source_file, 1, 6) END"


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with the canonical column names, values untouched."""
    return C.normalize_columns(trip_rows(spark, tables_dir))


NORMALIZE_COLUMNS_SQL = """
SELECT source_file, tripduration AS trip_duration, starttime AS start_time, stoptime AS end_time,
       start_station_id, start_station_name, start_station_latitude, start_station_longitude,
       end_station_id, end_station_name, end_station_latitude, end_station_longitude,
       bikeid AS bike_id, usertype AS user_type, birth_year, gender
FROM trip_rows
"""


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows without a missing value in any of the 15 trip columns."""
    return _raw(C.drop_incomplete(C.normalize_columns(trip_rows(spark, tables_dir))))


DROP_INCOMPLETE_SQL = f"SELECT * FROM trip_rows WHERE {COMPLETE_SQL}"


def filter_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose duration parses as an integer strictly between 0 and 86400."""
    return _raw(C.filter_duration(C.normalize_columns(trip_rows(spark, tables_dir))))


FILTER_DURATION_SQL = f"SELECT * FROM trip_rows WHERE {DURATION_SQL}"


def lenient_casts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with its columns parsed to typed values; malformed text is NULL."""
    return C.parse_trips(C.normalize_columns(trip_rows(spark, tables_dir)))


LENIENT_CASTS_SQL = f"""
SELECT source_file, {_int('tripduration')} AS trip_duration, {_ts('starttime')} AS start_time,
       {_ts('stoptime')} AS end_time, {_int('start_station_id')} AS start_station_id, start_station_name,
       {_dbl('start_station_latitude')} AS start_station_latitude,
       {_dbl('start_station_longitude')} AS start_station_longitude,
       {_int('end_station_id')} AS end_station_id, end_station_name,
       {_dbl('end_station_latitude')} AS end_station_latitude,
       {_dbl('end_station_longitude')} AS end_station_longitude,
       {_int('bikeid')} AS bike_id, usertype AS user_type, {_year('birth_year')} AS birth_year,
       {_int('gender')} AS gender
FROM trip_rows
"""


def trip_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four coordinate texts of every raw row and the trip distance they give."""
    rows = C.parse_trips(C.normalize_columns(trip_rows(spark, tables_dir)).select(
        *[F.col(c).alias(f"_{c}") for c in COORD_COLUMNS], *COORD_COLUMNS
    ))
    with_distance = C.with_trip_distance(rows)
    return with_distance.select(*[F.col(f"_{c}").alias(c) for c in COORD_COLUMNS], "trip_distance")


TRIP_DISTANCE_SQL = f"""
SELECT start_station_latitude, start_station_longitude, end_station_latitude, end_station_longitude,
       {_distance()} AS trip_distance
FROM trip_rows
"""


def rider_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct birth-year text and the age it gives with reference year 2022."""
    years = trip_rows(spark, tables_dir).select("birth_year").distinct()
    return years.select("birth_year", age_of(parse_year("birth_year"), AS_OF_YEAR).alias("age"))


RIDER_AGE_SQL = f"SELECT birth_year, {_age('birth_year')} AS age FROM (SELECT DISTINCT birth_year FROM trip_rows)"


def rider_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct birth-year text and its generation code."""
    years = trip_rows(spark, tables_dir).select("birth_year").distinct()
    return years.select("birth_year", generation_of(parse_year("birth_year")).alias("generation"))


RIDER_GENERATION_SQL = (
    f"SELECT birth_year, {_generation('birth_year')} AS generation "
    "FROM (SELECT DISTINCT birth_year FROM trip_rows)"
)


def hour_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and end slot (hour div 6, -1 if unparseable) of every raw row."""
    rows = trip_rows(spark, tables_dir)
    return rows.select(
        "starttime",
        "stoptime",
        slot_of(parse_timestamp("starttime")).alias("start_slot"),
        slot_of(parse_timestamp("stoptime")).alias("end_slot"),
    )


HOUR_SLOT_SQL = (
    f"SELECT starttime, stoptime, {_slot('starttime')} AS start_slot, {_slot('stoptime')} AS end_slot "
    "FROM trip_rows"
)


def timeslot_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four slot flags of every raw row; all -1 when a time does not parse."""
    rows = trip_rows(spark, tables_dir)
    flags = flags_of(parse_timestamp("starttime"), parse_timestamp("stoptime"))
    return rows.select("starttime", "stoptime", *[flags[f].alias(f) for f in SLOT_FLAGS])


TIMESLOT_FLAGS_SQL = (
    "SELECT starttime, stoptime, "
    + ", ".join(f"{_flag(t)} AS timeslot_{t}" for t in range(4))
    + " FROM trip_rows"
)

_ENRICHED_OUT = ["source_file", "starttime", "stoptime", "birth_year", "generation", "age", *SLOT_FLAGS]


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = C.normalize_columns(trip_rows(spark, tables_dir))
    trips = C.filter_duration(C.drop_incomplete(trips))
    parsed = trips.select(
        "*",
        parse_year("birth_year").alias("_birth_year"),
        parse_timestamp("start_time").alias("_start"),
        parse_timestamp("end_time").alias("_end"),
    )
    cols = C.enrich_columns(F.col("_birth_year"), F.col("_start"), F.col("_end"), AS_OF_YEAR)
    return C.with_settled(parsed, cols)


def enrich_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept by the missing-value and duration filters with generation, age and slot flags."""
    return _raw(_enriched(spark, tables_dir)).select(*_ENRICHED_OUT)


ENRICH_TRIPS_SQL = (
    f"SELECT source_file, starttime, stoptime, birth_year, {_generation('birth_year')} AS generation, "
    f"{_age('birth_year')} AS age, "
    + ", ".join(f"{_flag(t)} AS timeslot_{t}" for t in range(4))
    + f" FROM trip_rows WHERE {COMPLETE_SQL} AND {DURATION_SQL}"
)


def filter_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows passing the validity filter as the cleaning job executes it."""
    return _raw(C.filter_valid(_enriched(spark, tables_dir))).select(*_ENRICHED_OUT)


FILTER_VALID_SQL = (
    f"SELECT * FROM ({ENRICH_TRIPS_SQL}) WHERE "
    "(age > 0 AND age < 100 AND generation >= 0 AND "
    "(timeslot_0 = 1 OR timeslot_1 = 1 OR timeslot_2 = 1 OR timeslot_3 = 1)) OR "
    "(timeslot_0 <> -1 AND timeslot_1 <> -1 AND timeslot_2 <> -1 AND timeslot_3 <> -1)"
)


def project_final(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final-layout columns of every raw row, still as text, with the month key."""
    trips = C.with_month_key(C.normalize_columns(trip_rows(spark, tables_dir)))
    return C.project_final(trips)


PROJECT_FINAL_SQL = f"""
SELECT tripduration AS trip_duration, start_station_id, start_station_name, end_station_id,
       end_station_name, bikeid AS bike_id, gender, {MONTH_SQL} AS year_month
FROM trip_rows
"""


def month_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file name of every raw row and the month key it gives."""
    rows = trip_rows(spark, tables_dir)
    return rows.select(SOURCE_FILE, month_of_file(F.col(SOURCE_FILE)).alias(MONTH))


MONTH_KEY_SQL = f"SELECT source_file, {MONTH_SQL} AS year_month FROM trip_rows"


def _filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = C.with_month_key(C.normalize_columns(trip_rows(spark, tables_dir)))
    return C.filter_duration(C.drop_incomplete(trips))


def route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per month and directed pair of parsed coordinates."""
    return routes.route_counts(_filtered(spark, tables_dir))


ROUTE_COUNTS_SQL = f"""
SELECT {MONTH_SQL} AS year_month, {_dbl('start_station_latitude')} AS start_station_latitude,
       {_dbl('start_station_longitude')} AS start_station_longitude,
       {_dbl('end_station_latitude')} AS end_station_latitude,
       {_dbl('end_station_longitude')} AS end_station_longitude, count(*)::BIGINT AS trips
FROM trip_rows WHERE {COMPLETE_SQL} AND {DURATION_SQL}
GROUP BY ALL
"""


def join_route_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every filtered row with the distance of its route, computed once per route."""
    trips = _filtered(spark, tables_dir).select(SOURCE_FILE, *COORD_COLUMNS)
    return routes.join_route_distance(trips)


JOIN_ROUTE_DISTANCE_SQL = f"""
SELECT source_file, start_station_latitude, start_station_longitude, end_station_latitude,
       end_station_longitude, {_distance()} AS trip_distance
FROM trip_rows WHERE {COMPLETE_SQL} AND {DURATION_SQL}
"""


def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trip rows cleaned into final trips, not stored."""
    return C.clean_trips(trip_rows(spark, tables_dir), as_of_year=AS_OF_YEAR)


CLEAN_TRIPS_SQL = f"""
SELECT {_int('tripduration')} AS trip_duration, {_int('start_station_id')} AS start_station_id,
       start_station_name, {_int('end_station_id')} AS end_station_id, end_station_name,
       {_int('bikeid')} AS bike_id, {_int('gender')} AS gender, {_distance()} AS trip_distance,
       {_generation('birth_year')} AS generation, {_age('birth_year')} AS age,
       {', '.join(f'{_flag(t)} AS timeslot_{t}' for t in range(4))}, {MONTH_SQL} AS year_month
FROM trip_rows WHERE {KEPT_SQL}
"""


def dedupe_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw row once, with the number of its copies."""
    return quality.dedupe_trip_rows(trip_rows(spark, tables_dir))


DEDUPE_TRIP_ROWS_SQL = "SELECT *, count(*)::BIGINT AS copies FROM trip_rows GROUP BY ALL"


def late_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows whose start lies in an earlier month than their file's month."""
    return quality.late_trip_rows(trip_rows(spark, tables_dir))


LATE_TRIP_ROWS_SQL = f"""
SELECT source_file, starttime, year_month, strftime(s, '%Y%m') AS trip_month,
       ceil(epoch_us(strptime(year_month || '01', '%Y%m%d')) - epoch_us(s)) / 86400000000
FROM (SELECT *, {_ts('starttime')} AS s, {MONTH_SQL} AS year_month FROM trip_rows WHERE {KEPT_SQL})
WHERE strftime(s, '%Y%m') < year_month
"""
LATE_TRIP_ROWS_SQL = LATE_TRIP_ROWS_SQL.replace(
    "ceil(epoch_us(strptime(year_month || '01', '%Y%m%d')) - epoch_us(s)) / 86400000000",
    "ceil((epoch_us(strptime(year_month || '01', '%Y%m%d')) - epoch_us(s)) / 86400000000)::INTEGER AS days_late",
)


def monthly_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, kept, dropped and late rows per file month."""
    return quality.monthly_trip_counts(trip_rows(spark, tables_dir))


MONTHLY_TRIP_COUNTS_SQL = f"""
SELECT year_month, count(*)::BIGINT AS raw_rows, count_if(kept)::BIGINT AS kept_rows,
       (count(*) - count_if(kept))::BIGINT AS dropped_rows,
       count_if(kept AND strftime({_ts('starttime')}, '%Y%m') < year_month)::BIGINT AS late_rows
FROM (SELECT *, {MONTH_SQL} AS year_month, coalesce({KEPT_SQL}, false) AS kept FROM trip_rows)
GROUP BY year_month
"""


def hourly_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept trips per start station and hour of day over the whole period."""
    return bikes.hourly_departures(trip_rows(spark, tables_dir))


HOURLY_DEPARTURES_SQL = f"""
SELECT {_int('start_station_id')} AS start_station_id, hour({_ts('starttime')}) AS hour,
       count(*)::BIGINT AS trips
FROM trip_rows WHERE {KEPT_SQL} GROUP BY ALL
"""


def bike_relocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and staff relocations per bike and file month."""
    return bikes.bike_relocations(trip_rows(spark, tables_dir))


BIKE_RELOCATIONS_SQL = f"""
WITH k AS (
  SELECT DISTINCT * FROM trip_rows WHERE {KEPT_SQL}
), t AS (
  SELECT {_int('bikeid')} AS bike_id, {MONTH_SQL} AS year_month, {_ts('starttime')} AS s,
         {_ts('stoptime')} AS e, {_int('start_station_id')} AS f, {_int('end_station_id')} AS o, source_file AS fl
  FROM k
), l AS (
  SELECT *, lag(o) OVER (PARTITION BY bike_id ORDER BY s, e, f NULLS FIRST, o NULLS FIRST, fl) AS prev_o
  FROM t WHERE bike_id IS NOT NULL
)
SELECT bike_id, year_month, count(*)::BIGINT AS trips, count_if(coalesce(f <> prev_o, false))::BIGINT AS relocations
FROM l GROUP BY bike_id, year_month
"""


def peak_trips_underway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most trips underway at one moment of each day: how many bikes the fleet needs."""
    return sweeps.peak_trips_underway(trip_rows(spark, tables_dir))


# Counts the trips underway at every event and every midnight.
PEAK_TRIPS_UNDERWAY_SQL = f"""
WITH k AS (SELECT DISTINCT * FROM trip_rows WHERE {KEPT_SQL}),
t AS (SELECT * FROM (SELECT {_ts('starttime')} AS s, {_ts('stoptime')} AS e FROM k) WHERE e > s),
midnights AS (SELECT unnest(generate_series(date_trunc('day', min(s))::TIMESTAMP, max(e), INTERVAL 1 DAY)) AS instant FROM t),
events AS (SELECT s AS instant, 1 AS n FROM t UNION ALL SELECT e, -1 FROM t UNION ALL SELECT instant, 0 FROM midnights),
levels AS (SELECT instant, sum(sum(n)) OVER (ORDER BY instant) AS n FROM events GROUP BY instant)
SELECT instant::DATE AS day, n::BIGINT AS peak_trips, instant AS peak_time FROM levels WHERE n > 0
QUALIFY row_number() OVER (PARTITION BY instant::DATE ORDER BY n DESC, instant) = 1
"""


def station_morning_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes and free docks each station needs at midnight, so that it is never empty or full that day."""
    return sweeps.station_daily_stock(trip_rows(spark, tables_dir))


STATION_MORNING_STOCK_SQL = f"""
WITH k AS (SELECT DISTINCT * FROM trip_rows WHERE {KEPT_SQL}),
moves AS (
  SELECT {_int('start_station_id')} AS station_id, {_ts('starttime')} AS instant, 1 AS departed, 0 AS arrived FROM k
  UNION ALL SELECT {_int('end_station_id')}, {_ts('stoptime')}, 0, 1 FROM k
),
levels AS (
  SELECT station_id, instant::DATE AS day, sum(departed) AS d, sum(arrived) AS a,
         sum(sum(arrived) - sum(departed)) OVER (PARTITION BY station_id, instant::DATE ORDER BY instant) AS change
  FROM moves WHERE station_id IS NOT NULL GROUP BY station_id, instant
)
SELECT station_id, day, sum(d)::BIGINT AS departures, sum(a)::BIGINT AS arrivals,
       greatest(max(-change), 0)::BIGINT AS bikes_needed, greatest(max(change), 0)::BIGINT AS docks_needed
FROM levels GROUP BY station_id, day
"""
