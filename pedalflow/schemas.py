"""Column names and fixed schemas of every table the library reads or writes.

Schemas are never inferred: a raw trip export is read as text and parsed by
explicit expressions, stored tables are read back with the schemas below, so a
column's type cannot drift from one month to the next.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONTH = "year_month"
SOURCE_FILE = "source_file"

# Header line of a monthly trip export, in file order.
RAW_HEADERS = [
    "tripduration",
    "starttime",
    "stoptime",
    "start station id",
    "start station name",
    "start station latitude",
    "start station longitude",
    "end station id",
    "end station name",
    "end station latitude",
    "end station longitude",
    "bikeid",
    "usertype",
    "birth year",
    "gender",
]

# Column names of the raw trip rows table (the export columns with spaces
# replaced by underscores), in file order.
TRIP_ROW_COLUMNS = [h.replace(" ", "_") for h in RAW_HEADERS]

# Canonical trip column names, in file order.
CANONICAL_COLUMNS = [
    "trip_duration",
    "start_time",
    "end_time",
    "start_station_id",
    "start_station_name",
    "start_station_latitude",
    "start_station_longitude",
    "end_station_id",
    "end_station_name",
    "end_station_latitude",
    "end_station_longitude",
    "bike_id",
    "user_type",
    "birth_year",
    "gender",
]

# Renames from the raw-row names to the canonical names.
TRIP_ROW_RENAMES = {
    "tripduration": "trip_duration",
    "starttime": "start_time",
    "stoptime": "end_time",
    "bikeid": "bike_id",
    "usertype": "user_type",
}

# Renames from the export header to the canonical names.
HEADER_RENAMES = dict(zip(RAW_HEADERS, CANONICAL_COLUMNS))

# Canonical columns holding numbers; the text NaN in any of them means missing.
NUMERIC_COLUMNS = [
    "trip_duration",
    "start_station_id",
    "start_station_latitude",
    "start_station_longitude",
    "end_station_id",
    "end_station_latitude",
    "end_station_longitude",
    "bike_id",
    "gender",
]

INT_COLUMNS = ["trip_duration", "start_station_id", "end_station_id", "bike_id", "gender"]
COORD_COLUMNS = [
    "start_station_latitude",
    "start_station_longitude",
    "end_station_latitude",
    "end_station_longitude",
]
TIME_COLUMNS = ["start_time", "end_time"]

TRIP_ROWS_SCHEMA = T.StructType(
    [T.StructField(SOURCE_FILE, T.StringType())]
    + [T.StructField(c, T.StringType()) for c in TRIP_ROW_COLUMNS]
)

RAW_TEXT_SCHEMA = T.StructType([T.StructField(h, T.StringType()) for h in RAW_HEADERS])

TYPED_TRIPS_SCHEMA = T.StructType(
    [
        T.StructField(SOURCE_FILE, T.StringType()),
        T.StructField("trip_duration", T.IntegerType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("start_station_id", T.IntegerType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("start_station_latitude", T.DoubleType()),
        T.StructField("start_station_longitude", T.DoubleType()),
        T.StructField("end_station_id", T.IntegerType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("end_station_latitude", T.DoubleType()),
        T.StructField("end_station_longitude", T.DoubleType()),
        T.StructField("bike_id", T.IntegerType()),
        T.StructField("user_type", T.StringType()),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
    ]
)

FINAL_COLUMNS = [
    "trip_duration",
    "start_station_id",
    "start_station_name",
    "end_station_id",
    "end_station_name",
    "bike_id",
    "gender",
    "trip_distance",
    "generation",
    "age",
    "timeslot_0",
    "timeslot_1",
    "timeslot_2",
    "timeslot_3",
    MONTH,
]

FINAL_TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("trip_duration", T.IntegerType()),
        T.StructField("start_station_id", T.IntegerType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("end_station_id", T.IntegerType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("bike_id", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("trip_distance", T.FloatType()),
        T.StructField("generation", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("timeslot_0", T.IntegerType()),
        T.StructField("timeslot_1", T.IntegerType()),
        T.StructField("timeslot_2", T.IntegerType()),
        T.StructField("timeslot_3", T.IntegerType()),
        T.StructField(MONTH, T.StringType()),
    ]
)

SLOT_FLAGS = ["timeslot_0", "timeslot_1", "timeslot_2", "timeslot_3"]

KPI_LIST_COLUMNS = [
    "gender_share",
    "age_share",
    "generation_share",
    "top_used_bikes",
    "top_start_stations",
    "top_end_stations",
    "time_slots",
]

KPI_COLUMNS = [MONTH, "avg_trip_duration", "avg_trip_distance"] + KPI_LIST_COLUMNS


def _pairs(first: str, first_type: T.DataType, second: str, second_type: T.DataType) -> T.ArrayType:
    return T.ArrayType(
        T.StructType([T.StructField(first, first_type), T.StructField(second, second_type)])
    )


# Element layout of each indicator list: (name of the first field, its type,
# name of the second field, its type).
KPI_LIST_ELEMENTS = {
    "gender_share": ("gender", T.StringType(), "pct", T.DoubleType()),
    "age_share": ("age", T.IntegerType(), "trips", T.LongType()),
    "generation_share": ("generation", T.IntegerType(), "trips", T.LongType()),
    "top_used_bikes": ("bike_id", T.IntegerType(), "trips", T.LongType()),
    "top_start_stations": ("name", T.StringType(), "trips", T.LongType()),
    "top_end_stations": ("name", T.StringType(), "trips", T.LongType()),
    "time_slots": ("slot", T.IntegerType(), "pct", T.DoubleType()),
}

KPI_LIST_TYPES = {name: _pairs(*spec) for name, spec in KPI_LIST_ELEMENTS.items()}

KPI_SCHEMA = T.StructType(
    [
        T.StructField(MONTH, T.StringType()),
        T.StructField("avg_trip_duration", T.LongType()),
        T.StructField("avg_trip_distance", T.DoubleType()),
    ]
    + [T.StructField(name, KPI_LIST_TYPES[name]) for name in KPI_LIST_COLUMNS]
)

KPI_TEXT_SCHEMA = T.StructType(
    [
        T.StructField(MONTH, T.StringType()),
        T.StructField("avg_trip_duration", T.LongType()),
        T.StructField("avg_trip_distance", T.DoubleType()),
    ]
    + [T.StructField(name, T.StringType()) for name in KPI_LIST_COLUMNS]
)
