"""Cleaning and enrichment of raw trip rows.

Raw rows hold text only. The chain is

    normalize_columns -> drop_incomplete -> filter_duration -> parse_trips
    -> with_trip_distance -> enrich_trips -> filter_valid -> project_final

and every step is a narrow ``DataFrame -> DataFrame`` transformation of native
expressions: the whole chain compiles into one scan-filter-project stage with
no shuffle, no Python evaluation and filters that Catalyst can reorder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pedalflow.functions.geo import EARTH_RADIUS_KM, trip_distance
from pedalflow.functions.parsing import is_nan_text, lenient_casts, month_key, parse_int, parse_timestamp
from pedalflow.functions.rider import rider_age, rider_generation
from pedalflow.functions.timeslots import timeslot_flags
from pedalflow.schemas import (
    CANONICAL_COLUMNS,
    FINAL_COLUMNS,
    HEADER_RENAMES,
    MONTH,
    NUMERIC_COLUMNS,
    SLOT_FLAGS,
    SOURCE_FILE,
    TRIP_ROW_RENAMES,
)

MAX_DURATION_SECONDS = 86400

REASON_MISSING = "missing_value"
REASON_DURATION = "bad_duration"
REASON_TIMESTAMP = "bad_timestamp"


def normalize_columns(raw: DataFrame) -> DataFrame:
    """Rename raw trip headers to the canonical names; values are untouched.

    Accepts both the export header (``start station id``) and the raw-row
    names (``tripduration``); columns already canonical keep their name.
    """
    renames = {**HEADER_RENAMES, **TRIP_ROW_RENAMES}
    present = {old: new for old, new in renames.items() if old in raw.columns and old != new}
    return raw.withColumnsRenamed(present) if present else raw


def denormalize_columns(trips: DataFrame) -> DataFrame:
    """Inverse of :func:`normalize_columns` for the raw-row layout."""
    back = {new: old for old, new in TRIP_ROW_RENAMES.items() if new in trips.columns}
    return trips.withColumnsRenamed(back)


def with_month_key(trips: DataFrame, file_column: str = SOURCE_FILE) -> DataFrame:
    """Add ``year_month`` from the export file name unless it is already there."""
    if MONTH in trips.columns:
        return trips
    return trips.withColumn(MONTH, month_key(F.col(file_column)))


def missing_value(columns: list[str] | None = None) -> Column:
    """True when a trip column is NULL or a numeric column holds the text NaN.

    The texts ``NULL``, ``n/a``, ``\\N``, ``0000-00-00 00:00:00`` and empty
    text are values, not missing.
    """
    cols = CANONICAL_COLUMNS if columns is None else columns
    nulls = [F.col(c).isNull() for c in cols]
    nans = [is_nan_text(c) for c in NUMERIC_COLUMNS if c in cols]
    return reduce(lambda a, b: a | b, nulls + [F.coalesce(n, F.lit(False)) for n in nans])


def bad_duration(max_duration: int = MAX_DURATION_SECONDS) -> Column:
    """True unless the duration parses as an integer d with 0 < d < ``max_duration``."""
    d = parse_int("trip_duration")
    return F.coalesce(~((d > 0) & (d < max_duration)), F.lit(True))


def bad_timestamp() -> Column:
    """True when the start or end time does not parse as a wall-clock timestamp."""
    return parse_timestamp("start_time").isNull() | parse_timestamp("end_time").isNull()


def drop_incomplete(trips: DataFrame) -> DataFrame:
    """Drop rows with a missing value in any of the 15 trip columns.

    Columns discarded later count too, as in the original cleaning job.
    """
    return trips.where(~missing_value())


def filter_duration(trips: DataFrame, max_duration: int = MAX_DURATION_SECONDS) -> DataFrame:
    """Keep trips lasting more than zero and less than ``max_duration`` seconds."""
    return trips.where(~bad_duration(max_duration))


def parse_trips(trips: DataFrame) -> DataFrame:
    """Replace the raw text columns with typed values; malformed text becomes NULL."""
    return trips.withColumns(lenient_casts(trips.columns))


def with_trip_distance(typed: DataFrame, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Add ``trip_distance`` (km, float, 2 places) computed inline per trip."""
    return typed.withColumn(
        "trip_distance",
        trip_distance(
            F.col("start_station_latitude"),
            F.col("start_station_longitude"),
            F.col("end_station_latitude"),
            F.col("end_station_longitude"),
            radius_km,
        ),
    )


def enrich_columns(
    birth_year: Column, start_time: Column, end_time: Column, as_of_year: int | None
) -> dict[str, Column]:
    """Generation, age and the four slot flags from a parsed birth year and times."""
    cols = {
        "generation": rider_generation(birth_year),
        "age": rider_age(birth_year, as_of_year),
    }
    cols.update(timeslot_flags(start_time, end_time))
    return cols


def with_settled(trips: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add new columns whose values later filters read.

    Spark moves a filter below ordinary columns and computes them there once for
    each time the filter names them. It doesn't do so with columns that come out
    of a list, here a list of one.
    """
    return trips.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def enrich_trips(typed: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Append generation, age and ``timeslot_0`` .. ``timeslot_3`` to typed trips."""
    return with_settled(
        typed, enrich_columns(F.col("birth_year"), F.col("start_time"), F.col("end_time"), as_of_year)
    )


def valid_trip(strict: bool = False) -> Column:
    """The validity predicate over enriched trips.

    The lenient form is the one the cleaning job has always executed: the
    age, generation and slot checks are OR'ed with "no flag is -1", so in
    practice it only drops trips whose times do not parse. The strict form
    requires all conditions, as the cleaning rules describe them.
    """
    flags = [F.col(f) for f in SLOT_FLAGS]
    plausible = (F.col("age") > 0) & (F.col("age") < 100) & (F.col("generation") >= 0)
    any_slot = reduce(lambda a, b: a | b, [f == 1 for f in flags])
    no_unknown = reduce(lambda a, b: a & b, [f != -1 for f in flags])
    if strict:
        return plausible & any_slot & no_unknown
    return no_unknown | (plausible & any_slot)  # the first part settles nearly all trips


def filter_valid(enriched: DataFrame, strict: bool = False) -> DataFrame:
    """Keep trips passing :func:`valid_trip`."""
    return enriched.where(valid_trip(strict))


def times_known() -> Column:
    """The lenient validity filter as it acts on trips enriched by :func:`enrich_trips`.

    There the four slot flags are -1 together exactly when the start or end
    time did not parse, and age and generation are never NULL; so the
    lenient predicate keeps a trip exactly when both times parsed. Stated
    this way, the filter reads two parsed times instead of repeating every
    flag, age and generation expression inside the pushed-down predicate.
    """
    return F.col("start_time").isNotNull() & F.col("end_time").isNotNull()


def project_final(trips: DataFrame) -> DataFrame:
    """Keep the final trip layout: timestamps, coordinates, user type and birth year go."""
    return trips.select(*[c for c in FINAL_COLUMNS if c in trips.columns])


def clean_trips(
    raw: DataFrame,
    as_of_year: int | None = None,
    strict: bool = False,
    max_duration: int = MAX_DURATION_SECONDS,
    radius_km: float = EARTH_RADIUS_KM,
) -> DataFrame:
    """Raw text trip rows to cleaned, enriched final trips.

    One output row per surviving input row; repeated rows stay repeated.
    The month key comes from the export file name.
    """
    trips = with_month_key(normalize_columns(raw))
    trips = filter_duration(drop_incomplete(trips), max_duration)
    trips = with_trip_distance(parse_trips(trips), radius_km)
    if strict:
        return project_final(filter_valid(enrich_trips(trips, as_of_year), strict=True))
    return project_final(enrich_trips(trips.where(times_known()), as_of_year))


def kept_trip(max_duration: int = MAX_DURATION_SECONDS) -> Column:
    """True for a raw row (canonical names) that the lenient cleaning keeps."""
    return ~missing_value() & ~bad_duration(max_duration) & ~bad_timestamp()


def rejection_reason(max_duration: int = MAX_DURATION_SECONDS) -> Column:
    """The first reason that rejects a raw row, or NULL when the row is kept.

    Reasons are checked in pipeline order: missing value, bad duration, bad
    timestamp.
    """
    return (
        F.when(missing_value(), F.lit(REASON_MISSING))
        .when(bad_duration(max_duration), F.lit(REASON_DURATION))
        .when(bad_timestamp(), F.lit(REASON_TIMESTAMP))
    )


def split_rejected(raw: DataFrame, max_duration: int = MAX_DURATION_SECONDS) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (kept, rejected-with-reason), in the input's column names.

    Both halves come from one reason column, so kept plus rejected always
    equals the input.
    """
    renamed = normalize_columns(raw)
    back = {new: old for old, new in {**TRIP_ROW_RENAMES}.items() if old in raw.columns}
    tagged = renamed.withColumn("reason", rejection_reason(max_duration)).withColumnsRenamed(back)
    kept = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return kept, rejected


def quarantine(raw: DataFrame, path: str, max_duration: int = MAX_DURATION_SECONDS) -> dict[str, int]:
    """Write the rejected raw rows with their reason to ``path``, partitioned by file month.

    Returns the counts of input, kept and rejected rows, observed in the same
    pass that writes the quarantine, so the raw rows are scanned once.
    """
    renamed = with_month_key(normalize_columns(raw))
    back = {new: old for old, new in TRIP_ROW_RENAMES.items() if old in raw.columns}
    tagged = renamed.withColumn("reason", rejection_reason(max_duration)).withColumnsRenamed(back)
    seen = Observation("quarantine")
    observed = tagged.observe(
        seen,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("reason").isNull()).alias("kept"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    rejected = observed.where(F.col("reason").isNotNull())
    (
        rejected.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH)
        .parquet(path)
    )
    return {k: int(v) for k, v in seen.get.items()}
