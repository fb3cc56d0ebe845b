"""Stored counts that streams and late exports add to.

The stores are :class:`pedalflow.sources.versions.VersionedStore`: each
micro-batch is taken in by one step under a name of its own, so a stop and
restart at any point neither loses nor doubles rows, and a later batch run may
replace a month whatever wrote it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pedalflow.operators import cleaning as C
from pedalflow.operators import kpis
from pedalflow.schemas import MONTH, SOURCE_FILE
from pedalflow.sources.versions import VersionedStore
from pedalflow.streaming.trips import AS_OF_YEAR, hourly_departure_counts

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("start_station_id", T.IntegerType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("departures", T.LongType()),
        T.StructField(MONTH, T.StringType()),
    ]
)


def partial_count_store(spark: SparkSession, root: str) -> VersionedStore:
    """Partial counts of each month: one row per month, kind and key."""
    return VersionedStore(spark, root, kpis.PARTIALS_SCHEMA)


def hourly_count_store(spark: SparkSession, root: str) -> VersionedStore:
    """Departures per station and hour, in parts until they are folded."""
    return VersionedStore(spark, root, HOURLY_SCHEMA)


def add_exports(raw: DataFrame, counts: VersionedStore, exports: list[str], as_of_year: int = AS_OF_YEAR) -> list[str]:
    """Add the trips of late exports to the stored counts of their months.

    ``exports`` names the export files in ``raw``; those added before are left
    out. Only the counts of the months concerned are read and written anew, in
    one step with the names, so an export repeated after a stop counts once.
    Returns the months.
    """
    base = counts.current()
    new = sorted(set(exports) - set(base.writes))
    if not new:
        return []
    rows = C.clean_trips(raw.where(F.col(SOURCE_FILE).isin(new)), as_of_year=as_of_year)
    months = sorted({name[:6] for name in new})
    merged = kpis.merge_counts(counts.read(months, base).unionByName(kpis.partial_counts(rows)))
    counts.rewrite(merged, months, base, new)
    return months


def start_hourly_counts(raw_stream: DataFrame, counts: VersionedStore, checkpoint: str, name: str = "hours", available_now: bool = False) -> StreamingQuery:
    """Count each micro-batch's departures per station and hour and append the partial counts."""

    def write(batch: DataFrame, batch_id: int) -> None:
        counted = hourly_departure_counts(batch)
        counts.add(counted.withColumn(MONTH, F.date_format("window_start", "yyyyMM")), f"{name}/{batch_id}")

    writer = raw_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def fold_hourly_counts(counts: VersionedStore) -> list[str]:
    """Fold the partial counts of every month that has several into one row per station and hour.

    Readers see either the parts or the folded rows. Months folded before and
    unchanged since are left alone. Returns the months folded.
    """
    base = counts.current()
    months = sorted(m for m, runs in base.months.items() if len(runs) > 1)
    if months:
        keys = ["start_station_id", "window_start", MONTH]
        folded = counts.read(months, base).groupBy(*keys).agg(F.sum("departures").cast("bigint").alias("departures"))
        counts.rewrite(folded, months, base)
    return months
