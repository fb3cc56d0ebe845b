"""Jobs over stored final trips: monthly indicators, rankings and station views.

Every function takes ``(spark, tables_dir)`` and reads ``final_trips`` from
that folder. Months are the distinct ``year_month`` values of the table and
repeated rows count every time. The ``*_SQL`` constants state the same
results as SQL over a view named ``final_trips``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.operators import kpis, rankings, stations
from pedalflow.operators.cleaning import filter_valid
from pedalflow.operators.lists import month_start
from pedalflow.schemas import FINAL_COLUMNS, FINAL_TRIPS_SCHEMA, MONTH, SLOT_FLAGS
from pedalflow.session import read_table


def final_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored final trips of ``tables_dir``."""
    return read_table(spark, tables_dir, "final_trips", FINAL_TRIPS_SCHEMA)


def avg_trip_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean duration in whole minutes (truncated) per month."""
    agg = kpis.monthly_aggregates(final_trips(spark, tables_dir))
    return agg.select(
        MONTH, "trips", kpis.duration_minutes(F.col("mean_duration")).alias("avg_trip_duration")
    )


AVG_TRIP_DURATION_SQL = """
SELECT year_month, count(*)::BIGINT AS trips,
       floor(avg(trip_duration) / 60)::BIGINT AS avg_trip_duration
FROM final_trips GROUP BY year_month
"""


def avg_trip_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded mean trip distance in km per month."""
    agg = kpis.monthly_aggregates(final_trips(spark, tables_dir))
    return agg.select(MONTH, kpis.mean_distance(F.col("mean_distance")).alias("avg_trip_distance"))


AVG_TRIP_DISTANCE_SQL = """
SELECT year_month, avg(trip_distance::DOUBLE) AS avg_trip_distance
FROM final_trips GROUP BY year_month
"""


def gender_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per month for gender codes 1 (m), 2 (w) and 0 (d)."""
    return kpis.monthly_aggregates(final_trips(spark, tables_dir)).select(MONTH, "m", "w", "d")


GENDER_COUNTS_SQL = """
SELECT year_month,
       count_if(gender = 1)::BIGINT AS m,
       count_if(gender = 2)::BIGINT AS w,
       count_if(gender = 0)::BIGINT AS d
FROM final_trips GROUP BY year_month
"""


def gender_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per month and label m, w, d with its percentage; none for a month without them."""
    agg = kpis.monthly_aggregates(final_trips(spark, tables_dir))
    shares = agg.select(MONTH, kpis.gender_share(F.col("m"), F.col("w"), F.col("d")).alias("s"))
    return shares.select(MONTH, F.inline("s"))


GENDER_SHARE_SQL = """
WITH c AS (
  SELECT year_month, count_if(gender = 1) AS m, count_if(gender = 2) AS w, count_if(gender = 0) AS d
  FROM final_trips GROUP BY year_month
), t AS (SELECT *, m + w + d AS total FROM c)
SELECT year_month, 'm' AS gender, m / total * 100 AS pct FROM t WHERE total > 0
UNION ALL SELECT year_month, 'w', w / total * 100 FROM t WHERE total > 0
UNION ALL SELECT year_month, 'd', d / total * 100 FROM t WHERE total > 0
"""


def timeslot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per month and slot 0-3 with the trips touching that slot."""
    agg = kpis.monthly_aggregates(final_trips(spark, tables_dir))
    items = [
        F.struct(F.lit(i).alias("slot"), F.col(f"slot_{i}").alias("trips")) for i in range(len(SLOT_FLAGS))
    ]
    return agg.select(MONTH, F.inline(F.array(*items)))


TIMESLOT_COUNTS_SQL = """
SELECT year_month, 0 AS slot, count_if(timeslot_0 = 1)::BIGINT AS trips FROM final_trips GROUP BY year_month
UNION ALL SELECT year_month, 1, count_if(timeslot_1 = 1)::BIGINT FROM final_trips GROUP BY year_month
UNION ALL SELECT year_month, 2, count_if(timeslot_2 = 1)::BIGINT FROM final_trips GROUP BY year_month
UNION ALL SELECT year_month, 3, count_if(timeslot_3 = 1)::BIGINT FROM final_trips GROUP BY year_month
"""


def timeslot_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per month and slot with its share of the month's slot hits."""
    agg = kpis.monthly_aggregates(final_trips(spark, tables_dir))
    slots = [F.col(f"slot_{i}") for i in range(len(SLOT_FLAGS))]
    return agg.select(MONTH, kpis.timeslot_share(slots).alias("s")).select(MONTH, F.inline("s"))


TIMESLOT_SHARE_SQL = """
WITH c AS (
  SELECT year_month, count_if(timeslot_0 = 1) AS c0, count_if(timeslot_1 = 1) AS c1,
         count_if(timeslot_2 = 1) AS c2, count_if(timeslot_3 = 1) AS c3
  FROM final_trips GROUP BY year_month
), t AS (SELECT *, c0 + c1 + c2 + c3 AS s FROM c)
SELECT year_month, 0 AS slot, c0 / s * 100 AS pct FROM t WHERE s > 0
UNION ALL SELECT year_month, 1, c1 / s * 100 FROM t WHERE s > 0
UNION ALL SELECT year_month, 2, c2 / s * 100 FROM t WHERE s > 0
UNION ALL SELECT year_month, 3, c3 / s * 100 FROM t WHERE s > 0
"""


def monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten-column indicator row of every month of the final trips."""
    return kpis.monthly_kpis(final_trips(spark, tables_dir))


def _ranked_list(key: str, label: str, k: int | None, name_col: str = "") -> str:
    limit = f"WHERE rank <= {k}" if k is not None else ""
    name_sel = f", min({name_col}) AS label" if name_col else ""
    item_key = "label" if name_col else key
    return f"""
  SELECT year_month, list(struct_pack({label} := {item_key}, trips := trips) ORDER BY rank) AS items
  FROM (
    SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY trips DESC, {key} ASC NULLS LAST) AS rank
    FROM (SELECT year_month, {key}, count(*)::BIGINT AS trips{name_sel} FROM trips GROUP BY year_month, {key})
  ) {limit} GROUP BY year_month"""


def monthly_kpis_sql(source: str = "final_trips") -> str:
    """SQL for the indicator rows of every month of ``source``."""
    return f"""
WITH trips AS (SELECT * FROM {source}),
base AS (
  SELECT year_month,
         floor(avg(trip_duration) / 60)::BIGINT AS avg_trip_duration,
         avg(trip_distance::DOUBLE) AS avg_trip_distance,
         count_if(gender = 1) AS m, count_if(gender = 2) AS w, count_if(gender = 0) AS d,
         count_if(timeslot_0 = 1) AS c0, count_if(timeslot_1 = 1) AS c1,
         count_if(timeslot_2 = 1) AS c2, count_if(timeslot_3 = 1) AS c3
  FROM trips GROUP BY year_month
),
ages AS ({_ranked_list('age', 'age', 10)}),
gens AS ({_ranked_list('generation', 'generation', None)}),
bikes AS ({_ranked_list('bike_id', 'bike_id', 10)}),
starts AS ({_ranked_list('start_station_id', 'name', 10, 'start_station_name')}),
ends AS ({_ranked_list('end_station_id', 'name', 10, 'end_station_name')})
SELECT b.year_month, b.avg_trip_duration, b.avg_trip_distance,
       CASE WHEN m + w + d > 0 THEN [
         struct_pack(gender := 'm', pct := m / (m + w + d) * 100),
         struct_pack(gender := 'w', pct := w / (m + w + d) * 100),
         struct_pack(gender := 'd', pct := d / (m + w + d) * 100)] ELSE [] END AS gender_share,
       ages.items AS age_share, gens.items AS generation_share, bikes.items AS top_used_bikes,
       starts.items AS top_start_stations, ends.items AS top_end_stations,
       CASE WHEN c0 + c1 + c2 + c3 > 0 THEN [
         struct_pack(slot := 0, pct := c0 / (c0 + c1 + c2 + c3) * 100),
         struct_pack(slot := 1, pct := c1 / (c0 + c1 + c2 + c3) * 100),
         struct_pack(slot := 2, pct := c2 / (c0 + c1 + c2 + c3) * 100),
         struct_pack(slot := 3, pct := c3 / (c0 + c1 + c2 + c3) * 100)] ELSE [] END AS time_slots
FROM base b
LEFT JOIN ages USING (year_month) LEFT JOIN gens USING (year_month) LEFT JOIN bikes USING (year_month)
LEFT JOIN starts USING (year_month) LEFT JOIN ends USING (year_month)
"""


MONTHLY_KPIS_SQL = monthly_kpis_sql()


STRICT_FILTER_SQL = """
SELECT * FROM final_trips
WHERE age > 0 AND age < 100 AND generation >= 0
  AND (timeslot_0 = 1 OR timeslot_1 = 1 OR timeslot_2 = 1 OR timeslot_3 = 1)
  AND timeslot_0 <> -1 AND timeslot_1 <> -1 AND timeslot_2 <> -1 AND timeslot_3 <> -1
"""


def filter_valid_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final trips with a plausible age, a known generation and at least one slot."""
    return filter_valid(final_trips(spark, tables_dir), strict=True)


FILTER_VALID_STRICT_SQL = STRICT_FILTER_SQL


def strict_monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator rows of the trips passing the strict filter, one per month of the table."""
    trips = final_trips(spark, tables_dir)
    return kpis.monthly_kpis(filter_valid(trips, strict=True), months=trips.select(MONTH))


STRICT_MONTHLY_KPIS_SQL = (
    f"WITH strict_trips AS ({STRICT_FILTER_SQL}), "
    "months AS (SELECT DISTINCT year_month FROM final_trips), "
    f"k AS ({monthly_kpis_sql('strict_trips')}) "
    "SELECT months.year_month, coalesce(avg_trip_duration, 0)::BIGINT AS avg_trip_duration, "
    "coalesce(avg_trip_distance, 0.0) AS avg_trip_distance, "
    "coalesce(gender_share, []) AS gender_share, coalesce(age_share, []) AS age_share, "
    "coalesce(generation_share, []) AS generation_share, coalesce(top_used_bikes, []) AS top_used_bikes, "
    "coalesce(top_start_stations, []) AS top_start_stations, "
    "coalesce(top_end_stations, []) AS top_end_stations, coalesce(time_slots, []) AS time_slots "
    "FROM months LEFT JOIN k USING (year_month)"
)


def _top_sql(key: str, k: int | None, name_col: str = "") -> str:
    name_sel = f", min({name_col}) AS station_name" if name_col else ""
    name_out = ", station_name" if name_col else ""
    limit = f"WHERE rank <= {k}" if k is not None else ""
    return f"""
SELECT year_month, rank::INTEGER AS rank, {key}, trips{name_out} FROM (
  SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY trips DESC, {key} ASC NULLS LAST) AS rank
  FROM (SELECT year_month, {key}, count(*)::BIGINT AS trips{name_sel}
        FROM final_trips GROUP BY year_month, {key})
) {limit}
"""


def top_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent ages per month with rank and trips."""
    return rankings.top_ages(final_trips(spark, tables_dir))


TOP_AGES_SQL = _top_sql("age", 10)


def generation_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All generations per month by trips, with rank."""
    return rankings.generation_ranking(final_trips(spark, tables_dir))


GENERATION_RANKING_SQL = _top_sql("generation", None)


def top_bikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most used bikes per month with rank and trips."""
    return rankings.top_bikes(final_trips(spark, tables_dir))


TOP_BIKES_SQL = _top_sql("bike_id", 10)


def top_start_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten busiest start stations per month, by id, labelled with their smallest name."""
    return rankings.top_stations(final_trips(spark, tables_dir), "start")


TOP_START_STATIONS_SQL = _top_sql("start_station_id", 10, "start_station_name")


def top_end_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten busiest end stations per month, by id, labelled with their smallest name."""
    return rankings.top_stations(final_trips(spark, tables_dir), "end")


TOP_END_STATIONS_SQL = _top_sql("end_station_id", 10, "end_station_name")


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most used directed station pairs per month."""
    return rankings.top_routes(final_trips(spark, tables_dir))


TOP_ROUTES_SQL = """
SELECT year_month, rank::INTEGER AS rank, start_station_id, end_station_id, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY trips DESC,
         start_station_id ASC NULLS LAST, end_station_id ASC NULLS LAST) AS rank
  FROM (SELECT year_month, start_station_id, end_station_id, count(*)::BIGINT AS trips
        FROM final_trips GROUP BY ALL)
) WHERE rank <= 10
"""


def lookup_station_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest name and number of names per month, side and station id."""
    return stations.lookup_station_names(final_trips(spark, tables_dir))


LOOKUP_STATION_NAMES_SQL = """
SELECT year_month, 'start' AS side, start_station_id AS station_id, min(start_station_name) AS station_name,
       count(DISTINCT start_station_name)::BIGINT AS names_seen
FROM final_trips GROUP BY year_month, start_station_id
UNION ALL
SELECT year_month, 'end', end_station_id, min(end_station_name), count(DISTINCT end_station_name)::BIGINT
FROM final_trips GROUP BY year_month, end_station_id
"""


PREVIEW_ROWS = 5


def preview_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five final trips, the first when sorted by every column ascending, NULL first.

    Spark plans the sort with a limit as a per-task top-5 followed by a
    merge of those few rows, never a full sort of the table.
    """
    trips = final_trips(spark, tables_dir)
    return trips.orderBy(*[F.asc_nulls_first(c) for c in FINAL_COLUMNS]).limit(PREVIEW_ROWS)


PREVIEW_TRIPS_SQL = (
    "SELECT * FROM final_trips ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in FINAL_COLUMNS)
    + f" LIMIT {PREVIEW_ROWS}"
)


def kpi_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean duration and distance per month and their change against the previous month."""
    agg = kpis.monthly_aggregates(final_trips(spark, tables_dir)).select(
        MONTH,
        "trips",
        kpis.duration_minutes(F.col("mean_duration")).alias("avg_trip_duration"),
        kpis.mean_distance(F.col("mean_distance")).alias("avg_trip_distance"),
    )
    previous = F.date_format(
        F.add_months(month_start(), -1), "yyyyMM"
    )
    cur = agg.withColumn("_prev", previous).alias("cur")
    prev = agg.alias("prev")
    joined = cur.join(prev, F.col("cur._prev") == F.col(f"prev.{MONTH}"), "left")
    return joined.select(
        F.col(f"cur.{MONTH}").alias(MONTH),
        F.col("cur.trips").alias("trips"),
        F.col("cur.avg_trip_duration").alias("avg_trip_duration"),
        F.col("cur.avg_trip_distance").alias("avg_trip_distance"),
        (F.col("cur.trips") - F.col("prev.trips")).alias("trips_change"),
        (F.col("cur.avg_trip_duration") - F.col("prev.avg_trip_duration")).alias("duration_change"),
        (F.col("cur.avg_trip_distance") - F.col("prev.avg_trip_distance")).alias("distance_change"),
    )


KPI_MONTH_OVER_MONTH_SQL = """
WITH m AS (
  SELECT year_month, count(*)::BIGINT AS trips, floor(avg(trip_duration) / 60)::BIGINT AS avg_trip_duration,
         avg(trip_distance::DOUBLE) AS avg_trip_distance,
         strftime(strptime(year_month || '01', '%Y%m%d') - INTERVAL 1 MONTH, '%Y%m') AS prev_month
  FROM final_trips GROUP BY year_month
)
SELECT c.year_month, c.trips, c.avg_trip_duration, c.avg_trip_distance,
       c.trips - p.trips AS trips_change,
       c.avg_trip_duration - p.avg_trip_duration AS duration_change,
       c.avg_trip_distance - p.avg_trip_distance AS distance_change
FROM m c LEFT JOIN m p ON p.year_month = c.prev_month
"""


def round_trip_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, round trips and their percentage per month."""
    return stations.round_trip_share(final_trips(spark, tables_dir))


ROUND_TRIP_SHARE_SQL = """
SELECT year_month, count(*)::BIGINT AS trips,
       count_if(start_station_id = end_station_id)::BIGINT AS round_trips,
       count_if(start_station_id = end_station_id) / count(*) * 100 AS pct
FROM final_trips GROUP BY year_month
"""


def station_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, arrivals and net inflow per month and station id."""
    return stations.station_net_flow(final_trips(spark, tables_dir))


STATION_NET_FLOW_SQL = """
WITH u AS (
  SELECT year_month, start_station_id AS station_id, 1 AS dep, 0 AS arr FROM final_trips
  UNION ALL SELECT year_month, end_station_id, 0, 1 FROM final_trips
)
SELECT year_month, station_id, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals,
       (sum(arr) - sum(dep))::BIGINT AS net
FROM u GROUP BY year_month, station_id
"""


def station_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station id and exact name pair with its uses and first and last month."""
    return stations.station_name_variants(final_trips(spark, tables_dir))


STATION_NAME_VARIANTS_SQL = """
WITH u AS (
  SELECT year_month, start_station_id AS station_id, start_station_name AS station_name FROM final_trips
  UNION ALL SELECT year_month, end_station_id, end_station_name FROM final_trips
)
SELECT station_id, station_name, count(*)::BIGINT AS trips, min(year_month) AS first_month,
       max(year_month) AS last_month
FROM u GROUP BY station_id, station_name
"""
