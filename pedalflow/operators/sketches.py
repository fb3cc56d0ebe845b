"""Approximate monthly summaries built on Spark's mergeable aggregate sketches.

Each summary is one grouped aggregation by month. The sketches (quantile
summaries for percentiles, HyperLogLog++ for distinct counts) are built per
task and merged after the shuffle, so what crosses the network per month is
a few kilobytes whatever the number of trips, and a month holding most of
the rows is no hotter than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.schemas import MONTH

# Relative rank error of the quantile sketch is 1 / accuracy.
QUANTILE_ACCURACY = 10_000

# Relative standard deviation asked of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01


def monthly_quantiles(
    trips: DataFrame,
    column: str,
    quantiles: Sequence[float],
    names: Sequence[str],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate ``quantiles`` of ``column`` per month; each value is one of the month's values."""
    sketch = F.percentile_approx(F.col(column), list(quantiles), accuracy).alias("q")
    per_month = trips.groupBy(MONTH).agg(sketch)
    return per_month.select(MONTH, *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def monthly_distinct(trips: DataFrame, value: Column, name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate number of distinct non-NULL ``value`` per month, as a double."""
    estimate = F.approx_count_distinct(value, rsd=rsd).cast("double").alias(name)
    return trips.groupBy(MONTH).agg(estimate)


def pair_or_null(first: str, second: str) -> Column:
    """The pair of two columns, NULL when either is NULL (so it is not counted)."""
    return F.when(F.col(first).isNotNull() & F.col(second).isNotNull(), F.struct(first, second))


def monthly_heavy_hitters(trips: DataFrame, key: str, min_share: float, name: str) -> DataFrame:
    """Values of ``key`` holding more than ``min_share`` of their month's rows, with counts.

    Counts per (month, key) are combined inside each task before the
    shuffle, so a key holding a third of all rows costs one partial row per
    task; the month totals come from the same partial counts. The number of
    distinct keys per month (stations) is what the shuffle carries, not the
    number of trips. Counts are exact, which meets any approximate bound.
    """
    counts = trips.where(F.col(key).isNotNull()).groupBy(MONTH, key).agg(F.count(F.lit(1)).alias(name))
    totals = trips.groupBy(MONTH).agg(F.count(F.lit(1)).alias("month_rows"))
    joined = counts.join(totals, MONTH)
    return joined.where(F.col(name) > F.col("month_rows") * F.lit(min_share)).select(MONTH, key, name)
