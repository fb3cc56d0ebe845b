"""Stored indicator rows: their list columns as text and the months they cover.

Indicator rows are stored with each list as Python-literal text. Rendering
and parsing are per-value helpers over at most a few dozen items and run on
one row per month; the calendar check is a native month sequence anti-joined
with the stored months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.render import parse_pairs, render_pairs
from pedalflow.schemas import KPI_COLUMNS, KPI_LIST_COLUMNS, MONTH


def render_kpi_lists(rows: DataFrame) -> DataFrame:
    """Typed indicator rows with every list column rendered as Python-literal text."""
    out = [render_pairs(F.col(c), c).alias(c) if c in KPI_LIST_COLUMNS else F.col(c) for c in KPI_COLUMNS]
    return rows.select(*out)


def parse_kpi_lists(rows: DataFrame) -> DataFrame:
    """Stored indicator rows with every list text parsed into its typed array."""
    out = [parse_pairs(F.col(c), c).alias(c) if c in KPI_LIST_COLUMNS else F.col(c) for c in KPI_COLUMNS]
    return rows.select(*out)


def month_start(year_month: str = MONTH):
    """The first day of a ``yyyymm`` month; NULL for a month like 201913."""
    return F.concat(F.substring(year_month, 1, 4), F.lit("-"), F.substring(year_month, 5, 2), F.lit("-01")).try_cast("date")


def missing_months(rows: DataFrame) -> DataFrame:
    """Calendar months from the first to the last stored month that have no row.

    The range is one row built from two aggregates; the month sequence is
    exploded from it and anti-joined with the distinct stored months, so
    the work grows with the number of months, not of rows.
    """
    stored = rows.select(MONTH).distinct()
    bounds = stored.agg(F.min(month_start()).alias("lo"), F.max(month_start()).alias("hi"))
    calendar = bounds.select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 MONTH"))).alias("d")
    ).select(F.date_format("d", "yyyyMM").alias(MONTH))
    return calendar.join(stored, MONTH, "left_anti")
