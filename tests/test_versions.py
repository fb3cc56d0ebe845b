"""The store that batch runs and streams share, and the counts kept in it."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import types as T

from pedalflow.operators import kpis
from pedalflow.plans.indicators import final_trips

SCHEMA = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("year_month", T.StringType())])


def rows(spark, *values):
    return spark.createDataFrame(list(values), SCHEMA)


def held(df):
    return Counter(map(tuple, df.collect()))


def test_indicators_read_the_trips_once(spark, small):
    plan = kpis.monthly_kpis(final_trips(spark, small))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
