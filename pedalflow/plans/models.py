"""Jobs of ``(spark, tables_dir)`` that learn from the raw trip rows of that folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions.parsing import month_key
from pedalflow.operators import user_types
from pedalflow.plans.cleaning import trip_rows
from pedalflow.schemas import SOURCE_FILE

TRAINING_YEARS = ("2016", "2017")
TEST_YEAR = "2018"


def user_type_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well user types of 2018 are told by a model fitted on the exports of the two years before."""
    raw, year = trip_rows(spark, tables_dir), F.substring(month_key(F.col(SOURCE_FILE)), 1, 4)
    model = user_types.fit_user_types(raw.where(year.isin(*TRAINING_YEARS)))
    return user_types.monthly_accuracy(model, raw.where(year == TEST_YEAR))
