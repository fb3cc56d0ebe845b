"""Tell subscribers from customers by the attributes of their trips.

The model is a logistic regression that Spark fits on all given trips. The user
type itself is never a feature.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.operators import cleaning as C
from pedalflow.schemas import MONTH

SUBSCRIBER, CUSTOMER = "Subscriber", "Customer"


def trip_features(raw: DataFrame) -> tuple[DataFrame, list[str]]:
    """Month, label and numeric features of the raw trips that cleaning keeps, and the features' names.

    Trips of any other user type are left out. The label is 1 for a subscriber.
    """
    trips = C.with_month_key(C.normalize_columns(raw)).where(F.col("user_type").isin(SUBSCRIBER, CUSTOMER))
    trips = C.parse_trips(C.filter_duration(C.drop_incomplete(trips))).where(C.times_known())
    hour, born = F.hour("start_time"), F.col("birth_year")
    features = {
        "gender_unknown": F.col("gender") == 0,
        "gender_male": F.col("gender") == 1,
        "gender_female": F.col("gender") == 2,
        "birth_year_known": born.isNotNull(),
        "decades_after_1980": F.least(F.greatest(born, F.lit(1900)), F.lit(2020)) / 10 - 198,
        "log_duration": F.log("trip_duration"),
        "round_trip": F.col("start_station_id") == F.col("end_station_id"),
        "weekend": F.dayofweek("start_time").isin(1, 7),
        "morning_commute": hour.between(6, 9),
        "evening_commute": hour.between(16, 19),
    }
    numbers = [F.coalesce(value.cast("double"), F.lit(0.0)).alias(name) for name, value in features.items()]
    return trips.select(MONTH, (F.col("user_type") == SUBSCRIBER).cast("double").alias("label"), *numbers), list(features)


def fit_user_types(raw: DataFrame) -> PipelineModel:
    """Fit the model on raw trips. They must hold at least one trip of a known user type."""
    rows, names = trip_features(raw)
    return Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"), LogisticRegression(maxIter=30, regParam=1e-4)]).fit(rows)


def monthly_accuracy(model: PipelineModel, raw: DataFrame) -> DataFrame:
    """Share of trips predicted right per month, beside the share of the more frequent type."""
    right = model.transform(trip_features(raw)[0]).groupBy(MONTH).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg("label").alias("subscribers"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )
    return right.select(MONTH, "test_rows", F.greatest(F.col("subscribers"), 1 - F.col("subscribers")).alias("baseline"), "accuracy")
