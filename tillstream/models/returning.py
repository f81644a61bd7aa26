"""Predict which devices will open the app again in the next week."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import shift_day
from tillstream.runtime import materialise

HORIZON_DAYS = 7

# Daily exponential decay factor for weighting a device's recent activity.
_DAILY_DECAY = 0.8
_FEATURE_COUNT = 3


def _build_device_features(
    activity: DataFrame, start_date: str, cutoff: str
) -> DataFrame:
    """Build features for devices active in [``start_date``, ``cutoff``), labelled by whether they then ``returned``.

    The features are rates, so a model fitted on a short history can score a longer one.
    """
    days_before_cutoff = F.datediff(F.lit(cutoff), "dt")
    is_before_cutoff = days_before_cutoff > 0
    devices = (
        activity.filter(
            F.col("dt").between(start_date, shift_day(cutoff, HORIZON_DAYS - 1))
        )
        .select("mid", "dt")
        .distinct()
        .groupBy("mid")
        .agg(
            F.count_if(is_before_cutoff).cast("int").alias("active_days"),
            F.bool_or(~is_before_cutoff).alias("returned"),
            F.min(F.when(is_before_cutoff, days_before_cutoff)).alias("idle_days"),
            F.max(F.when(is_before_cutoff, days_before_cutoff)).alias("known_days"),
            F.sum(
                F.when(is_before_cutoff, F.pow(_DAILY_DECAY, days_before_cutoff - 1))
            ).alias("recent_days"),
        )
        .filter(F.col("active_days") > 0)
    )
    max_weighted_activity = (
        1 - F.pow(_DAILY_DECAY, F.datediff(F.lit(cutoff), F.lit(start_date)))
    ) / (1 - _DAILY_DECAY)
    features = F.array(
        F.col("recent_days") / max_weighted_activity,
        F.col("active_days") / (F.col("known_days") + 2),
        F.log("idle_days"),
    )
    return devices.select(
        "mid", "active_days", "returned", array_to_vector(features).alias("features")
    )


@dataclass(frozen=True)
class ReturnModel:
    """Logistic regression that uses activity frequency and recency to predict whether a device returns."""

    classifier: LogisticRegressionModel

    @classmethod
    def fit(cls, activity: DataFrame, start_date: str, cutoff: str) -> "ReturnModel":
        """Train only on activity before ``cutoff``, using its final week as the label window."""
        labelled = _build_device_features(
            activity, start_date, shift_day(cutoff, -HORIZON_DAYS)
        )
        # Add one all-zero example per class as a prior, so that fitting works on empty or single-class data.
        prior = activity.sparkSession.range(0, 2, numPartitions=1).select(
            F.col("id").cast("double").alias("label"),
            array_to_vector(F.lit([0.0] * _FEATURE_COUNT)).alias("features"),
        )
        training_data = materialise(
            prior.union(labelled.select(F.col("returned").cast("double"), "features"))
        )
        return cls(
            LogisticRegression(family="binomial", regParam=0.01, tol=1e-4).fit(
                training_data
            )
        )

    @classmethod
    def load(cls, path: str) -> "ReturnModel":
        return cls(LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        self.classifier.save(path)

    def score(self, activity: DataFrame, start_date: str, cutoff: str) -> DataFrame:
        """Predict each known device's ``return_probability`` for the week from ``cutoff``, with the outcome so far."""
        predictions = self.classifier.transform(
            _build_device_features(activity, start_date, cutoff)
        )
        return_probability = vector_to_array(F.col("probability"))[1].alias(
            "return_probability"
        )
        return predictions.select("mid", "active_days", "returned", return_probability)
