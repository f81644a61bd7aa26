"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import folders
from tillstream.functions.numbers import sum_money
from tillstream.functions.values import or_zero
from tillstream.runtime import run_concurrently

NUM_SEGMENTS = 5
NUM_RESTARTS = 2

_RFM_COLUMNS = ("recency_days", "order_count", "amount")
_MIN_STDDEV = 1e-12


def compute_rfm_metrics(order_headers: DataFrame) -> DataFrame:
    """Return each buyer's recency (days from their last order to the latest overall), order count and total spend."""
    orders = order_headers.dropna(subset=["user_id", "ordered_at"])
    last_order_date = F.max("ordered_at").cast("date")
    buyers = orders.groupBy("user_id").agg(
        last_order_date.alias("last_day"),
        F.count("*").alias("order_count"),
        sum_money("total_amount").alias("amount"),
    )
    recency = F.datediff(orders.agg(last_order_date).scalar(), "last_day")
    return buyers.select(
        "user_id", recency.alias("recency_days"), "order_count", "amount"
    )


def _log_transform_features() -> list[Column]:
    return [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in _RFM_COLUMNS
    ]


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (feature - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for feature, mean, stddev in zip(_log_transform_features(), means, stddevs)
    ]


@dataclass(frozen=True)
class SegmentModel:
    """Scaling parameters for the log-transformed RFM features, and the cluster centres in the scaled space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls,
        buyers: DataFrame,
        num_segments: int = NUM_SEGMENTS,
        num_restarts: int = NUM_RESTARTS,
    ) -> "SegmentModel":
        """Run k-means with several seeds and keep the lowest-cost model. Segments are numbered by ascending spend."""
        stats = (
            F.array(
                *(or_zero(agg_fn(feature)) for feature in _log_transform_features())
            )
            for agg_fn in (F.avg, F.stddev_pop)
        )
        means, stddevs = buyers.agg(*stats).first()
        if max(stddevs) <= _MIN_STDDEV:
            return cls(means, stddevs, [[0.0] * len(_RFM_COLUMNS)])
        training_data = buyers.select(
            array_to_vector(F.array(*_standardize_features(means, stddevs))).alias(
                "features"
            )
        )
        estimators = (
            KMeans(k=num_segments, seed=seed, maxIter=60, tol=5e-3)
            for seed in range(num_restarts)
        )
        models = run_concurrently(
            buyers.sparkSession,
            *(partial(estimator.fit, training_data) for estimator in estimators)
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centres = sorted(
            (centre.tolist() for centre in best_model.clusterCenters()),
            key=lambda centre: centre[::-1],
        )
        return cls(means, stddevs, centres)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        return cls(**folders.read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        folders.write_json(spark, path, asdict(self))

    def assign(self, buyers: DataFrame) -> DataFrame:
        """Add a ``segment`` column with the index of the nearest cluster centre."""
        point = F.col("point")
        distances = F.array(
            *(
                sum((point[axis] - coord) ** 2 for axis, coord in enumerate(centre))
                for centre in self.centres
            )
        )
        nearest = F.array_position("distances", F.array_min("distances")) - 1
        return (
            buyers.withColumn(
                "point", F.array(*_standardize_features(self.means, self.deviations))
            )
            .withColumn("distances", distances)
            .select(*buyers.columns, nearest.cast("int").alias("segment"))
        )
