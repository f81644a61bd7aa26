"""Detect anomalous device IDs, such as bots and IDs shared by many users."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import folders
from tillstream.functions.values import integer, non_empty
from tillstream.operators.app_log import deduplicate_by_payload
from tillstream.runtime import materialise

# Event payload fields required to compute the metrics.
FIELDS = ("uid", "ar", "during_time")

# The anomaly type indicated by an abnormally high value of each device metric.
ANOMALY_TYPE_BY_METRIC = {
    "events_per_day": "bot",
    "visits_per_day": "bot",
    "hours_per_day": "bot",
    "visits_on_busy_days": "bot",
    "peak_hasty_views": "bot",
    "users": "shared_id",
    "areas": "shared_id",
}

THRESHOLD = 4.5

# Z-score of the 90th percentile of a normal distribution.
_NORMAL_P90 = 1.2816

# Minimum spread for near-constant metrics, so that a device with a second user is not flagged as an outlier.
_MIN_SPREAD = 0.3

# Page views with a shorter dwell time are treated as unread.
_SHORT_VIEW_MS = 1000


def device_behaviour(events_df: DataFrame) -> DataFrame:
    """Compute per-device metrics, deduplicating resent and replayed events so they do not inflate activity.

    Two metrics target low-volume bots and scripts that run on a real user's device only on some days.
    ``visits_on_busy_days`` weights each day by its visit count, so low-activity days do not dilute it.
    ``peak_hasty_views`` is the maximum daily count of page views shorter than one second.
    """
    is_short_view = integer("during_time").between(0, _SHORT_VIEW_MS - 1)
    group_cols = ("mid", "dt", "hr", "uid", "ar")
    deduplicated_df = deduplicate_by_payload(
        events_df.withColumn("is_hasty", is_short_view),
        *group_cols,
        "is_entry",
        "is_hasty",
    )
    count_exprs = {
        "events": F.count("*"),
        "visits": F.count_if("is_entry"),
        "hasty": F.count_if("is_hasty"),
    }
    hourly_df = materialise(
        deduplicated_df.groupBy(*group_cols).agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
    )
    sum_exprs = (F.sum(name).alias(name) for name in count_exprs)
    daily_df = hourly_df.groupBy("mid", "dt").agg(
        *sum_exprs, F.size(F.collect_set("hr")).alias("hours")
    )
    activity_df = daily_df.groupBy("mid").agg(
        F.count("*").alias("seen_days"),
        *(
            F.avg(name).alias(f"{name}_per_day")
            for name in ("events", "visits", "hours")
        ),
        (F.sum(F.pow("visits", 2)) / F.greatest(F.sum("visits"), F.lit(1))).alias(
            "visits_on_busy_days"
        ),
        F.max("hasty").alias("peak_hasty_views"),
    )
    distinct_counts_df = hourly_df.groupBy("mid").agg(
        F.count_distinct(non_empty("uid")).alias("users"),
        F.count_distinct(non_empty("ar")).alias("areas"),
    )
    return activity_df.join(distinct_counts_df, "mid")


@dataclass(frozen=True)
class NormalBehaviour:
    """Centre and spread of each log-transformed metric, estimated from quantiles for robustness to outliers."""

    centres: dict[str, float]
    spreads: dict[str, float]

    @classmethod
    def fit(cls, devices_df: DataFrame) -> "NormalBehaviour":
        quantiles = devices_df.agg(
            *(
                F.percentile_approx(F.log1p(metric), [0.5, 0.9])
                for metric in ANOMALY_TYPE_BY_METRIC
            )
        ).first()
        centres, spreads = {}, {}
        for metric, metric_quantiles in zip(ANOMALY_TYPE_BY_METRIC, quantiles):
            centres[metric], p90 = metric_quantiles or (0.0, 0.0)
            spreads[metric] = max((p90 - centres[metric]) / _NORMAL_P90, _MIN_SPREAD)
        return cls(centres, spreads)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NormalBehaviour":
        return cls(**folders.read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        folders.write_json(spark, path, asdict(self))

    def score(self, devices_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``anomaly_score``, the highest robust z-score across metrics, and the resulting classification."""
        z_scores = (
            F.struct(
                ((F.log1p(metric) - self.centres[metric]) / self.spreads[metric]).alias(
                    "anomaly_score"
                ),
                F.lit(metric).alias("strongest_signal"),
                F.lit(anomaly_type).alias("suspicion"),
            )
            for metric, anomaly_type in ANOMALY_TYPE_BY_METRIC.items()
        )
        is_abnormal = F.col("anomaly_score") > threshold
        return (
            devices_df.withColumn("worst", F.greatest(*z_scores))
            .select(*devices_df.columns, "worst.*")
            .withColumns(
                {
                    "suspicion": F.when(is_abnormal, F.col("suspicion")),
                    "is_abnormal": is_abnormal,
                }
            )
        )
