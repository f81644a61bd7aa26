"""Model training, evaluation and scoring. Each plan saves its model and metrics to its own directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import validate_day, time_literal
from tillstream.models import anomalies, forecast, gender, payment, recommend, segments
from tillstream.models.metrics import area_under_roc, report_metrics
from tillstream.models.returning import ReturnModel
from tillstream.operators.app_log import entries, events
from tillstream.plans.defaults import HISTORY_START, PREDICTION_START, SALE_DAY
from tillstream.runtime import materialise, make_unique_path, run_concurrently
from tillstream.sinks.tables import store_new
from tillstream.sources.snapshot import Snapshot
from tillstream.sources.tables import read_table


def payment_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a visitor goes on to pay, by channel and page."""
    return payment.payment_probabilities(
        events(read_table(spark, data_dir, "app_log"), "ch", "page_id")
    )


def hourly_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: str = HISTORY_START,
    cutoff: str = PREDICTION_START,
) -> DataFrame:
    """Return forecast and actual hourly active device counts for the week starting at ``cutoff``."""
    output_dir = make_unique_path(spark, "forecast")
    visits = entries(read_table(spark, data_dir, "app_log"))
    predictions = store_new(
        forecast.hourly_forecast(visits, first_day, cutoff), f"{output_dir}/hours"
    )
    report_metrics(spark, output_dir, forecast.forecast_errors(predictions))
    return predictions.drop("baseline")


def returning_devices(
    spark: SparkSession,
    data_dir: str,
    first_day: str = HISTORY_START,
    cutoff: str = PREDICTION_START,
) -> DataFrame:
    """Return each known device's probability of opening the app in the week from ``cutoff``, and the actual outcome."""
    output_dir = make_unique_path(spark, "return-model")
    activity = materialise(
        entries(read_table(spark, data_dir, "app_log")).select("mid", "dt").distinct()
    )
    model = ReturnModel.fit(activity, first_day, cutoff)
    scores, _ = run_concurrently(
        spark,
        partial(
            store_new, model.score(activity, first_day, cutoff), f"{output_dir}/scores"
        ),
        partial(model.save, f"{output_dir}/model"),
    )
    report_metrics(
        spark,
        output_dir,
        {"area_under_roc": area_under_roc(scores, "return_probability", "returned")},
    )
    return scores


def buyer_genders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recorded gender and probability of being male, predicted from order history alone."""
    output_dir = make_unique_path(spark, "gender-model")
    snapshot = Snapshot(data_dir)
    estimates = gender.estimate_gender(
        snapshot.order_lines(spark), snapshot.users(spark)
    )
    scores = store_new(estimates, f"{output_dir}/scores")
    report_metrics(
        spark,
        output_dir,
        {
            "area_under_roc": area_under_roc(
                scores, "male_probability", "known_gender = 'M'"
            )
        },
    )
    return scores


def sales_by_estimated_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily male share of sales, using the model to allocate sales where gender is missing."""
    snapshot = Snapshot(data_dir)
    lines = snapshot.order_lines(spark)
    return gender.apportion_sales(
        lines, gender.estimate_gender(lines, snapshot.users(spark))
    )


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign buyers to five segments by recency, frequency and monetary value (RFM)."""
    rfm_metrics = materialise(
        segments.compute_rfm_metrics(Snapshot(data_dir).headers(spark))
    )
    model = segments.SegmentModel.fit(rfm_metrics)
    model.save(spark, f"{make_unique_path(spark, 'segment-model')}/model.json")
    return model.assign(rfm_metrics)


def recommendations(
    spark: SparkSession, data_dir: str, cutoff: str = SALE_DAY
) -> DataFrame:
    """Recommend ten products per buyer, training on orders before ``cutoff`` and evaluating on later orders."""
    output_dir = make_unique_path(spark, "recommendations")
    lines = Snapshot(data_dir).order_lines(spark)
    is_before_cutoff = F.col("ordered_at") < time_literal(validate_day(cutoff))
    model, holdout = run_concurrently(
        spark,
        partial(
            recommend.Recommender.fit,
            recommend.get_first_purchases(lines.filter(is_before_cutoff)),
        ),
        partial(
            materialise, recommend.get_first_purchases(lines.filter(~is_before_cutoff))
        ),
    )
    recommended, baseline_hit_rate = run_concurrently(
        spark,
        partial(store_new, model.recommend(), f"{output_dir}/recommendations"),
        partial(model.hit_rate, model.best_sellers(), holdout),
    )
    report_metrics(
        spark,
        output_dir,
        {
            "hit_rate": model.hit_rate(recommended, holdout),
            "best_seller_hit_rate": baseline_hit_rate,
        },
    )
    return recommended


def abnormal_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's behaviour features and anomaly score, flagging likely bots and shared IDs."""
    return _score_devices(read_table(spark, data_dir, "app_log"))


def abnormal_web_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score web devices against a baseline fitted on the web log, flagging likely scripts and public terminals."""
    return _score_devices(read_table(spark, data_dir, "web_log"))


def _score_devices(log: DataFrame) -> DataFrame:
    spark = log.sparkSession
    features = materialise(anomalies.device_behaviour(events(log, *anomalies.FIELDS)))
    model = anomalies.NormalBehaviour.fit(features)
    model.save(spark, f"{make_unique_path(spark, 'behaviour-model')}/model.json")
    return model.score(features)
