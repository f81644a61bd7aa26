"""Test model accuracy on held-out data and check for data leakage."""

import logging
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import after, records, table, values, view
from tests.compare import assert_same_rows, fetch_sql_rows
from tillstream.models import anomalies, forecast, gender, recommend, segments
from tillstream.models.returning import ReturnModel
from tillstream.operators.app_log import entries, events
from tillstream.plans import activity_sql, predictions
from tillstream.plans.defaults import HISTORY_START, PREDICTION_START
from tillstream.plans.shared_sql import LOG
from tillstream.sources.snapshot import Snapshot
from tillstream.sources.tables import read_table


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_forecast_outperforms_mean_baseline(spark, sample_dir, caplog):
    data_dir = sample_dir("sf0.1")
    actuals = Counter(
        {
            (dt, hr): devices
            for dt, hr, devices in fetch_sql_rows(
                data_dir, activity_sql.DEVICES_BY_HOUR
            )
        }
    )
    baseline = (
        sum(
            devices
            for (dt, _), devices in actuals.items()
            if HISTORY_START <= dt < PREDICTION_START
        )
        / 336
    )
    with caplog.at_level(logging.INFO, "tillstream"):
        hourly_pdf = predictions.hourly_forecast(spark, data_dir).toPandas()
    assert len(hourly_pdf) == 168 and hourly_pdf.actual.tolist() == [
        actuals[hour] for hour in zip(hourly_pdf.dt, hourly_pdf.hr)
    ]
    assert (hourly_pdf.forecast - hourly_pdf.actual).abs().sum() <= 0.6 * (
        baseline - hourly_pdf.actual
    ).abs().sum()
    assert "forecast_error" in caplog.text and "baseline_error" in caplog.text


def test_forecast_does_not_leak_future_data(spark, odd_dir):
    visits_df = entries(read_table(spark, odd_dir, "app_log"))
    with_future, without_future = (
        forecast.hourly_forecast(df, HISTORY_START, PREDICTION_START)
        .drop("actual")
        .collect()
        for df in (visits_df, visits_df.where(F.col("dt") < PREDICTION_START))
    )
    assert_same_rows(with_future, without_future)


def test_return_model_separates_returning_from_churned_devices(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    scored_df = predictions.returning_devices(spark, data_dir)
    expected_sql = f"""WITH {LOG}
        SELECT mid, count(*) FILTER (WHERE dt BETWEEN '2024-02-19' AND '2024-03-03') AS active_days,
            bool_or(dt BETWEEN '2024-03-04' AND '2024-03-10')
        FROM active GROUP BY mid HAVING active_days > 0"""
    assert_same_rows(
        scored_df.drop("return_probability").collect(),
        fetch_sql_rows(data_dir, expected_sql),
    )
    devices_pdf = scored_df.toPandas()
    assert area_under_roc(devices_pdf.return_probability, devices_pdf.returned) >= 0.72


def test_saved_return_model_matches_model_fit_without_future_data(
    spark, odd_dir, tmp_path
):
    period = (HISTORY_START, PREDICTION_START)
    activity_df = entries(read_table(spark, odd_dir, "app_log"))
    history_df = activity_df.where(F.col("dt") < PREDICTION_START)
    ReturnModel.fit(activity_df, *period).save(f"{tmp_path}/model")
    with_future_df = ReturnModel.load(f"{tmp_path}/model").score(activity_df, *period)
    without_future_df = ReturnModel.fit(history_df, *period).score(history_df, *period)
    assert_same_rows(
        with_future_df.drop("returned").collect(),
        without_future_df.drop("returned").collect(),
    )


@pytest.mark.parametrize("scale, least_area", [("sf0.01", 0.65), ("sf0.1", 0.75)])
def test_gender_estimates_meet_min_auc_and_are_calibrated(
    spark, sample_dir, scale, least_area
):
    buyers_pdf = predictions.buyer_genders(spark, sample_dir(scale)).toPandas()
    labelled_pdf = buyers_pdf.dropna()
    is_male = labelled_pdf.known_gender == "M"
    assert buyers_pdf.male_probability.between(0, 1).all()
    assert area_under_roc(labelled_pdf.male_probability, is_male) >= least_area
    for bin_mask in (
        labelled_pdf.male_probability < 0.5,
        labelled_pdf.male_probability >= 0.5,
    ):
        assert labelled_pdf.male_probability[bin_mask].mean() == pytest.approx(
            is_male[bin_mask].mean(), abs=0.07
        )


def test_gender_score_does_not_leak_buyers_own_label(spark, odd_dir):
    snapshot = Snapshot(odd_dir)
    scores = []
    for label in "MF":
        users_df = snapshot.users(spark).withColumn(
            "gender", F.expr(f"if(id = 3, '{label}', gender)")
        )
        estimates_df = gender.estimate_gender(snapshot.order_lines(spark), users_df)
        scores.append(dict(values(estimates_df, "user_id", "male_probability")))
    buyers_sql = "SELECT user_id FROM order_info h JOIN order_detail ON h.id = order_id WHERE user_id IS NOT NULL"
    assert set(scores[0]) == {
        user_id for (user_id,) in fetch_sql_rows(odd_dir, buyers_sql)
    }
    assert scores[0][3] == pytest.approx(scores[1][3], abs=1e-12) and scores[
        0
    ] != pytest.approx(scores[1])


def test_sales_are_apportioned_only_for_unknown_gender(spark):
    sales = [
        ("day", 1, 10),
        ("day", 2, 10),
        ("day", 3, 20),
        ("day", 3, None),
        ("day", None, 99),
        (None, 1, 99),
    ]
    lines_df = table(
        spark, "create_date string, user_id long, split_total_amount long", sales
    )
    estimate_rows = [(1, "M", 0.1), (2, "F", 0.9), (3, None, 0.25)]
    estimates_df = table(
        spark,
        "user_id long, known_gender string, male_probability double",
        estimate_rows,
    )
    assert values(gender.apportion_sales(lines_df, estimates_df)) == [
        ("day", 10, 10, 20, 0.375)
    ]


def test_apportioned_male_share_is_within_bounds(spark, sample_dir):
    daily_sales = predictions.sales_by_estimated_gender(
        spark, sample_dir("sf0.01")
    ).collect()
    assert daily_sales
    for _, male, female, unknown, male_share in daily_sales:
        assert (
            float(male) - 0.01
            <= male_share * float(male + female + unknown)
            <= float(male + unknown) + 0.01
        )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_converge_with_low_inertia(spark, sample_dir, scale):
    buyers_pdf = predictions.buyer_segments(spark, sample_dir(scale)).toPandas()
    features = np.log1p(
        buyers_pdf[["recency_days", "order_count", "amount"]]
        .astype(float)
        .clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(buyers_pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == buyers_pdf.segment).mean() >= 0.97
    assert (
        squared_distances[buyers_pdf.index, buyers_pdf.segment].sum()
        <= 0.36 * (features.to_numpy() ** 2).sum()
    )


def test_rfm_metrics_match_sql_and_segment_model_round_trips(spark, odd_dir, tmp_path):
    rfm_df = segments.compute_rfm_metrics(Snapshot(odd_dir).headers(spark))
    expected_sql = """SELECT user_id, max(max(create_time)::DATE) OVER () - max(create_time)::DATE, count(*),
        coalesce(sum(total_amount), 0) FROM order_info WHERE user_id NOT NULL AND create_time NOT NULL GROUP BY 1"""
    assert_same_rows(rfm_df.collect(), fetch_sql_rows(odd_dir, expected_sql))
    model = segments.SegmentModel.fit(rfm_df.limit(1))
    model.save(spark, f"{tmp_path}/model.json")
    assert segments.SegmentModel.load(spark, f"{tmp_path}/model.json") == model
    assert set(values(model.assign(rfm_df), "segment")) == {(0,)}


@pytest.mark.parametrize("shop", ["odd", "sf0.1"])
def test_recommendations_fill_top_n_with_unpurchased_products_and_meet_hit_rate(
    spark, odd_dir, sample_dir, shop
):
    data_dir = odd_dir if shop == "odd" else sample_dir(shop)
    train_skus = defaultdict(set)
    holdout_skus = defaultdict(set)
    recommendations = defaultdict(list)
    purchases_sql = """SELECT user_id, sku_id, h.create_time < '2024-03-01' AS early
        FROM order_detail JOIN order_info h ON h.id = order_id WHERE user_id + sku_id NOT NULL AND early NOT NULL"""
    for user_id, sku_id, is_train in fetch_sql_rows(data_dir, purchases_sql):
        (train_skus if is_train else holdout_skus)[user_id].add(sku_id)
    for user_id, *recommendation in values(
        predictions.recommendations(spark, data_dir)
    ):
        recommendations[user_id].append(recommendation)
    buyer_counts = Counter(
        sku_id for purchased in train_skus.values() for sku_id in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda sku_id: (-buyer_counts[sku_id], sku_id)
    )
    hits = best_seller_hits = 0
    assert recommendations.keys() <= train_skus.keys()
    for user_id, purchased in train_skus.items():
        ranks, products, scores = (
            [row[column] for row in recommendations[user_id]] for column in range(3)
        )
        assert (
            ranks == list(range(1, min(10, len(buyer_counts) - len(purchased)) + 1))
            and scores == sorted(scores)[::-1]
        )
        assert len(set(products) & buyer_counts.keys() - purchased) == len(ranks)
        hits += bool(holdout_skus[user_id] & set(products))
        best_seller_hits += bool(
            holdout_skus[user_id]
            & set([sku for sku in best_sellers if sku not in purchased][:10])
        )
    assert shop == "odd" or hits >= 0.9 * best_seller_hits


def test_long_tail_copurchases_outrank_best_sellers(spark):
    purchases = [(user, sku) for user in range(10, 60) for sku in range(100, 130)]
    purchases += [
        (user, sku + 2 * (user % 2)) for user in range(60, 70) for sku in (1, 2)
    ] + [(1, 1), (2, 3)]
    lines_df = table(spark, "user_id long, sku_id long", purchases).withColumn(
        "ordered_at", F.lit(after())
    )
    recommendations_df = (
        recommend.Recommender.fit(recommend.get_first_purchases(lines_df))
        .recommend(2)
        .where("user_id < 10")
    )
    assert values(recommendations_df, "user_id", "rank_no", "sku_id") == [
        (1, 1, 2),
        (1, 2, 100),
        (2, 1, 4),
        (2, 2, 100),
    ]


def fit_recommender(spark, purchases):
    lines_df = table(spark, "user_id long, sku_id long", purchases).withColumn(
        "ordered_at", F.lit(after())
    )
    return recommend.Recommender.fit(recommend.get_first_purchases(lines_df))


def test_recommendation_scores_include_all_copurchase_pairs(spark):
    rng = random.Random(3)
    baskets = [
        set(range(80)),
        {0},
        *(set(rng.sample(range(90), rng.randint(1, 25))) for _ in range(20)),
    ]
    purchases = [(user, sku) for user, basket in enumerate(baskets) for sku in basket]
    buyer_counts = Counter(sku for _, sku in purchases)
    pair_counts = Counter(
        (item, other)
        for basket in baskets
        for item in basket
        for other in basket - {item}
    )
    smoothed_totals = {
        item: 100 + sum(pair_counts[item, other] for other in buyer_counts)
        for item in buyer_counts
    }
    expected = {
        (user, sku): np.mean(
            [
                (pair_counts[item, sku] + 100 * buyer_counts[sku] / len(purchases))
                / smoothed_totals[item]
                for item in basket
            ]
        )
        for user, basket in enumerate(baskets)
        for sku in buyer_counts.keys() - basket
    }
    scored_rows = (
        fit_recommender(spark, purchases).recommend(len(buyer_counts)).collect()
    )
    assert {
        (row.user_id, row.sku_id): row.score for row in scored_rows
    } == pytest.approx(expected, rel=1e-12)


def test_recommendations_are_independent_of_tile_size(spark):
    rng = random.Random(4)
    purchases = [
        (user, sku)
        for user in range(1, 12)
        for sku in rng.sample(range(12), rng.randint(1, 11))
    ]
    model = fit_recommender(spark, purchases + [(0, sku) for sku in range(30)])
    expected = sorted(model.recommend(4).collect())
    for tile_purchases, tile_products in ((5, 1), (40, 12)):
        assert (
            sorted(
                model.recommend(
                    4, tile_purchases=tile_purchases, tile_products=tile_products
                ).collect()
            )
            == expected
        )


@pytest.mark.parametrize(
    "settings",
    [{"depths": (6, 24)}, {"depths": (12,), "tile_products": 9}, {"depths": ()}],
)
def test_candidate_pruning_preserves_exact_top_n(spark, settings):
    rng = random.Random(5)
    popularity = [1 / (sku + 1) for sku in range(150)]
    baskets = [
        set(rng.choices(range(150), popularity, k=rng.choice([1, 2, 3, 5, 8, 60])))
        for _ in range(120)
    ]
    purchases = [(user, sku) for user, basket in enumerate(baskets) for sku in basket]
    buyer_counts = Counter(sku for _, sku in purchases)
    pair_counts = Counter(
        (item, other)
        for basket in baskets
        for item in basket
        for other in basket - {item}
    )
    smoothed_totals = {
        item: 100 + sum(pair_counts[item, other] for other in buyer_counts)
        for item in buyer_counts
    }

    def compute_score(basket, sku):
        terms = np.array(
            [
                (pair_counts[item, sku] + 100 * buyer_counts[sku] / len(purchases))
                / smoothed_totals[item]
                for item in basket
            ]
        )
        return sum(terms) / len(basket)

    expected = []
    for user, basket in enumerate(baskets):
        ranked = sorted(
            (-compute_score(sorted(basket), sku), sku)
            for sku in buyer_counts.keys() - basket
        )
        expected += [
            (user, rank, sku, -negated_score)
            for rank, (negated_score, sku) in enumerate(ranked[:4], 1)
        ]
    assert (
        sorted(fit_recommender(spark, purchases).recommend(4, **settings).collect())
        == expected
    )


def test_recommender_shuffle_volume_scales_linearly_with_purchases(spark):
    def count_shuffled_rows(num_users: int) -> int:
        """Count shuffle records written for a ring of buyers, each sharing one product with each neighbour."""
        ring_df = spark.range(num_users).selectExpr(
            "id AS user_id", f"explode(array(id, (id + 1) % {num_users})) AS sku_id"
        )
        model = recommend.Recommender.fit(ring_df)
        sc = spark.sparkContext
        tag = f"ring-{num_users}"
        sc.addJobTag(tag)
        try:
            offset_counts_df = (
                model.recommend(2, tile_products=16)
                .groupBy(F.expr(f"pmod(sku_id - user_id, {num_users})"))
                .count()
            )
            assert sorted(offset_counts_df.collect()) == [
                (2, num_users),
                (num_users - 1, num_users),
            ]
        finally:
            sc.removeJobTag(tag)
        jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
        stages = filter(
            tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
        )
        return sum(
            jvm_sc.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
            for stage in stages
        )

    assert count_shuffled_rows(1600) < 5 * count_shuffled_rows(400)


def build_device_behaviour(spark, views):
    return anomalies.device_behaviour(
        events(
            records(spark, *((after(), payload) for payload in views)),
            *anomalies.FIELDS,
        )
    )


def test_flags_bot_and_shared_device_id(spark, tmp_path):
    randrange = random.Random(2).randrange
    views = [
        view(
            f"phone{device}",
            after(days=randrange(5), minutes=randrange(180)),
            uid=str(device + randrange(2)),
        )
        for device in range(200)
        for _ in range(1 + randrange(12))
    ]
    views += [view("bot", after(minutes=3 * step)) for step in range(1500)]
    views += [
        view("shared", after(days=user % 20), uid=str(user)) for user in range(40)
    ]
    views += [view("resender", after())] * 2000
    devices_df = build_device_behaviour(spark, views)
    anomalies.NormalBehaviour.fit(devices_df).save(spark, f"{tmp_path}/model.json")
    scored_df = anomalies.NormalBehaviour.load(spark, f"{tmp_path}/model.json").score(
        devices_df
    )
    assert values(scored_df.where("is_abnormal"), "mid", "suspicion") == [
        ("bot", "bot"),
        ("shared", "shared_id"),
    ]


def test_flags_bots_despite_low_activity_days(spark):
    def build_daily_views(mid: str, visits_per_day: int) -> list[dict]:
        timestamps = (
            after(days=day, hours=hour)
            for day in range(20)
            for hour in range(visits_per_day)
        )
        return [view(mid, ts, during_time="9000") for ts in timestamps]

    views = [view(f"phone{device}", after(days=device % 20)) for device in range(100)]
    views += (
        build_daily_views("keen", 4)
        + build_daily_views("polling", 1)
        + build_daily_views("scraping", 1)
    )
    views += [view("polling", after(minutes=15 * step)) for step in range(1, 40)]
    views += [
        view("scraping", after(seconds=step), last_page_id="home", during_time="600")
        for step in range(1, 30)
    ]
    devices_df = build_device_behaviour(spark, views)
    flagged_df = (
        anomalies.NormalBehaviour.fit(devices_df).score(devices_df).where("is_abnormal")
    )
    expected = [("polling", "visits_on_busy_days"), ("scraping", "peak_hasty_views")]
    assert values(flagged_df, "mid", "strongest_signal") == expected


def test_flags_obvious_web_bots_and_shared_devices_with_few_false_positives(
    spark, sample_dir
):
    obvious_anomalies_sql = """
        WITH bodies AS (SELECT DISTINCT try_cast(payload AS json) AS body FROM web_log),
        views AS (
            SELECT body ->> '$.common.mid' AS mid, nullif(body ->> '$.common.uid', '') AS uid,
                try_cast(body ->> 'ts' AS bigint) AS ts
            FROM bodies WHERE json_exists(body, '$.page')
        )
        SELECT mid FROM views GROUP BY mid HAVING count(DISTINCT uid) >= 10
        UNION SELECT mid FROM views GROUP BY mid, ts // 86400000 HAVING count(DISTINCT ts // 3600000) >= 20
        UNION SELECT mid FROM views GROUP BY mid, ts // 60000 HAVING count(ts) >= 30
    """
    is_abnormal = (
        predictions.abnormal_web_devices(spark, sample_dir("sf0.1"))
        .toPandas()
        .set_index("mid")
        .is_abnormal
    )
    is_obvious_anomaly = is_abnormal.index.isin(
        [mid for (mid,) in fetch_sql_rows(sample_dir("sf0.1"), obvious_anomalies_sql)]
    )
    assert (
        is_abnormal[is_obvious_anomaly].mean() > 0.95
        and is_abnormal[~is_obvious_anomaly].mean() < 0.01
    )


def test_flags_default_device_id_and_few_other_devices(spark, sample_dir):
    devices_pdf = predictions.abnormal_devices(spark, sample_dir("sf0.01")).toPandas()
    assert devices_pdf.sort_values("anomaly_score").mid.iloc[-1] == "d000000000000"
    assert 0 < devices_pdf.is_abnormal.mean() < 0.02


@pytest.mark.parametrize(
    "plan",
    [
        predictions.returning_devices,
        predictions.buyer_genders,
        predictions.buyer_segments,
        predictions.recommendations,
        predictions.abnormal_devices,
        predictions.abnormal_web_devices,
    ],
)
def test_empty_dataset_produces_no_predictions(spark, empty_dir, plan):
    assert plan(spark, empty_dir).isEmpty()
