"""Compare sketch estimates with exact results on inputs large enough to force approximation."""

import bisect
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests.builders import table, values
from tests.compare import fetch_sql_rows
from tillstream.operators import sketches
from tillstream.plans import activity, sales, topics
from tillstream.plans.shared_sql import LOG


def assert_quantiles(estimates_df, observations, scale: int, tolerance: float):
    values_by_group = defaultdict(list)
    for group, value in sorted(observations):
        values_by_group[group].append(value)
    rows = values(estimates_df)
    assert {group for group, *_ in rows} == set(values_by_group)
    assert rows == sorted(rows, key=lambda row: (row[0], row[3], row[1]))
    for group, quantile, size, estimate in rows:
        lower_rank, upper_rank = (
            bisect_fn(values_by_group[group], estimate)
            for bisect_fn in (bisect.bisect_left, bisect.bisect_right)
        )
        assert size == len(values_by_group[group]) and lower_rank < upper_rank
        assert (
            lower_rank <= (quantile / scale + tolerance) * size + 1
            and upper_rank >= (quantile / scale - tolerance) * size - 1
        )


def test_order_amount_quantiles(spark, odd_dir, sample_dir):
    amounts_sql = """SELECT unnest([coalesce(province_id::VARCHAR, 'unknown'), 'all']), total_amount
        FROM order_info WHERE total_amount IS NOT NULL"""
    for data_dir in (odd_dir, sample_dir("sf0.1")):
        assert_quantiles(
            sales.order_amount_quantiles(spark, data_dir),
            fetch_sql_rows(data_dir, amounts_sql),
            100,
            0.005,
        )


def test_quantile_sketch_preserves_max_decimal_amount(spark):
    max_amount = Decimal("99999999999999.99")
    headers_df = table(
        spark, "province_id long, total_amount decimal(16,2)", [(1, max_amount)]
    )
    assert set(
        values(sketches.estimate_order_amount_quantiles(headers_df), "amount_estimate")
    ) == {(max_amount,)}


def test_arrival_delay_quantiles(spark, odd_dir, sample_dir):
    delays_sql = f"WITH {LOG} SELECT arrived_at::DATE::VARCHAR, epoch_us(arrived_at) // 1000 - ts FROM log_events"
    for data_dir in (odd_dir, sample_dir("sf0.1")):
        assert_quantiles(
            topics.arrival_delays(spark, data_dir),
            fetch_sql_rows(data_dir, delays_sql),
            1000,
            0.0005,
        )


def test_device_estimates_cover_every_period(spark, odd_dir):
    period_starts_sql = "[dt, date_trunc('week', active_on)::DATE::VARCHAR, date_trunc('month', active_on)::DATE::VARCHAR, 'all']"
    periods_sql = f"SELECT unnest(['day', 'week', 'month', 'all']) AS grain, unnest({period_starts_sql}) AS start, mid FROM active"
    exact_counts = fetch_sql_rows(
        odd_dir,
        f"WITH {LOG} SELECT grain, start, count(DISTINCT mid) FROM ({periods_sql}) GROUP BY ALL",
    )
    expected = [
        (grain, start, pytest.approx(device_count, abs=2))
        for grain, start, device_count in sorted(exact_counts)
    ]
    assert values(activity.estimated_devices(spark, odd_dir)) == expected


def test_device_active_on_multiple_days_is_counted_once(spark):
    activity_df = spark.range(600_000).selectExpr(
        "concat('2024-03-0', id div 200000 + 1) AS dt", "string(id % 250000) AS mid"
    )
    for grain, _, estimate in sketches.estimate_devices_by_period(
        sketches.build_daily_device_sketches(activity_df)
    ).collect():
        assert estimate == pytest.approx(
            200_000 if grain == "day" else 250_000, rel=0.05
        )


def assert_heavy_hitters(actual_rows, counts_by_field: dict[str, Counter]):
    for field, exact_counts in counts_by_field.items():
        total = exact_counts.total()
        estimates = {
            row.field_value: row.count_estimate
            for row in actual_rows
            if row[::3] == (field, total)
        }
        assert estimates.keys() >= {
            value for value, count in exact_counts.items() if count >= 0.005 * total
        }
        for value, estimate in estimates.items():
            assert (
                exact_counts[value]
                >= 0.0025 * total
                >= abs(estimate - exact_counts[value])
            )


def test_heavy_hitters_near_thresholds_with_long_tail(spark):
    mid_expr = "CASE WHEN id % 200 = 0 THEN 'just in' WHEN id % 402 = 1 THEN 'just out' ELSE string(id) END AS mid"
    events_df = spark.range(200_000).selectExpr(mid_expr)
    actual_rows = sketches.find_heavy_hitters(events_df, ["mid"]).collect()
    assert_heavy_hitters(
        actual_rows, {"mid": Counter(dict(events_df.groupBy("mid").count().collect()))}
    )


def test_heavy_hitters_on_edge_case_log(spark, odd_dir):
    rows = fetch_sql_rows(
        odd_dir, f"WITH {LOG} SELECT mid, uid, j->>'$.page.item' FROM log_events"
    )
    counts_by_field = {
        field: Counter(filter(None, column))
        for field, column in zip(("mid", "uid", "item"), zip(*rows))
    }
    assert_heavy_hitters(
        activity.heavy_hitters(spark, odd_dir).collect(), counts_by_field
    )
