"""Test reports on small inputs against hand-computed results."""

import math
from itertools import product

import pytest

from tests.builders import (
    after,
    build_cdc_envelope,
    to_epoch_millis,
    records,
    table,
    values,
    view,
)
from tests.compare import assert_same_rows
from tillstream.operators import (
    activity,
    attribution,
    changes,
    dimensions,
    journeys,
    sales,
    search,
    shares,
)
from tillstream.operators.app_log import entries, events


@pytest.fixture
def active(spark):
    days_by_device = {
        "a": ["03-01", "03-01", "03-02", "03-08"],
        "b": ["03-01", "03-31"],
        "c": ["03-02"],
    }
    return table(
        spark,
        "mid string, dt string",
        [(mid, f"2024-{day}") for mid in days_by_device for day in days_by_device[mid]],
    )


def test_retention_cohorts(active):
    first_cohort_rows = [
        ("2024-03-01", 0, 2, 2, 1.0),
        *(("2024-03-01", days, 2, 1, 0.5) for days in (1, 7, 30)),
    ]
    assert values(activity.compute_retention_cohorts(active)) == [
        *first_cohort_rows,
        ("2024-03-02", 0, 1, 1, 1.0),
    ]


def test_rolling_active_devices(active):
    expected = [
        ("2024-03-01", 2, 2, 2),
        ("2024-03-02", 2, 3, 3),
        ("2024-03-08", 1, 2, 3),
        ("2024-03-31", 1, 1, 3),
    ]
    assert (
        values(activity.count_rolling_active_devices(active).drop("stickiness"))
        == expected
    )


def test_funnel_orders_steps_by_event_time(spark):
    page_paths = {
        "all": "product cart checkout payment",
        "backwards": "cart product",
        "skips": "product checkout",
    }
    views = [view(mid, after(), page_id="home") for mid in page_paths]
    for mid, pages in {**page_paths, "never entered": "product cart"}.items():
        for minute, page in enumerate(pages.split(), 1):
            views.append(
                view(mid, after(minutes=minute), page_id=page, last_page_id="x")
            )
    funnel_df = journeys.compute_purchase_funnel(
        events(
            records(spark, *((after(), payload) for payload in views[::-1])), "page_id"
        )
    )
    assert values(funnel_df, "step_no", "devices") == [
        (1, 3),
        (2, 3),
        (3, 1),
        (4, 1),
        (5, 1),
    ]


def test_arrival_order_audit(spark):
    log_df = records(
        spark,
        (after(), view("other hour", after())),
        (after(hours=1), view("other hour", after(hours=-1))),
        (after(), view("same hour", after(minutes=9))),
        (after(hours=1), view("same hour", after(minutes=1))),
        (after(days=1), view("late", after())),
        (after(days=-1), view("fast clock", after())),
    )
    assert values(activity.audit_arrival_order(entries(log_df))) == [
        ("2024-03-01", 4, 2, 1, 1, 1)
    ]


def test_order_is_attributed_to_last_visit_within_one_day(spark):
    log_df = records(
        spark,
        (after(), view("old", after(hours=-3), "7")),
        (after(), view("new", after(), "7")),
    )
    orders = [
        (1, 7, after(hours=-4)),
        (2, 7, after(hours=-1)),
        (3, 7, after()),
        (4, 7, after(days=1)),
    ]
    orders += [(5, 7, after(days=1, seconds=1)), (6, None, after())]
    headers_df = table(
        spark, "order_id long, user_id long, ordered_at timestamp_ntz", orders
    )
    attributed_df = attribution.attribute_orders_to_last_visit(
        headers_df.selectExpr("*", "1 total_amount"), entries(log_df, "uid", "ch")
    )
    assert values(attributed_df, "order_id", "mid") == [
        (1, None),
        (2, "old"),
        (3, "new"),
        (4, "new"),
        (5, None),
        (6, None),
    ]


def test_status_duration_is_measured_from_first_occurrence(spark):
    status_updates = [
        (1, "UNPAID", 0),
        (1, "UNPAID", 5),
        (1, "PAID", 30),
        (2, "UNPAID", 0),
        (2, "PAID", 10),
        (2, "DONE", 17),
    ]
    rows = [
        {
            "id": order_id,
            "order_status": status,
            "operate_time": str(after(seconds=seconds)),
        }
        for order_id, status, seconds in status_updates
    ]
    log_df = records(
        spark, (after(), build_cdc_envelope("order_info", "UPDATE", *rows))
    )
    transitions_df = sales.compute_status_transitions(
        changes.get_header_changes(log_df)
    )
    assert values(transitions_df) == [
        ("PAID", "DONE", 1, 7.0, 7),
        ("UNPAID", "PAID", 2, 20.0, 30),
    ]


def test_user_history_adds_version_only_when_field_changes(spark):
    rows = [
        {"gender": "F"},
        {"gender": "F", "birthday": ""},
        {"birthday": "2000-01-01"},
    ]
    messages = [
        (after(hours=hour), build_cdc_envelope("user_info", "UPDATE", {"id": 1, **row}))
        for hour, row in enumerate(rows)
    ]
    updates_df = changes.with_text_id(
        changes.get_table_changes(records(spark, *messages), "user_info")
    )
    history_df = dimensions.build_version_history(updates_df, ["birthday", "gender"])
    v1_start_ms = to_epoch_millis(after())
    v2_start_ms = to_epoch_millis(after(hours=2))
    assert values(history_df) == [
        ("1", 1, None, "F", v1_start_ms, v2_start_ms),
        ("1", 2, "2000-01-01", "F", v2_start_ms, None),
    ]


@pytest.fixture
def lines(spark):
    return table(
        spark,
        "order_id long, split_total_amount long",
        [(1, 4), (1, 6), (2, 5), (9, 1)],
    )


def test_reconciliation(spark, lines):
    totals = [(1, 12, 3, 1), (2, 7, None, None), (3, 2, 0, 0)]
    headers_df = table(
        spark,
        "order_id long, total_amount long, feight_fee long, feight_fee_reduce long",
        totals,
    )
    expected = [
        (2, "amount_differs", 1, 5, 7, 2),
        (3, "no_lines", 0, 0, 2, 2),
        (9, "no_header", 1, 1, None, None),
    ]
    assert values(sales.reconcile_orders(headers_df, lines)) == expected


def test_sales_cube_counts_distinct_buyers_in_every_grouping_set(spark, lines):
    headers_df = table(
        spark, "order_id long, province_id long", [(1, 5), (2, None)]
    ).selectExpr(
        "*",
        "'day' create_date",
        "now() ordered_at",
        "7 user_id",
        "20 user_age",
        "'U' user_gender",
    )
    metrics_by_province = {
        "5": (2, 1, 1, 10),
        "unknown": (1, 1, 1, 5),
        "all": (3, 2, 1, 15),
    }
    cells = product(
        ("day", "all"), metrics_by_province, ("20-29", "all"), ("female", "all")
    )
    assert values(sales.sales_cube(headers_df, lines)) == sorted(
        (*cell, *metrics_by_province[cell[1]]) for cell in cells
    )


def test_bm25(spark):
    titles_df = table(
        spark,
        "sku_name string",
        [("red",), ("Red red hat",), ("blue hat",), ("",), (None,)],
    )
    # The three non-empty titles average two tokens, and two of them contain the query term.
    idf = math.log(1 + 1.5 / 2.5)
    expected = [
        ("Red red hat", idf * 2.2 * 2 / (2 + 1.65)),
        ("red", idf * 2.2 / (1 + 0.75)),
    ]
    assert_same_rows(search.score_hits(titles_df, "RED").collect(), expected)


@pytest.fixture
def hits(spark):
    sales_rows = [
        (19, "M", 10),
        (20, "F", 20),
        (9, "F", 10),
        (30, "U", 40),
        (None, "M", 100),
    ]
    return table(
        spark, "user_age int, user_gender string, split_total_amount long", sales_rows
    )


def test_share_denominator_is_sales_to_buyers_of_known_age(hits):
    expected = [
        ("age", 0, 25.0),
        ("age", 1, 25.0),
        ("age", 2, 50.0),
        ("gender", 0, 137.5),
        ("gender", 1, 37.5),
    ]
    assert (
        values(shares.compute_sales_shares(hits), "chart", "slice_no", "share_percent")
        == expected
    )


def test_facets_break_ties_by_value(hits):
    expected = [
        ("user_age", 1, "9", 1, 10),
        ("user_age", 2, "19", 1, 10),
        ("user_gender", 1, "F", 2, 30),
    ]
    assert (
        values(search.compute_facets(hits, {"user_age": 2, "user_gender": 1}))
        == expected
    )
