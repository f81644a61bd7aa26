"""Test the iterative operators against brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.builders import after, records, table, values, view
from tests.compare import fetch_sql_rows
from tillstream.models.payment import payment_probabilities
from tillstream.operators.app_log import events
from tillstream.operators.baskets import find_frequent_itemsets
from tillstream.operators.centrality import compute_copurchase_rank
from tillstream.operators.identity import find_connected_components
from tillstream.plans import predictions, sales
from tillstream.plans.shared_sql import LOG


def test_connected_components_of_long_chain_star_and_pair(spark):
    expected = [set(range(300)), set(range(1000, 1100)), {5000, 5001}]
    edges = [
        *zip(range(299), range(1, 300)),
        *((1000, leaf) for leaf in expected[1]),
        (5000, 5001),
        (5001, 5000),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in find_connected_components(
        table(spark, "a long, b long", edges)
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == expected


def assert_matches_page_rank(ranked_df, lines):
    baskets = defaultdict(set)
    for order_id, sku_id in lines:
        if order_id is not None and sku_id is not None:
            baskets[order_id].add(sku_id)
    pair_counts = Counter(
        pair
        for basket in baskets.values()
        for pair in itertools.permutations(basket, 2)
    )
    products = sorted({product for product, _ in pair_counts})
    weights = np.array([[pair_counts[a, b] for b in products] for a in products], float)
    size = len(products)
    expected_scores = np.linalg.solve(
        np.eye(size) - 0.85 * weights / weights.sum(axis=0), np.full(size, 0.15 / size)
    )
    sku_ids, degrees, actual_scores = zip(*values(ranked_df))
    assert (list(sku_ids), list(degrees)) == (
        products,
        (weights > 0).sum(axis=0).tolist(),
    )
    assert actual_scores == pytest.approx(expected_scores, rel=1e-8)


def test_copurchase_rank_with_large_overlapping_baskets_and_disconnected_products(
    spark,
):
    randrange = random.Random(5).randrange
    lines = [(1, sku * 1000) for sku in range(150)] + [
        (2, sku * 1000) for sku in range(100, 200)
    ]
    lines += [(randrange(10, 60), randrange(-5, 25) * 10_000) for _ in range(150)]
    lines += [(3, 7), (3, 8), (3, 8), (4, 9), (None, 7), (4, None)]
    assert_matches_page_rank(
        compute_copurchase_rank(table(spark, "order_id long, sku_id long", lines)),
        lines,
    )


def test_copurchase_rank_with_auto_broadcast_disabled(spark):
    lines = [(1, 1), (1, 2), (1, 3), (2, 3), (2, 4), (3, 3), (3, 4)]
    lines += [
        (order, sku)
        for order, first_sku in ((5, 4), (6, 4), (7, 300))
        for sku in range(first_sku, first_sku + 600)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_page_rank(
        compute_copurchase_rank(table(session, "order_id long, sku_id long", lines)),
        lines,
    )


def test_copurchase_rank_on_sample_dataset(spark, sample_dir):
    data_dir = sample_dir("sf0.001")
    lines = fetch_sql_rows(data_dir, "SELECT order_id, sku_id FROM order_detail")
    assert_matches_page_rank(sales.copurchase_rank(spark, data_dir), lines)


def test_frequent_itemsets_are_capped_at_four_items(spark):
    lines_df = table(
        spark, "order_id long, sku_id long", itertools.product(range(3), range(30))
    )
    assert values(find_frequent_itemsets(lines_df).groupBy("set_size").count()) == [
        (2, 435),
        (3, 4060),
        (4, 27405),
    ]


def test_payment_probabilities_match_markov_chain_iteration(spark, odd_dir):
    columns = "coalesce(nullif(ch, ''), '(none)'), last_page_id, page_id"
    rows = fetch_sql_rows(
        odd_dir,
        f"WITH {LOG} SELECT DISTINCT {columns}, payload FROM log_events WHERE page_id <> ''",
    )
    views, exits = (
        Counter((row[0], row[page_index]) for row in rows) for page_index in (2, 1)
    )
    transitions, probabilities = Counter(row[:3] for row in rows), Counter()
    for _ in range(500):
        next_probabilities = Counter()
        for (ch, page, next_page), count in transitions.items():
            next_probabilities[ch, page] += (
                probabilities[ch, next_page]
                * count
                / max(views[ch, page], exits[ch, page])
            )
        probabilities = Counter(
            {
                (ch, page): 1.0 if page == "payment" else next_probabilities[ch, page]
                for ch, page in views
            }
        )
    expected = [
        (*page, count, pytest.approx(probabilities[page], abs=1e-12))
        for page, count in sorted(views.items())
    ]
    assert values(predictions.payment_probabilities(spark, odd_dir)) == expected


def test_closed_cycle_has_zero_payment_probability(spark):
    transitions = [
        (None, "home"),
        (None, "home"),
        ("home", "cart"),
        ("cart", "payment"),
        ("a", "b"),
        ("b", "a"),
    ]
    views = [
        view("d", after(seconds=i), last_page_id=prev_page, page_id=page)
        for i, (prev_page, page) in enumerate(transitions)
    ]
    events_df = events(
        records(spark, *((after(), payload) for payload in views)), "ch", "page_id"
    )
    probabilities = values(
        payment_probabilities(events_df), "page_id", "payment_probability"
    )
    assert probabilities == [
        ("a", 0),
        ("b", 0),
        ("cart", 1),
        ("home", 0.5),
        ("payment", 1),
    ]


def test_payment_probability_converges_for_long_chain_with_self_loop(spark):
    pages = [*map(str, range(1200)), *["loop"] * 500, "payment"]
    transitions = enumerate(zip([None, *pages], pages))
    views = [
        view("d", after(seconds=i), last_page_id=prev_page, page_id=page)
        for i, (prev_page, page) in transitions
    ]
    events_df = events(
        records(spark, *((after(), payload) for payload in views)), "ch", "page_id"
    )
    assert (
        values(payment_probabilities(events_df), "payment_probability")
        == [(pytest.approx(1, abs=1e-10),)] * 1202
    )
