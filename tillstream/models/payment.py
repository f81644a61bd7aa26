"""Probability of reaching payment from each page, modelled as an absorbing Markov chain per channel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.values import default_if_empty, or_zero
from tillstream.operators.activity import NO_SEGMENT
from tillstream.operators.joins import look_up
from tillstream.operators.journeys import page_views
from tillstream.runtime import materialise

GOAL_PAGE = "payment"

_PAGE_KEY = ["ch", "page_id"]
_TOLERANCE = 1e-13
# Counts are 64-bit, so any path that can be absorbed is absorbed well within this many doublings of its length.
_MAX_DOUBLINGS = 100


def payment_probabilities(events: DataFrame, goal_page: str = GOAL_PAGE) -> DataFrame:
    """Return the view count and probability of eventually reaching ``goal_page`` for each channel and page.

    A transition's probability is its count divided by the larger of the page's view count and its total
    outgoing transitions. The remainder is the probability of exiting.
    """
    transition_counts = materialise(
        page_views(events, "ch")
        .groupBy(
            default_if_empty("ch", NO_SEGMENT).alias("ch"), "last_page_id", "page_id"
        )
        .agg(F.count("*").alias("views"))
    )
    pages = transition_counts.groupBy(*_PAGE_KEY).agg(
        F.sum("views").alias("view_count")
    )
    outgoing = transition_counts.selectExpr(
        "ch", "last_page_id AS page_id", "page_id AS end", "views"
    )
    totals = (
        outgoing.groupBy(*_PAGE_KEY)
        .agg(F.sum("views").alias("moved"))
        .join(pages, _PAGE_KEY)
    )
    transition_prob = (F.col("views") / F.greatest("view_count", "moved")).alias(
        "chance"
    )
    transitions = (
        look_up(outgoing, totals, _PAGE_KEY)
        .filter(F.col("page_id") != goal_page)
        .select(*_PAGE_KEY, "end", transition_prob)
    )
    hitting_prob = F.when(F.col("page_id") == goal_page, 1.0).otherwise(
        F.least(or_zero("chance"), F.lit(1.0))
    )
    page_probs = pages.join(
        _compute_hitting_probabilities(transitions, goal_page), _PAGE_KEY, "left"
    )
    return page_probs.select(
        *_PAGE_KEY, "view_count", hitting_prob.alias("payment_probability")
    )


def _compute_hitting_probabilities(transitions: DataFrame, goal_page: str) -> DataFrame:
    """Repeatedly square the transition matrix until the probabilities of reaching ``goal_page`` converge."""
    transitions = materialise(transitions)
    is_absorbed = F.col("end") == goal_page
    for _ in range(_MAX_DOUBLINGS):
        next_hops = transitions.selectExpr(
            "ch", "page_id AS via", "end", "chance AS onward"
        )
        extended_paths = transitions.selectExpr(
            *_PAGE_KEY, "end AS via", "chance"
        ).join(next_hops, ["ch", "via"])
        transitions = materialise(
            extended_paths.selectExpr(
                *_PAGE_KEY,
                "end",
                "chance * onward AS chance",
                "chance * onward AS gain",
            )
            .union(
                transitions.filter(is_absorbed).select(
                    *_PAGE_KEY, "end", "chance", F.lit(0.0)
                )
            )
            .groupBy(*_PAGE_KEY, "end")
            .agg(F.sum("chance").alias("chance"), F.sum("gain").alias("gain"))
        )
        if not transitions.filter(
            is_absorbed & (F.col("gain") > _TOLERANCE * F.col("chance"))
        ).count():
            return transitions.filter(is_absorbed)
    raise RuntimeError(f"the chances did not settle in {_MAX_DOUBLINGS} doublings")
