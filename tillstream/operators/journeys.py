"""User journey analytics: page transitions and the purchase funnel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.numbers import share
from tillstream.functions.values import non_empty
from tillstream.operators.app_log import deduplicate_by_payload
from tillstream.operators.joins import look_up

ENTRY_PAGE = "(entry)"
FUNNEL_PAGES = ("product", "cart", "checkout", "payment")


def page_views(events: DataFrame, *columns: str) -> DataFrame:
    """Return views with a non-empty ``page_id``, deduplicating resent and replayed payloads."""
    page_events = events.filter(non_empty("page_id").isNotNull())
    return deduplicate_by_payload(page_events, "page_id", "last_page_id", *columns)


def compute_page_transitions(events: DataFrame) -> DataFrame:
    """Count views and devices per page transition, with its share of all transitions from the source page."""
    transitions = (
        page_views(events, "mid")
        .groupBy(
            F.coalesce("last_page_id", F.lit(ENTRY_PAGE)).alias("from_page"),
            F.col("page_id").alias("to_page"),
        )
        .agg(F.count("*").alias("view_count"), F.count_distinct("mid").alias("devices"))
    )
    outbound_totals = transitions.groupBy("from_page").agg(
        F.sum("view_count").alias("departures")
    )
    return look_up(transitions, outbound_totals, ["from_page"]).select(
        *transitions.columns, share("view_count", "departures").alias("from_share")
    )


def compute_purchase_funnel(
    events: DataFrame, pages: tuple[str, ...] = FUNNEL_PAGES
) -> DataFrame:
    """Count the devices per day that open the app and then view each of ``pages`` in event-time order.

    To avoid collecting a device's events for a whole day, each minute is reduced to a state transition table
    that maps every possible starting step to the step reached by the end of that minute. The day's tables
    (at most 1,440) are then applied in order.
    """
    step_names = F.lit(["entry", *pages])
    last_step = len(pages) + 1
    # Each event is encoded as one integer, which sorts by timestamp and then step and is cheap to collect.
    num_states = last_step + 1

    def build_transitions(encoded_events: Column) -> Column:
        def advance_step(current_step: Column, encoded_event: Column) -> Column:
            return F.when(
                encoded_event % num_states == current_step + 1, current_step + 1
            ).otherwise(current_step)

        return F.transform(
            F.lit(list(range(num_states))),
            lambda step: F.aggregate(encoded_events, step, advance_step),
        )

    page_step = (
        F.nullif(F.array_position(F.lit(list(pages)), F.col("page_id")), F.lit(0)) + 1
    )
    funnel_events = events.select(
        "dt",
        "mid",
        "ts",
        F.explode(F.array(F.when(F.col("is_entry"), 1), page_step)).alias("step"),
    ).filter(F.col("step").isNotNull())
    events_by_minute = funnel_events.groupBy(
        "dt", "mid", F.expr("ts div 60000").alias("minute")
    ).agg(
        F.sort_array(F.collect_set(F.col("ts") * num_states + F.col("step"))).alias(
            "marks"
        )
    )
    transitions = F.sort_array(
        F.collect_list(
            F.struct("minute", build_transitions(F.col("marks")).alias("after"))
        )
    )
    device_progress = events_by_minute.groupBy("dt", "mid").agg(
        F.aggregate(
            transitions, F.lit(0), lambda step, transition: transition["after"][step]
        ).alias("reached")
    )
    step_counts = [
        F.count_if(F.col("reached") >= step) for step in range(1, last_step + 1)
    ]
    return (
        device_progress.groupBy("dt")
        .agg(F.array(*step_counts).alias("counts"))
        .filter(F.col("counts")[0] > 0)
        .select("dt", "counts", F.posexplode("counts").alias("step", "devices"))
        .select(
            "dt",
            (F.col("step") + 1).alias("step_no"),
            step_names[F.col("step")].alias("step_name"),
            "devices",
            share("devices", F.col("counts")[0]).alias("entry_share"),
        )
    )
