"""Test that each job matches its single-batch result despite partition lag, topic lag and late duplicates."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql, get_reference_sql
from tillstream.plans.changes import _read_routed_fields
from tillstream.sources.replay import split_evenly
from tillstream.sources.snapshot import Snapshot
from tillstream.sources.tables import read_table
from tillstream.streaming.active_devices import ActiveDeviceJob, HourlyDevicesJob
from tillstream.streaming.enrichment import HeaderEnrichmentJob
from tillstream.streaming.first_arrivals import FirstArrivalJob
from tillstream.streaming.live_sales import (
    BestSellersJob,
    NetSalesJob,
    ProvinceSalesJob,
)
from tillstream.streaming.order_chain import OrderPipeline
from tillstream.streaming.order_wide import OrderIntakeJob, OrderWideJob
from tillstream.streaming.unpaid_orders import UnpaidOrdersJob
from tillstream.streaming.windows import OnlineDevicesJob, SessionizationJob


def wide_job(shop, folder):
    return OrderWideJob(
        OrderIntakeJob(f"{folder}/waiting", f"{folder}/rejects"), shop, f"{folder}/wide"
    )


# Plan name -> (input topics, job factory). The plan's reference SQL gives the expected result.
JOBS = {
    "live_activity.active_devices": (
        "app_log",
        lambda _, folder: ActiveDeviceJob(f"{folder}/visits", f"{folder}/rejects"),
    ),
    "live_activity.hourly_devices": (
        "app_log",
        lambda _, folder: HourlyDevicesJob(folder, buckets=2),
    ),
    "live_activity.first_arrivals": (
        "app_log",
        lambda _, folder: FirstArrivalJob(folder),
    ),
    "live_activity.online_devices": (
        "app_log",
        lambda _, folder: OnlineDevicesJob(folder),
    ),
    "live_activity.device_sessions": (
        "app_log",
        lambda _, folder: SessionizationJob(folder),
    ),
    "changes.routed_fields": (
        "db_changes",
        lambda _, folder: OrderPipeline(folder, buckets=2).router,
    ),
    "live_orders.wide_lines": ("order_info_feed order_detail_feed", wide_job),
    "live_orders.enriched_headers": ("order_info_feed db_changes", HeaderEnrichmentJob),
    "live_orders.province_sales": ("order_info_feed", ProvinceSalesJob),
    "live_orders.best_sellers": (
        "order_detail_feed",
        lambda _, folder: BestSellersJob(folder),
    ),
    "live_orders.unpaid_orders": (
        "db_changes",
        lambda _, folder: UnpaidOrdersJob(folder),
    ),
    "live_orders.net_sales": ("db_changes", lambda _, folder: NetSalesJob(folder)),
}


def build_micro_batches(records_df, lag: int, in_arrival_order: bool):
    """Return ``lag`` empty batches, the two halves of the topic, and two replays of the first half."""
    by_partition = [
        records_df.filter(f"partition_no % 2 = {parity}") for parity in (0, 1)
    ]
    halves = split_evenly(records_df, 2) if in_arrival_order else by_partition
    return [records_df.limit(0)] * lag + halves + [halves[0]] * 2


def feed_and_compare(spark, data_dir: str, folder: str, plan_name: str) -> None:
    topic_names, job_factory = JOBS[plan_name]
    job = job_factory(Snapshot(data_dir), folder)
    topic_dfs = [read_table(spark, data_dir, name) for name in topic_names.split()]
    if isinstance(job, NetSalesJob):
        job.load_snapshot(Snapshot(data_dir).headers(spark))
    # FirstArrivalJob never updates emitted rows, so it is the only job that needs input in arrival order.
    batches = [
        build_micro_batches(df, lag, isinstance(job, FirstArrivalJob))
        for lag, df in enumerate(topic_dfs)
    ]
    for batch_id in range(len(topic_dfs) + 2):
        job.process(
            job.prepare(*(topic_batches[batch_id] for topic_batches in batches)),
            batch_id,
        )
    result = (
        job.read(spark)
        if hasattr(job, "read")
        else _read_routed_fields(spark, OrderPipeline(folder))
    )
    assert_matches_sql(result, data_dir, get_reference_sql(plan_name))


@pytest.fixture(scope="module")
def outcomes(request, spark, odd_dir, tmp_path_factory):
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""
    plan_names = [
        item.callspec.params["plan_name"]
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                feed_and_compare,
                spark.newSession(),
                odd_dir,
                str(tmp_path_factory.mktemp("job")),
                name,
            )
            for name in plan_names
        }


@pytest.mark.parametrize("plan_name", JOBS)
def test_job_result_is_unaffected_by_lag_and_duplicates(outcomes, plan_name):
    outcomes[plan_name].result()
