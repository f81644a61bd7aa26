"""Plans for consuming and monitoring the message topics."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import day_text
from tillstream.operators import monitoring, offsets, sketches
from tillstream.operators.app_log import flag_entries, events
from tillstream.runtime import materialise, make_unique_path, run_concurrently
from tillstream.schemas import TOPIC_TABLES
from tillstream.sources.replay import replayed
from tillstream.sources.tables import create_empty_df, read_table
from tillstream.sources.topics import read_folder
from tillstream.streaming.ingest import RecorderJob
from tillstream.streaming.positions import Consumer, GroupOffsets

_RUN = {
    "run_no": "int",
    "group_id": "string",
    "topic": "string",
    "partition_no": "int",
    **dict.fromkeys(("from_offset", "next_offset", "records"), "bigint"),
}


def _read_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reduce(
        DataFrame.union, (read_table(spark, data_dir, name) for name in TOPIC_TABLES)
    )


def live_subscription(
    spark: SparkSession, data_dir: str, subscribed_at: str | None = None
) -> DataFrame:
    """Return the log records a job consumes, in five-second micro-batches, after subscribing at the latest offsets.

    Records that arrived before ``subscribed_at`` (by default, the first third of the log) form the topic's
    backlog and are skipped. The rest are replayed into the topic while the job runs.
    """
    work_dir = make_unique_path(spark, "subscription")
    log = read_table(spark, data_dir, "app_log")
    recorder = RecorderJob(f"{work_dir}/records")
    consumer = Consumer(
        recorder, GroupOffsets(f"{work_dir}/offsets", "recorder"), f"{work_dir}/start"
    )
    with replayed([log], [subscribed_at] if subscribed_at else None) as replay:
        next(replay)
        consumer.pin_start(
            spark, offsets.get_end_offsets(read_folder(spark, replay.folders[0]))
        )
        next(replay, None)
        query = consumer.start(
            replay.streams,
            f"{work_dir}/checkpoint",
            after_batch=lambda *_: next(replay, None),
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    return recorder.read(spark)


def pending_records(
    spark: SparkSession, data_dir: str, group_id: str = "dau_app_group"
) -> DataFrame:
    """Return the log records a consumer group would read if it resumed from its committed offsets."""
    log = read_table(spark, data_dir, "app_log")
    committed = offsets.get_group_offsets(
        read_table(spark, data_dir, "saved_offsets"), group_id
    )
    return offsets.filter_from_offsets(
        log, offsets.coalesce_offsets(committed, offsets.get_end_offsets(log))
    ).distinct()


def consumer_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's committed offset, end offset and lag per partition."""
    return offsets.compute_consumer_lag(
        _read_all_topics(spark, data_dir), read_table(spark, data_dir, "saved_offsets")
    )


def consumer_group_restarts(
    spark: SparkSession,
    data_dir: str,
    started_at: str = "2024-03-09 18:00:00",
    stopped_at: str = "2024-03-10 12:00:00",
    resumed_at: str = "2024-03-10 18:00:00",
) -> DataFrame:
    """Return the offset ranges and record counts each consumer group reads before and after a restart.

    The second run resumes using only the offsets committed by the first.
    """
    work_dir = make_unique_path(spark, "handover")
    committed = read_table(spark, data_dir, "saved_offsets")
    records = _read_all_topics(spark, data_dir)
    # Simulate the broker metadata a new consumer receives: every partition, including those that are still empty.
    partitions = materialise(
        records.selectExpr("topic", "partition_no", "0L AS next_offset").distinct()
    )
    group_topics = dict(
        committed.groupBy("group_id").agg(F.collect_set("topic")).collect()
    )
    group_dirs = {
        group: f"{work_dir}/group-{index}" for index, group in enumerate(group_topics)
    }

    def create_consumer(group: str, run_no: int) -> Consumer:
        recorder = RecorderJob(f"{group_dirs[group]}/records")
        return Consumer(
            recorder,
            GroupOffsets(f"{work_dir}/offsets", group),
            f"{group_dirs[group]}/start-{run_no}",
        )

    def start_first_run(group: str) -> None:
        is_subscribed = F.col("topic").isin(group_topics[group])
        end_offsets = backlog_end_offsets.filter(is_subscribed)
        create_consumer(group, 1).pin_start(
            spark,
            offsets.get_group_offsets(committed, group),
            end_offsets,
            partitions.filter(is_subscribed),
        )
        consume(1, group)

    def consume(run_no: int, group: str) -> None:
        streams = [
            stream.filter(F.col("topic").isin(group_topics[group]))
            for stream in replay.streams
        ]
        create_consumer(group, run_no).catch_up(
            streams, f"{group_dirs[group]}/checkpoint-{run_no}"
        )

    steps = [
        partial(consume, 1),
        lambda group: create_consumer(group, 2).pin_start(spark),
        partial(consume, 2),
    ]
    with replayed([records], [started_at, stopped_at, resumed_at]) as replay:
        next(replay)
        backlog_end_offsets = materialise(
            offsets.get_end_offsets(read_folder(spark, *replay.folders))
        )
        run_concurrently(
            spark, *(partial(start_first_run, group) for group in group_topics)
        )
        for step, _ in zip(steps, replay):
            run_concurrently(spark, *(partial(step, group) for group in group_topics))

    runs = create_empty_df(spark, _RUN)
    if not group_topics:
        return runs
    outputs, boundaries = [], []
    for group in group_topics:
        first_run, second_run, group_id = (
            create_consumer(group, 1),
            create_consumer(group, 2),
            F.lit(group).alias("group_id"),
        )
        outputs.append(first_run.job.read(spark).select(group_id, "*"))
        run_offsets = [
            first_run.start_offsets(spark),
            second_run.start_offsets(spark),
            second_run.offsets.read(spark),
        ]
        boundaries += [
            df.select(F.lit(run_no).alias("run_no"), group_id, "*")
            for run_no, df in enumerate(run_offsets, 1)
        ]
    run_starts = materialise(reduce(DataFrame.union, boundaries))
    # Each run's end offsets are the next run's start offsets.
    run_ends = run_starts.withColumn("run_no", F.col("run_no") - 1)
    return runs.unionByName(
        offsets.count_records_between(
            reduce(DataFrame.union, outputs), run_starts, run_ends
        )
    )


def partition_stalls(
    spark: SparkSession, data_dir: str, min_minutes: int = 30, min_missed: int = 25
) -> DataFrame:
    """Find periods when a partition stalled while the rest of its topic stayed active, causing late records."""
    return monitoring.detect_partition_stalls(
        _read_all_topics(spark, data_dir), min_minutes, min_missed
    )


def daily_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 log records for each arrival date."""
    preview = monitoring.preview_batches(
        read_table(spark, data_dir, "app_log"), day_text("arrived_at")
    )
    return preview.withColumnRenamed("batch", "batch_date")


def entries_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered rows and app entry events in each five-second batch."""
    return monitoring.count_entries_per_batch(
        flag_entries(read_table(spark, data_dir, "app_log"))
    )


def delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered, replayed, resent and malformed records per topic and day."""
    return monitoring.compute_delivery_quality(
        {name: read_table(spark, data_dir, name) for name in TOPIC_TABLES}
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of log event arrival delay."""
    return sketches.estimate_arrival_delay_quantiles(
        events(read_table(spark, data_dir, "app_log"))
    )
