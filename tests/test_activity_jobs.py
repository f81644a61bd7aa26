"""Test the app log streaming jobs one micro-batch at a time."""

import logging

import pytest

from tests.builders import (
    after,
    list_data_files,
    to_epoch_millis,
    records,
    plant_corrupt_files,
    values,
    view,
)
from tests.feeding import MicroBatchFeeder
from tillstream.operators.app_log import COMMON_FIELDS, entries
from tillstream.operators.offsets import get_end_offsets
from tillstream.operators.profiles import summarize_profiles, build_profiles
from tillstream.sinks.journals import quarantine
from tillstream.sinks.maintenance import maintain
from tillstream.sinks.tables import PartitionedTable
from tillstream.sinks.visits import profile_table, rebuild_day, visit_table
from tillstream.streaming.active_devices import ActiveDeviceJob, HourlyDevicesJob
from tillstream.streaming.first_arrivals import FirstArrivalJob
from tillstream.streaming.ingest import RecorderJob
from tillstream.streaming.positions import Consumer, GroupOffsets
from tillstream.streaming.windows import OnlineDevicesJob, SessionizationJob


def on_time_view(mid: str, **offset: float) -> tuple:
    return after(**offset), view(mid, after(**offset))


def test_keeps_earliest_entry_across_batches_and_crash_recovery(
    spark, tmp_path, caplog
):
    job = ActiveDeviceJob(f"{tmp_path}/visits", f"{tmp_path}/rejects", "Asia/Shanghai")
    feeder = MicroBatchFeeder(spark, job, tmp_path)
    with caplog.at_level(logging.INFO, "tillstream"):
        feeder.send(
            [
                on_time_view("a"),
                on_time_view("a", minutes=1),
                on_time_view("a", hours=4),
            ]
        )
    assert "batch 0: 3 entries before deduplication" in caplog.text
    # The second payload is synthetic and deliberately truncated.
    feeder.crash(
        [
            (after(days=3), view("a", after(hours=-2))),
            (after(days=3), '{"common"'),
            on_time_view("b", days=3),
        ]
    )
    feeder.resume()
    expected = [
        ("2024-03-01", "a", "18"),
        ("2024-03-02", "a", "00"),
        ("2024-03-04", "b", "20"),
    ]
    assert values(job.read(spark), "dt", "mid", "hr") == expected
    assert values(quarantine(job.rejects).read(spark), "payload", "reason") == [
        ('{"common"', "bad_json")
    ]
    assert values(job.entry_counts(spark), "batch_id", "entries") == [(0, 3), (1, 2)]


def test_late_entry_updates_hourly_and_new_device_counts(spark, tmp_path):
    job = HourlyDevicesJob(str(tmp_path))
    feeder = MicroBatchFeeder(spark, job, tmp_path)
    feeder.send([on_time_view("a"), on_time_view("b", hours=1)])
    assert values(job.read(spark)) == [
        ("2024-03-01", "12", 1, 1, 1),
        ("2024-03-01", "13", 1, 1, 2),
    ]
    feeder.crash(
        [
            (after(hours=2), view("a", after(days=-1))),
            (after(hours=2), view("b", after())),
        ]
    )
    feeder.resume()
    assert values(job.read(spark)) == [
        ("2024-02-29", "12", 1, 1, 1),
        ("2024-03-01", "12", 2, 1, 2),
    ]
    plant_corrupt_files(tmp_path / "devices/dt=2024-03-01")
    feeder.send([on_time_view("b", days=5), on_time_view("c", days=5)])
    assert values(job.read(spark))[-1] == ("2024-03-06", "12", 2, 1, 2)


def test_daily_state_expires_only_after_more_than_one_day_of_inactivity(
    spark, tmp_path
):
    job = FirstArrivalJob(str(tmp_path))
    feeder = MicroBatchFeeder(spark, job, tmp_path)
    feeder.send([on_time_view("a")])
    within_ttl = after(days=1)
    past_ttl = after(days=2, microseconds=1)
    feeder.crash(
        [
            (within_ttl, view("a", after(hours=-1))),
            (past_ttl, view("a", after(hours=-2))),
        ]
    )
    feeder.resume()
    assert values(job.read(spark), "ts") == [
        (to_epoch_millis(after(hours=-2)),),
        (to_epoch_millis(after()),),
    ]
    feeder.send([on_time_view("b", days=9)])
    assert values(job.remembered_days(spark), "dt") == [("2024-03-10",)]


def test_windows_include_all_on_time_events_and_survive_checkpoint_reset(
    spark, tmp_path
):
    job = OnlineDevicesJob(f"{tmp_path}/windows")
    feeder = MicroBatchFeeder(spark, job, tmp_path)
    new_feeder = MicroBatchFeeder(spark, job, tmp_path / "successor")
    feeder.send(
        [(after(), view("fast", after(minutes=10))), on_time_view("much later", days=9)]
    )
    new_feeder.send([(after(), view("fast", after(minutes=10), uid="7"))])
    new_feeder.crash(
        [
            (after(), view("slow", after(minutes=-10))),
            (after(), view("off", after(seconds=-600.001))),
        ]
    )
    new_feeder.resume()
    minutes = (-15, -10, 5, 10, 9 * 1440 - 5, 9 * 1440)
    assert values(job.read(spark)) == [
        (to_epoch_millis(after(minutes=minute)), 1, int(minute in (5, 10)))
        for minute in minutes
    ]
    assert values(job.untimely_events(spark), "mid") == [("off",)]


def test_late_view_merges_sessions_across_midnight(spark, tmp_path):
    job = SessionizationJob(f"{tmp_path}/sessions")
    feeder = MicroBatchFeeder(spark, job, tmp_path)
    feeder.send(
        [
            on_time_view("a", hours=11.5),
            on_time_view("a", hours=12.5),
            on_time_view("b", days=4),
        ]
    )
    assert job.read(spark).count() == 3
    plant_corrupt_files(tmp_path / "sessions/views/dt=2024-03-05")
    feeder.crash(
        [
            (after(hours=30), view("a", after(hours=12), page_id="payment")),
            on_time_view("b", days=5),
        ]
    )
    feeder.resume()
    assert values(job.read(spark))[0] == (
        "a",
        to_epoch_millis(after(hours=11.5)),
        to_epoch_millis(after(hours=12.5)),
        3,
        True,
    )
    assert values(job.read(spark), "mid") == [("a",), ("b",), ("b",)]


def test_consumer_pins_starting_offsets_once_and_commits_progress(spark, tmp_path):
    recorder = RecorderJob(f"{tmp_path}/records")
    consumer = Consumer(
        recorder, GroupOffsets(f"{tmp_path}/offsets", "a/b c"), f"{tmp_path}/start"
    )
    consumer.pin_start(spark, get_end_offsets(records(spark, (after(), "backlog"))))
    consumer.pin_start(
        spark,
        get_end_offsets(
            records(spark, (after(days=9), "arrived while the job was down"))
        ),
    )
    MicroBatchFeeder(spark, consumer, tmp_path).send(
        [(after(), "backlog"), (after(hours=1), "new")]
    )
    assert values(recorder.read(spark), "payload") == [("new",)]
    assert values(consumer.offsets.read(spark)) == [
        ("topic", 0, to_epoch_millis(after(hours=1)) + 2)
    ]


def test_failed_write_does_not_commit_offsets(spark, tmp_path):
    class FailingRecorderJob(RecorderJob):
        def process(self, batch, batch_id):
            raise OSError("made-up outage")

    consumer = Consumer(
        FailingRecorderJob(""),
        GroupOffsets(f"{tmp_path}/offsets", "group"),
        f"{tmp_path}/start",
    )
    with pytest.raises(OSError, match="made-up outage"):
        consumer.process(records(spark, (after(), "new")), 0)
    assert consumer.offsets.read(spark).isEmpty()


def test_maintenance_expires_and_compacts_partitions_after_interruption(
    spark, tmp_path, monkeypatch
):
    def merge_visits(*messages):
        visits.merge(entries(records(spark, *messages), *COMMON_FIELDS))

    def simulate_crash(*_):
        raise OSError("made-up crash")

    visits = visit_table(str(tmp_path))
    merge_visits(
        on_time_view("old", days=-8),
        on_time_view("a", hours=1),
        on_time_view("tidy", days=-7),
    )
    merge_visits(on_time_view("a"), on_time_view("b"))
    already_compact_files = list_data_files(tmp_path / "dt=2024-02-23")
    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="made-up crash"
    ):
        patched.setattr(PartitionedTable, "clear", simulate_crash)
        maintain(spark, visits, "2024-03-01", 7)
    report = maintain(spark, visits, "2024-03-01", 7)
    partition_stats = [
        [
            day[phase][metric]
            for phase in ("before", "after")
            for metric in ("rows", "files")
        ]
        for day in report
    ]
    assert partition_stats == [[1, 1, 1, 1], [3, 2, 2, 1]]
    files = list_data_files(tmp_path)
    maintain(spark, visits, "2024-03-01", 7)
    assert (
        list_data_files(tmp_path) == files > already_compact_files and len(files) == 2
    )
    merge_visits(on_time_view("never stored", days=-20), on_time_view("b", hours=-1))
    assert values(visits.read(spark), "mid", "hr") == [
        ("a", "12"),
        ("b", "11"),
        ("tidy", "12"),
    ]


def test_rebuild_day_overwrites_only_target_partition(spark, tmp_path):
    visits = visit_table(str(tmp_path))
    visits.merge(
        entries(
            records(
                spark,
                on_time_view("wrong"),
                on_time_view("a", days=1),
                on_time_view("a", days=2),
            ),
            *COMMON_FIELDS,
        )
    )
    other_partition_files = list_data_files(tmp_path / "dt=2024-03-02")
    log_df = records(spark, on_time_view("right"), on_time_view("ignored", days=1))
    for day in ("2024-03-01", "2024-03-03"):
        rebuild_day(visits, log_df, day)
    assert values(visits.read(spark), "dt", "mid") == [
        ("2024-03-01", "right"),
        ("2024-03-02", "a"),
    ]
    assert list_data_files(tmp_path / "dt=2024-03-02") == other_partition_files


def test_late_entry_merges_activity_streaks(spark, tmp_path):
    profiles = profile_table(str(tmp_path), buckets=2)
    for days in ([0, 1, 3, 4, 9], [2]):
        profiles.merge(
            build_profiles(
                entries(
                    records(spark, *(on_time_view("a", days=day) for day in days)), "ch"
                )
            )
        )
    assert values(summarize_profiles(profiles.read(spark))) == [
        ("a", "2024-03-01", "2024-03-10", 6, 5, None)
    ]
