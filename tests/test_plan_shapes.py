"""Check that reports avoid redundant scans and shuffles, even when no input is small enough to broadcast."""

import pytest

from tillstream.plans import sales, search
from tillstream.sources.snapshot import Snapshot


@pytest.fixture
def without_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_status_transitions_use_four_shuffles(without_broadcasts, sample_dir):
    transitions_df = sales.status_transitions(without_broadcasts, sample_dir("sf0.001"))
    assert (
        transitions_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 4
    )


def test_ranked_search_reads_each_order_line_once(
    without_broadcasts, sample_dir, monkeypatch
):
    rows_read = without_broadcasts.sparkContext.accumulator(0)
    data_dir = sample_dir("sf0.01")

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    class RowCountingSnapshot(Snapshot):
        def lines(self, session):
            lines_df = super().lines(session)
            return (
                lines_df.mapInArrow(count_rows, lines_df.schema)
                if session is without_broadcasts
                else lines_df
            )

    monkeypatch.setattr(search, "Snapshot", RowCountingSnapshot)
    assert search.ranked_hits(without_broadcasts, data_dir).collect()
    assert rows_read.value == Snapshot(data_dir).lines(without_broadcasts).count()
