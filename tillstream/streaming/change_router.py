"""Route the database change data capture (CDC) stream to dimension tables and fact topics."""

import time
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.keys import MIN_CHANGE_TIME
from tillstream.functions.payloads import payload_digest
from tillstream.operators import changes
from tillstream.runtime import cached, run_concurrently
from tillstream.sinks.dimensions import DimensionStore
from tillstream.sinks.journals import IdempotentAppendTable, quarantine
from tillstream.sinks.tables import collect_partition_values
from tillstream.sinks.topics import Publisher
from tillstream.streaming.job import StreamJob

CHANGE_TOPIC = "ODS_BASE_DB_C"
DATABASE = "shop"

# Load numbers are based on seconds since 2020, so they increase even when the topic cannot be read back.
_SNAPSHOT_EPOCH_SECONDS = 1_577_836_800


def change_quarantine(path: str) -> IdempotentAppendTable:
    return quarantine(path, changes.REJECT_DETAILS_SCHEMA)


@dataclass(frozen=True)
class ChangeRouterJob(StreamJob):
    """Merges dimension changes into the store and publishes fact changes by table and operation.

    Changes to other tables are dropped, and undeliverable records are quarantined.
    """

    dimensions: DimensionStore
    facts: Publisher
    rejects: str
    dimension_tables: Sequence[str] = changes.DIMENSION_TABLES
    fact_tables: Sequence[str] = changes.FACT_TABLES

    def process(self, batch: DataFrame, batch_id: int) -> None:
        source_table = F.col("source_table")
        parsed = changes.with_reject_reason(
            changes.parse_envelopes(batch), self.dimension_tables, self.fact_tables
        )
        with cached(parsed) as envelopes:
            change_rows = changes.explode_changes(envelopes)
            changed_tables = collect_partition_values(
                envelopes.filter(source_table.isin(*self.dimension_tables)),
                "source_table",
            )
            run_concurrently(
                batch.sparkSession,
                partial(
                    self.facts.publish,
                    changes.build_fact_messages(change_rows, self.fact_tables),
                ),
                partial(
                    change_quarantine(self.rejects).add,
                    envelopes.filter(F.col("reason").isNotNull()),
                ),
                *(
                    partial(
                        self.dimensions.apply,
                        table,
                        change_rows.filter(source_table == table),
                    )
                    for table in changed_tables
                ),
            )

    def settle(self, spark: SparkSession) -> None:
        run_concurrently(
            spark,
            *(
                partial(self.dimensions.fold, spark, table)
                for table in self.dimension_tables
            ),
        )


def publish_snapshot(
    tables: Mapping[str, DataFrame],
    publisher: Publisher,
    topic: str = CHANGE_TOPIC,
    database: str = DATABASE,
    snapshot_time: str = MIN_CHANGE_TIME,
    max_rows: int = changes.MAX_ENVELOPE_ROWS,
) -> None:
    """Publish full tables to the change topic as inserts, so that they load like any other change.

    The envelopes use ``snapshot_time`` as their arrival time. The default precedes every live change, so a snapshot
    never overwrites one; pass the actual snapshot time to supersede earlier changes. Among loads with the same
    ``snapshot_time``, the latest takes precedence. Unchanged tables are not republished to a folder topic.
    """
    messages = []
    with ExitStack() as stack:
        for table_index, (table, df) in enumerate(tables.items()):
            envelopes = stack.enter_context(
                cached(
                    changes.build_snapshot_envelopes(
                        df, table, database, max_rows=max_rows
                    )
                )
            )
            previous_loads = changes.with_load_numbers(
                publisher.published(
                    df.sparkSession, topic, (snapshot_time, snapshot_time)
                )
            )
            load_no = _resolve_load_number(
                envelopes, previous_loads, table, table_index
            )
            messages.append(
                changes.build_envelope_messages(
                    envelopes, topic, snapshot_time, load_no
                )
            )
        publisher.publish(reduce(DataFrame.union, messages))


def _resolve_load_number(
    envelopes: DataFrame, previous_loads: DataFrame, table: str, table_index: int
) -> int:
    """Reuse the table's last load number if all it published is in ``envelopes``; otherwise return a new number."""
    table_load_no, max_load_no = previous_loads.agg(
        F.max(F.when(F.col("msg_key") == table, F.col("load_no"))), F.max("load_no")
    ).first()
    if table_load_no is not None:
        last_load = previous_loads.filter(F.col("load_no") == table_load_no)
        previous_digests, current_digests = (
            df.select("envelope_no", payload_digest("payload"))
            for df in (last_load, envelopes)
        )
        if previous_digests.subtract(current_digests).isEmpty():
            return table_load_no
    return (
        max(int(time.time()) - _SNAPSHOT_EPOCH_SECONDS, max_load_no or 0)
        + 1
        + table_index
    )
