"""Tests for record bundling and the shuffle volume of the operators that use it."""

import uuid
from collections import Counter

import numpy as np
import pyarrow as pa

from tillstream.llm.arrays import group_duplicate_hashes
from tillstream.llm.bundles import map_with_duplicate_flags
from tillstream.llm.near_duplicates import with_duplicate_classes
from tillstream.llm.token_counts import with_token_counts


def measure_shuffle(spark, action) -> tuple[int, int]:
    """Run ``action`` and return its total shuffle write as (records, bytes)."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
    return sum(stage.shuffleWriteRecords() for stage in stages), sum(
        stage.shuffleWriteBytes() for stage in stages
    )


def test_distinguishes_hashes_differing_only_in_low_bits():
    indices, offsets = group_duplicate_hashes(
        np.array([5, 4, 2**64 - 1, 5, 6, 2**64 - 2, 4, 5], np.uint64)
    )
    assert (indices.tolist(), offsets.tolist()) == ([1, 6, 0, 3, 7], [0, 2, 5])


def test_flags_duplicates_across_partitions_without_hot_key_skew(spark):
    def to_numpy_columns(batches):
        return ([column.to_numpy() for column in batch.columns] for batch in batches)

    def build_flagged_batch(records, is_repeated):
        columns = {
            "hash": records[:, 0],
            "id": records[:, 1],
            "negated": records[:, 2],
            "is_repeated": is_repeated,
        }
        return pa.record_batch(columns | {"lot": np.full(len(records), len(records))})

    # 200,000 rows share one hot hash and 4,000 have paired or unique hashes, spread across all partitions.
    key_expr = "CASE WHEN id < 200000 THEN -1 ELSE id % 3000 END"
    df = (
        spark.range(204_000)
        .repartition(10)
        .selectExpr(f"xxhash64({key_expr}) AS hash", "id", "-id AS negated")
    )
    schema = "hash long, id long, negated long, is_repeated boolean, lot long"
    result = (
        map_with_duplicate_flags(
            df, to_numpy_columns, build_flagged_batch, schema, 204_000
        )
        .toArrow()
        .sort_by("id")
        .to_pydict()
    )
    expected = df.toArrow().sort_by("id").to_pydict()
    hash_counts = Counter(expected["hash"])
    assert max(result.pop("lot")) < 100_000
    assert result == expected | {
        "is_repeated": [hash_counts[value] > 1 for value in expected["hash"]]
    }


def test_near_dedup_avoids_shuffling_unrelated_texts_and_per_band_rows(spark):
    # Synthetic texts of 300 words, each 32 hexadecimal digits long.
    text_expr = "array_join(transform(sequence(1, 300), word -> md5(concat(id, ' ', word))), ' ') AS text"
    docs = spark.range(2000, numPartitions=2).selectExpr("id AS doc_id", text_expr)

    def classify():
        assert (
            with_duplicate_classes(docs)
            .filter("class_id = doc_id AND class_size = 1")
            .count()
            == 2000
        )

    shuffle_records, shuffle_bytes = measure_shuffle(spark, classify)
    assert shuffle_records < 2000 * 16
    assert shuffle_bytes < 2000 * 300 * 32 / 4


def test_building_length_table_shuffles_far_fewer_rows_than_candidates(
    spark, tokenizer_path
):
    docs = spark.range(160_000, numPartitions=8).selectExpr("string(id) AS text")
    shuffle_records, _ = measure_shuffle(
        spark, lambda: with_token_counts(docs, tokenizer_path, table_entries=20_000)
    )
    assert shuffle_records < 160_000 / 2
