"""Compute exact token counts with a two-tier map-side lookup.

A text's token count is the sum over its pre-tokens. Frequent pre-tokens are looked up in a compact broadcast hash
table, and the rest are encoded and cached on the worker. Texts are never shuffled: to find the frequent
pre-tokens, each partition counts locally and emits only its top-k candidates.
"""

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm import bundles, pretokens
from tillstream.llm.arrays import argsort_by_leading_bits, row_sums, run_offsets
from tillstream.llm.documents import sanitised_text
from tillstream.llm.tasks import (
    Batches,
    make_sliced_udf,
    map_partitions,
    map_slices,
    iter_slices,
)
from tillstream.llm.vocabularies import MergeVocabulary

_TALLY_GROUPS = 1024


class LengthTable:
    """Open-addressing hash table of token counts for pre-tokens of up to 15 bytes, using 17 bytes per slot.

    Each key stores the full pre-token followed by its length, so lookups have no false positives.
    """

    def __init__(self, pieces: pa.Array, lengths: np.ndarray):
        num_slots = 1 << (2 * len(pieces)).bit_length()
        self._keys = np.zeros((num_slots, 2), np.uint64)
        self._lengths = np.zeros(num_slots, np.uint8)
        keys = pretokens.encode_keys(pieces)
        slots = pretokens.key_slots(keys, num_slots)
        pending = np.flatnonzero(pretokens.is_complete_key(keys))
        while len(pending):
            target_slots, first_idx = np.unique(slots[pending], return_index=True)
            first_idx = first_idx[self._lengths[target_slots] == 0]
            to_insert = pending[first_idx]
            pending = np.delete(pending, first_idx)
            self._keys[slots[to_insert]], self._lengths[slots[to_insert]] = (
                keys[to_insert],
                lengths[to_insert],
            )
            slots[pending] = (slots[pending] + 1) % num_slots

    def look_up(self, pieces: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        keys = pretokens.encode_keys(pieces)
        slots = pretokens.key_slots(keys, len(self._lengths))
        result = np.zeros(len(pieces), np.uint8)
        pending = np.arange(len(pieces))
        while len(pending):
            is_hit = pretokens.equal_keys(self._keys.take(slots, axis=0), keys)
            lengths = self._lengths.take(slots)
            result[pending] = lengths * is_hit
            collisions = np.flatnonzero(~is_hit & (lengths > 0))
            pending = pending[collisions]
            keys = keys.take(collisions, axis=0)
            slots = slots[collisions] + 1 & len(self._lengths) - 1
        return result.astype(np.int64)


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, *, table_entries: int = 250_000
) -> DataFrame:
    """Add ``n_tokens`` to ``docs``, matching the tokenizers library's counts for the JSON file ``tokenizer_path``.

    Special tokens in a text count as one token each, and none are added. Null and empty texts have zero tokens.
    The broadcast table holds ``table_entries`` frequent pre-tokens, found in one pass over all documents. This
    setting affects only performance, not the counts.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(MergeVocabulary(tokenizer_path))
    table = spark.sparkContext.broadcast(
        _frequent_lengths(docs, vocabulary, table_entries)
    )
    count_udf = make_sliced_udf(
        spark,
        lambda texts: _count_text_tokens(texts, vocabulary.value, table.value),
        "long",
    )
    return docs.withColumn("n_tokens", count_udf(sanitised_text()))


def _count_text_tokens(
    texts: pa.Array, vocabulary: MergeVocabulary, table: LengthTable
) -> pa.Array:
    segments = texts
    segment_offsets = np.arange(len(texts) + 1)
    if vocabulary.special_strings:
        split_texts = pc.split_pattern_regex(
            texts, "|".join(map(re.escape, vocabulary.special_strings))
        )
        segments = split_texts.values
        segment_offsets = split_texts.offsets.to_numpy()
    pieces, offsets = pretokens.split(segments)
    lengths = table.look_up(pieces)
    misses = np.flatnonzero(lengths == 0)
    lengths[misses] = vocabulary.lengths(pieces.take(misses))
    special_token_counts = np.diff(segment_offsets) - 1
    return pa.array(row_sums(lengths, offsets[segment_offsets]) + special_token_counts)


def _count_pretokens(texts: pa.Array) -> np.ndarray:
    """Return a (key, frequency) row for each distinct pre-token short enough for the lookup table.

    Pre-tokens are grouped by hash. At worst, a collision leaves one of them out of the table.
    """
    keys = pretokens.encode_keys(pretokens.split(texts)[0])
    order, hashes = argsort_by_leading_bits(pretokens.hash_keys(keys))
    offsets = run_offsets(hashes)
    key_counts = np.column_stack(
        (keys.take(order[offsets[:-1]], axis=0), np.diff(offsets).view(np.uint64))
    )
    return key_counts.compress(pretokens.is_complete_key(key_counts), axis=0)


def _added_up(partial_counts: list[np.ndarray]) -> np.ndarray:
    key_counts = np.concatenate(partial_counts)
    order, hashes = argsort_by_leading_bits(pretokens.hash_keys(key_counts))
    offsets = run_offsets(hashes)
    totals = key_counts.take(order[offsets[:-1]], axis=0)
    totals[:, 2] = row_sums(key_counts[:, 2][order], offsets)
    return totals


def _top_counts(key_counts: np.ndarray, entries: int) -> np.ndarray:
    """Return the top ``entries`` rows by count, breaking ties by the key's leading bytes."""
    if len(key_counts) <= entries:
        return key_counts
    counts = key_counts[:, 2]
    threshold = np.sort(counts)[-entries - 1]
    above = np.flatnonzero(counts > threshold)
    tied = np.flatnonzero(counts == threshold)
    tied = tied[np.argsort(key_counts[:, 0][tied].byteswap())[: entries - len(above)]]
    return key_counts.take(np.concatenate((above, tied)), axis=0)


def _merge_top_counts(partial_counts: Iterable[np.ndarray], entries: int) -> np.ndarray:
    """Merge partial counts, periodically pruning to the top ``entries`` rows to bound memory use."""
    buffer = [np.zeros((0, 3), np.uint64)]
    for key_counts in partial_counts:
        buffer.append(key_counts)
        if sum(map(len, buffer)) > 2 * entries:
            buffer = [_top_counts(_added_up(buffer), entries)]
    return _top_counts(_added_up(buffer), entries)


def _frequent_lengths(
    docs: DataFrame, vocabulary: Broadcast, entries: int
) -> LengthTable:
    def get_group_ids(key_counts: np.ndarray) -> np.ndarray:
        return bundles.assign_hash_groups(
            pretokens.hash_keys(key_counts), _TALLY_GROUPS
        )

    def find_local_top_k(batches: Batches) -> Batches:
        top_k = _merge_top_counts(
            (_count_pretokens(batch["text"]) for batch in iter_slices(batches, "text")),
            entries,
        )
        top_k = top_k.take(
            argsort_by_leading_bits(pretokens.hash_keys(top_k))[0], axis=0
        )
        yield bundles.bundle_records(top_k, get_group_ids(top_k))

    def merge_candidates(batches: Batches) -> Batches:
        top_k = _merge_top_counts(map(bundles.records_in, batches), entries)
        # Hashing spreads the global top-k evenly across groups, so twice the expected share per group is enough.
        top_k = _top_counts(
            top_k,
            2 * (entries // _TALLY_GROUPS + 1) * len(np.unique(get_group_ids(top_k))),
        )
        yield pa.record_batch(
            {
                "piece": pretokens.decode_keys(top_k),
                "count": top_k[:, 2].astype(np.int64),
            }
        )

    def add_lengths(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.append_column(
            "length", pa.array(vocabulary.value.lengths(batch["piece"]), pa.int32())
        )

    candidates_df = map_partitions(
        docs.select(sanitised_text().alias("text")), find_local_top_k, bundles.SCHEMA
    ).repartition("group")
    counts_df = map_partitions(
        candidates_df, merge_candidates, "piece binary, count long"
    )
    frequent_df = (
        counts_df.orderBy(F.desc("count"), "piece").limit(entries).select("piece")
    )
    piece_lengths = map_slices(
        frequent_df, "piece", add_lengths, "piece binary, length int"
    ).toArrow()
    return LengthTable(
        piece_lengths["piece"].combine_chunks(), piece_lengths["length"].to_numpy()
    )
