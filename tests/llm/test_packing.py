"""Tests of best-fit packing against a linear scan over all bins."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import documents, edge_case_rows, random_prose
from tillstream.llm import plans
from tillstream.llm.packing import best_fit, pack, pack_documents

ITEM_SCHEMA = "doc_id long, n_tokens long, source string, cluster long"


def reference_best_fit(sizes, sources, clusters, capacity):
    bins, placements = [], []
    for size, source, cluster in zip(sizes, sources, clusters):
        labels = {
            (kind, label)
            for kind, label in enumerate((source, cluster))
            if label is not None
        }
        candidates = [
            bin_ for bin_ in bins if bin_[1] + size <= capacity and not bin_[2] & labels
        ]
        bin_id, used, bin_labels = max(
            candidates, key=lambda bin_: bin_[1], default=(len(bins), 0, set())
        )
        bins = [bin_ for bin_ in bins if bin_[0] != bin_id] + [
            (bin_id, used + size, bin_labels | labels)
        ]
        placements.append((bin_id, used))
    return placements


@pytest.mark.parametrize("seed", range(20))
def test_successor_search_finds_tightest_compatible_bin(seed):
    rng = random.Random(seed)
    sizes = [rng.randint(1, 24) for _ in range(300)]
    sources = rng.choices([*"aaaabbcde", None], k=300)
    clusters = rng.choices([0] * 20 + [None, *range(40)], k=300)
    assert best_fit(sizes, sources, clusters, 24) == reference_best_fit(
        sizes, sources, clusters, 24
    )


def test_conflicting_chunk_falls_back_to_next_tightest_bin(spark):
    items = [
        (1, 18, "a", 1),
        (2, 7, "b", 2),
        (3, 6, "c", 3),
        (4, 2, "a", 2),
        (5, 2, "d", 5),
        (6, 0, "a", 6),
    ]
    packed_df = pack(spark.createDataFrame(items, ITEM_SCHEMA), 10).select(
        "doc_id", "token_start", "bin_id", "bin_offset"
    )
    expected = [
        (1, 0, 0, 0),
        (1, 10, 1, 0),
        (2, 0, 2, 0),
        (3, 0, 3, 0),
        (4, 0, 3, 6),
        (5, 0, 1, 8),
        (6, 0, None, None),
    ]
    assert sorted(packed_df.collect()) == expected


def assert_valid_packing(packed, capacity) -> float:
    """Validate bin offsets, capacity and label uniqueness, and return the fraction of total capacity used."""
    bins = defaultdict(list)
    for chunk in packed:
        assert (chunk.bin_id is None) == (chunk.n_tokens == 0)
        if chunk.n_tokens:
            bins[chunk.bin_id].append(chunk)
    for chunks in bins.values():
        end = 0
        for chunk in sorted(chunks, key=lambda chunk: chunk.bin_offset):
            assert chunk.bin_offset == end
            end += chunk.n_tokens
        assert end <= capacity
        for column in ("source", "cluster"):
            labels = [chunk[column] for chunk in chunks if chunk[column] is not None]
            assert len(labels) == len(set(labels))
    return sum(chunk.n_tokens for chunk in packed) / (capacity * len(bins))


def test_sharded_packing_assigns_each_token_once_regardless_of_partitioning(spark):
    rng = random.Random(1)
    items = [
        (
            n,
            rng.randint(1, 150),
            rng.choice([*"aaabcdef", None]),
            rng.choice([None, n % 40]),
        )
        for n in range(900)
    ]
    items += [(1, 5, "a", None)] * 700 + [
        (None, 9, None, None),
        (2, None, "a", 1),
        (3, -4, "a", 1),
        (4, 9999, "b", 2),
    ]
    items_df = spark.createDataFrame(items, ITEM_SCHEMA)
    packed, repacked = (
        pack(items_df.repartition(n_partitions), 64, shard_pieces=400).collect()
        for n_partitions in (1, 5)
    )
    assert Counter(packed) == Counter(repacked)
    assert_valid_packing(packed, 64)
    token_counts = Counter(
        (chunk.doc_id, chunk.token_start + i)
        for chunk in packed
        for i in range(chunk.n_tokens)
    )
    assert token_counts == Counter(
        (doc_id, i) for doc_id, n_tokens, _, _ in items for i in range(n_tokens or 0)
    )


def test_handles_edge_cases_and_empty_input(spark, tokenizer_path):
    packed = pack_documents(
        documents(spark, edge_case_rows()), tokenizer_path
    ).collect()
    assert_valid_packing(packed, 2048)
    assert Counter(chunk.doc_id for chunk in packed if chunk.piece == 0) == Counter(
        row[0] for row in edge_case_rows()
    )
    assert pack_documents(documents(spark, []), tokenizer_path).collect() == []


def test_near_duplicates_from_different_sources_never_share_a_bin(spark, tmp_path):
    # Synthetic texts: two near-duplicate clusters, one with null ids, and an unrelated document that reuses an id.
    first, second, unrelated = (
        random_prose(random.Random(seed), 80) for seed in range(3)
    )
    rows = [(n, f"{first} ending{n}", f"a{n}") for n in range(3)] + [
        (0, unrelated, "c0")
    ]
    rows += [(None, f"{second} ending{n % 2}", f"b{n}") for n in range(3)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    packed = plans.packed_sequences(spark, str(tmp_path)).collect()
    assert_valid_packing(packed, 2048)
    assert Counter((chunk.doc_id, chunk.source) for chunk in packed) == Counter(
        (row[0], row[2]) for row in rows
    )
    assert len({(chunk.source[0], chunk.bin_id) for chunk in packed}) == len(rows)
    assert (
        len({chunk.cluster for chunk in packed})
        == len({chunk.bin_id for chunk in packed})
        == 3
    )


def test_sample_corpus_packs_densely(spark, corpus_dir):
    assert (
        assert_valid_packing(plans.packed_sequences(spark, corpus_dir).collect(), 2048)
        > 0.99
    )
