"""Tests of DartMinHash's theoretical properties, and of duplicate classes against an all-pairs comparison."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    random_edge_case_text,
    documents,
    edge_case_rows,
    random_prose,
    split_words,
)
from tillstream.llm import darts, plans
from tillstream.llm.arrays import derive_hashes, mix64, uniform
from tillstream.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    with_duplicate_classes,
)
from tillstream.llm.words import hash_words


def compute_set_signatures(*weighted_sets, coordinates):
    set_indices, elements = np.nonzero(weighted_sets)
    weights = np.array(weighted_sets)[set_indices, elements]
    return darts.compute_signatures(
        set_indices, mix64(elements.astype(np.uint64)), weights, coordinates
    )


@pytest.mark.parametrize("elements", [2, 40, 60_000])
def test_signature_match_rate_approximates_weighted_jaccard_similarity(elements):
    first, second = np.random.default_rng(elements).uniform(0, 3, (2, elements))
    left, right = compute_set_signatures(first, second, coordinates=4000)
    similarity = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    assert (left == right).mean() == pytest.approx(similarity, abs=0.03)


def test_signature_is_independent_of_other_sets_in_batch():
    sets = np.random.default_rng(0).integers(0, 4, (60, 30))
    assert np.array_equal(
        compute_set_signatures(*sets, coordinates=64),
        [compute_set_signatures(weights, coordinates=64)[0] for weights in sets],
    )


def test_each_coordinate_keeps_lowest_rank_dart_within_weights():
    weights, hits = [1, 2.5, 0.3], []
    poisson_cdf = np.cumsum(
        [math.exp(-1) / math.factorial(count) for count in range(18)]
    )
    for element, column, row in np.ndindex(3, 3, 80):
        region = derive_hashes(
            derive_hashes(mix64(np.array([element], np.uint64)), column), row
        )
        for dart_index in range(poisson_cdf.searchsorted(uniform(region)[0])):
            dart = derive_hashes(region, dart_index)
            if column + uniform(derive_hashes(dart, 0))[0] < weights[element]:
                hits.append((row + uniform(dart)[0], int(dart[0])))
    min_rank_darts = {
        (dart & 0xFFFFFFFF) * 32 >> 32: dart for _, dart in sorted(hits, reverse=True)
    }
    assert compute_set_signatures(weights, coordinates=32)[0].tolist() == [
        min_rank_darts[i] for i in range(32)
    ]


def test_peak_memory_for_short_texts_is_proportional_to_signature_size():
    texts = pa.array(map(str, range(2000)))
    config = SimilarityConfig()
    tracemalloc.start()
    try:
        config.buckets(texts)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        peak < 8 * len(texts) * config.bands * config.band_rows * np.uint64().itemsize
    )


def test_word_hashes_match_iff_words_are_equal():
    # Synthetic texts whose words differ only in length, in a byte near the end or in the order of their fragments.
    rng = random.Random(5)
    fragments = ["a" * 8, "b" * 8, "\0" * 8, "a", "\0", "é", *" \x08\t\r\x0e"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(2000)]
    texts += [random_edge_case_text(rng, 30) for _ in range(100)]
    hashes, offsets = hash_words(pa.array(["sliced off", *texts])[1:])
    words = [word for text in texts for word in split_words(text)]
    assert np.diff(offsets).tolist() == [len(split_words(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def brute_force_duplicate_classes(rows):
    """Return (doc_id, class_id, class_size) for each row, using exact weighted Jaccard similarity."""
    shingles, inverted_index = [], defaultdict(list)
    for i, (_, text, *_) in enumerate(rows):
        words = split_words((text or "").lower())
        shingles.append(
            Counter(
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, 1))
            )
        )
        for shingle in shingles[-1]:
            inverted_index[shingle].append(i)
    classes = [{i} for i in range(len(rows))]
    for left, right in {
        pair
        for group in set(map(tuple, inverted_index.values()))
        for pair in combinations(group, 2)
    }:
        overlap = sum(
            min(shingles[left][key], shingles[right][key])
            for key in shingles[left].keys() & shingles[right]
        )
        if 5 * overlap >= 4 * (
            shingles[left].total() + shingles[right].total() - overlap
        ):
            merged = classes[left] | classes[right]
            for i in merged:
                classes[i] = merged
    member_ids = [
        [rows[i][0] for i in members if rows[i][0] is not None] for members in classes
    ]
    return [
        (row[0], min(doc_ids, default=None), len(members))
        for row, doc_ids, members in zip(rows, member_ids, classes)
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Return near-threshold variants, a chain of edits, exact duplicates and unrelated texts sharing a passage."""
    rng = random.Random(11)
    base_text = random_prose(rng, 150)
    passage = random_prose(rng, 80)
    chain = [random_prose(rng, 120)]
    variants = [apply_random_edits(rng, base_text, 3) for _ in range(12)]
    texts = [
        apply_random_edits(rng, rng.choice(variants), rng.randint(0, 3))
        for _ in range(90)
    ]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts += (
        chain
        + [random_prose(rng, 60)] * 30
        + [f"{passage} {random_prose(rng, rng.randint(5, 40))}" for _ in range(60)]
    )
    # The first two have a similarity of exactly 0.8; the last two have the same shingles with different counts.
    texts += [
        "a b c d e f g h",
        "A b c d e f g\nh i",
        "two words",
        "Two  words",
        "la " * 20,
        "la " * 50,
    ]
    rng.shuffle(texts)
    return [(doc_id, text, "a") for doc_id, text in enumerate(texts)] + edge_case_rows()


@pytest.mark.parametrize("block_bytes", [40_000, SimilarityConfig.block_bytes])
def test_classes_match_connected_components_of_similar_pairs(spark, rows, block_bytes):
    result = with_duplicate_classes(
        documents(spark, rows), SimilarityConfig(block_bytes=block_bytes)
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.class_id, row.class_size) for row in result],
        brute_force_duplicate_classes(rows),
    )
    assert all(row.doc_id == row.class_id for row in result if row.is_representative)
    assert_extra_columns_preserved(result, "class_id")


def test_keeps_one_row_per_duplicate_class(spark):
    rows = edge_case_rows()
    deduplicated = drop_near_duplicates(
        documents(spark, rows + [(1, rows[2][1] + " more", "c")])
    ).collect()
    expected = [rows[0], rows[3], *rows[6:11], (1, rows[2][1] + " more", "c")]
    assert_same_rows([row[:3] for row in deduplicated], expected)
    assert_extra_columns_preserved(deduplicated)


def test_handles_empty_input(spark):
    assert with_duplicate_classes(documents(spark, [])).collect() == []


def test_sample_corpus_classes_match_brute_force(spark, corpus_dir, sample_texts):
    expected = [
        (*row, row[0] == row[1])
        for row in brute_force_duplicate_classes(list(sample_texts.items()))
    ]
    assert_same_rows(plans.duplicate_classes(spark, corpus_dir).collect(), expected)
