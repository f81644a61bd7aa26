"""Test suffix sorting and repeated-substring removal against brute-force implementations."""

import hashlib
import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    edge_case_rows,
    random_prose,
    split_words,
)
from tillstream.llm import plans
from tillstream.llm.arrays import GOLDEN_GAMMA
from tillstream.llm.repeats import remove_repeats
from tillstream.llm.suffix_sort import suffix_array
from tillstream.sources.tables import table_path


def brute_force_repeats(texts, window):
    """Yield the removed byte spans and the retained chunks of each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + window])
        for data in encoded
        for i in range(len(data) - window + 1)
    )
    for data in encoded:
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - window + 1):
            if counts[hash(data[i : i + window])] > 1:
                removed_mask[i : i + window] = True
        spans, chunks, start = [], [], 0
        for is_removed, run in groupby(removed_mask.tolist()):
            end = start + len(list(run))
            spans, chunks = (
                (spans + [(start, end)], chunks)
                if is_removed
                else (spans, chunks + [data[start:end]])
            )
            start = end
        yield spans, chunks


def assert_matches_brute_force(spark, rows, window, **options):
    expected = []
    for (doc_id, text, _), (spans, chunks) in zip(
        rows, brute_force_repeats([row[1] for row in rows], window)
    ):
        remaining_text = (
            "".join(chunk.decode(errors="ignore") for chunk in chunks)
            if spans
            else text
        )
        expected.append(
            (
                doc_id,
                remaining_text,
                spans,
                sum(end - start for start, end in spans),
                b"".join(chunks),
            )
        )
    result = remove_repeats(documents(spark, rows), window, **options).collect()
    actual = [
        (
            row.doc_id,
            row.text,
            list(map(tuple, row.spans)),
            row.n_removed,
            row.kept_bytes,
        )
        for row in result
    ]
    assert_same_rows(actual, expected)
    assert_extra_columns_preserved(result, "spans")


def brute_force_word_repeats(texts, window):
    """Yield the maximal word spans covered by repeated n-grams in each text."""
    words_per_text = [split_words(text) for text in texts]
    ngrams_per_text = [
        [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_per_text
    ]
    counts = Counter(ngram for ngrams in ngrams_per_text for ngram in ngrams)
    for ngrams in ngrams_per_text:
        spans = []
        for i, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                start = spans.pop()[0] if spans and i <= spans[-1][1] else i
                spans.append((start, i + window))
        yield spans


def assert_words_match_brute_force(spark, rows, window, **options):
    expected, texts = [], [row[1] for row in rows]
    for row, spans, (_, chunks) in zip(
        rows, brute_force_word_repeats(texts, window), brute_force_repeats(texts, 400)
    ):
        remaining_text = row[1] and "".join(
            chunk.decode(errors="ignore") for chunk in chunks
        )
        expected.append(
            (row[0], remaining_text, spans, sum(end - start for start, end in spans))
        )
    result = remove_repeats(
        documents(spark, rows), passage_words=window, **options
    ).collect()
    actual = [
        (row.doc_id, row.text, list(map(tuple, row.word_spans)), row.n_passage_words)
        for row in result
    ]
    assert_same_rows(actual, expected)
    assert_extra_columns_preserved(result, "spans")


def assert_suffixes_sorted(text: bytes, starts, ends, group_offsets, base):
    order, lcp = suffix_array(
        np.frombuffer(text, np.uint8),
        *map(np.array, (starts, ends, group_offsets)),
        base,
    )
    suffixes = [text[start:end] for start, end in zip(starts, ends)]
    for lo, hi in zip(group_offsets, group_offsets[1:]):
        expected = sorted(suffixes[lo:hi])
        assert sorted(order[lo:hi]) == list(range(lo, hi))
        assert [suffixes[i] for i in order[lo:hi]] == expected
        assert list(lcp[lo:hi]) == [-1] + [
            len(commonprefix(pair)) for pair in zip(expected, expected[1:])
        ]


# With hash base 1, all anagrams collide.
@pytest.mark.parametrize("base", [GOLDEN_GAMMA, 1])
@pytest.mark.parametrize("seed", range(5))
def test_suffix_sort_is_exact_despite_hash_collisions(seed, base):
    rng = random.Random(seed)
    starts = [rng.randrange(400) for _ in range(300)]
    ends = [min(400, start + rng.randint(0, 40)) for start in starts]
    assert_suffixes_sorted(
        bytes(rng.choices(b"\0\0\0a\xff", k=400)),
        starts,
        ends,
        [0, 1, 3, 6, 70, 199, 300],
        base,
    )


def test_suffix_sort_handles_thue_morse_hash_collisions():
    thue_morse = bytes(98 - i.bit_count() % 2 for i in range(4096))
    assert_suffixes_sorted(thue_morse, [0, 2048], [2048, 4096], [0, 2], GOLDEN_GAMMA)


def test_removes_repeated_substrings(spark):
    rows = [
        (1, "xxabcdyy", "a"),
        (2, "abcd-abc", "a"),
        (3, "zzzzz", "a"),
        (4, "qqqq", "a"),
        (5, "yyab", "a"),
    ]
    result = remove_repeats(documents(spark, rows), 4).select(
        "doc_id", "text", "n_removed"
    )
    assert sorted(result.collect()) == [
        (1, "xxyy", 4),
        (2, "-abc", 4),
        (3, "", 5),
        (4, "qqqq", 0),
        (5, "yyab", 0),
    ]


@pytest.mark.parametrize("window, letters", [(1, "ab"), (13, "aé"), (30, "aaaaaaaa中")])
def test_dense_repeats_in_oversized_buckets(spark, window, letters):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices(letters, k=rng.randint(0, 70))), "a")
        for doc_id in range(60)
    ]
    assert_matches_brute_force(
        spark, rows + rows[:3] + [(99, "xyz", "a")], window, bucket_segments=24
    )


def test_repeated_passage_in_varied_contexts_and_edge_cases(spark):
    rng = random.Random(5)
    passage = random_prose(rng, 120)
    rows = edge_case_rows()
    for doc_id in range(150):
        start = rng.choice([0, 0, rng.randrange(300)])
        end = rng.choice([None, None, rng.randrange(350, 700)])
        rows.append(
            (
                doc_id,
                random_prose(rng, rng.randrange(80))
                + passage[start:end]
                + random_prose(rng, rng.randrange(80)),
                "a",
            )
        )
    for size in (399, 400, 401):
        shared_text = "".join(rng.choices("abcdefgh", k=size))
        rows += [(size, f"1{shared_text}2", "a"), (-size, f"3{shared_text}4", "b")]
    assert_matches_brute_force(
        spark,
        rows + [(500, "la " * 700 + random_prose(rng, 90), "a")],
        400,
        bucket_segments=16,
    )


def test_empty_table(spark):
    assert_matches_brute_force(spark, [], 400)


def test_report_matches_brute_force_on_sample_corpus(spark, corpus_dir, sample_texts):
    expected = []
    word_spans = dict(
        zip(sample_texts, brute_force_word_repeats(sample_texts.values(), 51))
    )
    for (doc_id, text), (spans, chunks) in zip(
        sample_texts.items(), brute_force_repeats(sample_texts.values(), 400)
    ):
        n_bytes = len(text.encode())
        kept_bytes = b"".join(chunks)
        n_words = sum(end - start for start, end in word_spans[doc_id])
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
                n_words,
            )
        )
    assert_same_rows(plans.repeated_passages(spark, corpus_dir).collect(), expected)


def test_report_counts_passages_over_fifty_words_below_removal_threshold(
    spark, tmp_path
):
    long_passage = [f"a{i}" for i in range(51)]
    short_passage = [f"b{i}" for i in range(50)]
    texts = [
        " ".join(["x", *long_passage]),
        "\n".join([*long_passage, "y"]),
        " ".join(["x", *short_passage]),
        " ".join([*short_passage, "y"]),
        None,
    ]
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    documents(spark, rows).write.parquet(table_path(str(tmp_path), "documents"))
    report_df = plans.repeated_passages(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "n_passage_words"
    )
    assert sorted(report_df.collect()) == [
        (0, 0, 51),
        (1, 0, 51),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 0),
    ]


@pytest.mark.parametrize("window", [1, 11])
def test_dense_word_repeats_in_oversized_buckets(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices(["a", "中é" * 4], k=rng.randint(0, 40))), "a")
        for doc_id in range(60)
    ]
    assert_words_match_brute_force(
        spark, rows + rows[:3] + [(99, "x a y", "a")], window, bucket_segments=24
    )


def test_word_repeats_in_varied_contexts_and_edge_cases(spark):
    rng = random.Random(6)
    passage = split_words(random_prose(rng, 70))
    rows = edge_case_rows()
    for doc_id in range(150):
        shared_text = rng.choice([" ", "\n", " \t"]).join(
            passage[rng.randrange(15) : rng.randint(55, 70)]
        )
        rows.append(
            (
                doc_id,
                f"{random_prose(rng, rng.randrange(80))} {shared_text} {random_prose(rng, rng.randrange(80))}",
                "a",
            )
        )
    assert_words_match_brute_force(
        spark,
        rows + [(500, "la " * 60 + random_prose(rng, 90), "a")],
        51,
        bucket_segments=16,
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", "a")]])
def test_table_without_words_has_no_word_spans(spark, rows):
    assert_words_match_brute_force(spark, rows, 51)
