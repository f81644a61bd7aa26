"""Test pre-tokenization, token counts and BPE against the reference tokenizer libraries."""

import hashlib
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    SPLIT_PATTERN,
    assert_extra_columns_preserved,
    random_edge_case_text,
    documents,
    load_reference_encoding,
    edge_case_rows,
)
from tillstream.llm import bpe, plans, pretokens, token_counts
from tillstream.llm.__main__ import main
from tillstream.llm.merges import LengthCache
from tillstream.llm.token_counts import LengthTable, with_token_counts
from tillstream.llm.vocabularies import MergeVocabulary, vocabulary_path


def random_edge_case_rows(count: int, max_length: int) -> list[tuple]:
    rng = random.Random(count)
    return [
        (doc_id, random_edge_case_text(rng, rng.randint(0, max_length)), "a")
        for doc_id in range(count)
    ]


def test_pretokens_match_reference_regex_split():
    texts = [text for _, text, _ in random_edge_case_rows(5000, 12)]
    texts.append(
        "a".join(
            chr(code_point)
            for code_point in range(0, 0x40000, 3)
            if not 0xD800 <= code_point < 0xE000
        )
    )
    pieces, offsets = pretokens.split(pa.array(texts))
    splitter = Split(Regex(SPLIT_PATTERN), "isolated")
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert pieces[start:end].to_pylist() == [
            match.encode() for match, _ in splitter.pre_tokenize_str(text)
        ]


def test_length_table_has_no_false_positives():
    keys = [str(i).encode() for i in range(3000)] + [b"a", b"a\0", b"x" * 15, b"y" * 16]
    table = LengthTable(pa.array(keys), np.arange(len(keys)) % 7 + 1)
    assert list(table.look_up(pa.array(keys))) == [
        i % 7 + 1 for i in range(len(keys) - 1)
    ] + [0]
    assert not table.look_up(
        pa.array([b"3000", b"a\0\0", b"x" * 16, b"x" * 300, b"x" * 14])
    ).any()


MODEL_OVERRIDES = {
    "none": lambda model: {},
    "merges as lines": lambda model: {
        "merges": ["#version: 0.2", *map(" ".join, model["merges"])]
    },
    "ranks reversed": lambda model: {"merges": model["merges"][::-1]},
    "no merges": lambda model: {"merges": []},
    "pairs ranked twice": lambda model: {
        "merges": model["merges"] + model["merges"][:20]
    },
    "whole words first": lambda model: {
        "merges": model["merges"][:20],
        "ignore_merges": True,
    },
}


@pytest.mark.parametrize("change", MODEL_OVERRIDES)
def test_pretoken_merges_match_reference(tokenizer_path, tmp_path, change):
    config = json.loads(Path(tokenizer_path).read_bytes())
    path = tmp_path / "changed.json"
    config["model"] |= MODEL_OVERRIDES[change](config["model"])
    path.write_text(json.dumps(config))
    # Synthetic texts: single-character runs, whose pairs tie on rank, and words on either side of the 15-byte limit.
    rng = random.Random(3)
    texts = [character * size for character in "a-0 \0é" for size in range(1, 20)]
    texts += [
        "".join(rng.choices("theaonin é", k=rng.randint(1, 40))) for _ in range(3000)
    ]
    pieces, _ = pretokens.split(pa.array(texts))
    expected = list(
        map(
            len,
            Tokenizer.from_file(str(path)).encode_batch(
                pieces.cast(pa.string()).to_pylist()
            ),
        )
    )
    vocabulary = MergeVocabulary(str(path))
    assert [list(vocabulary.lengths(pieces)) for _ in range(2)] == [expected, expected]


def test_cache_evicts_least_recently_used_entry():
    cache_misses = []

    def compute_lengths(keys):
        pieces = pretokens.decode_keys(keys).to_pylist()
        cache_misses.extend(pieces)
        return list(map(len, pieces))

    cache = LengthCache(compute_lengths, entries=2)
    for piece in (b"a", b"bb", b"a", b"ccc", b"a", b"a", b"bb"):
        assert cache.lengths(pretokens.encode_keys(pa.array([piece]))).tolist() == [
            len(piece)
        ]
    assert cache_misses == [b"a", b"bb", b"ccc", b"bb"]


@pytest.mark.parametrize("table_entries", [0, 40, 100_000])
def test_token_counts_match_reference_for_any_length_table_size(
    spark, tokenizer_path, table_entries
):
    rows = random_edge_case_rows(300, 60) + edge_case_rows()
    reference = Tokenizer.from_file(tokenizer_path)
    result = with_token_counts(
        documents(spark, rows), tokenizer_path, table_entries=table_entries
    ).collect()
    expected = [
        (doc_id, len(reference.encode(text or "", add_special_tokens=False)))
        for doc_id, text, _ in rows
    ]
    assert_same_rows([(row.doc_id, row.n_tokens) for row in result], expected)
    assert_extra_columns_preserved(result, "n_tokens")


def capture_length_table(docs, tokenizer_path, monkeypatch, **options) -> LengthTable:
    tables = []
    build_table = token_counts._frequent_lengths

    def spy(*args):
        tables.append(build_table(*args))
        return tables[-1]

    monkeypatch.setattr(token_counts, "_frequent_lengths", spy)
    with_token_counts(docs, tokenizer_path, **options)
    return tables[0]


def test_length_table_is_built_from_all_documents(spark, tokenizer_path, monkeypatch):
    docs = spark.range(20_000, numPartitions=4).selectExpr("string(id) AS text")
    table = capture_length_table(docs, tokenizer_path, monkeypatch)
    assert table.look_up(pa.array([str(i).encode() for i in range(20_000)])).all()


def test_top_pretoken_counts_are_summed_across_partitions(
    spark, tokenizer_path, monkeypatch
):
    docs = spark.range(4, numPartitions=4).selectExpr(
        "concat(repeat(concat(' ', id), 3), ' all all') AS text"
    )
    table = capture_length_table(docs, tokenizer_path, monkeypatch, table_entries=2)
    assert list(table.look_up(pa.array([b" all", b" 0", b" 1", b" 2", b" 3"])) > 0) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_token_count_report_is_exact_without_shuffle(
    spark, corpus_dir, sample_texts, tokenizer_path
):
    counts = map(
        len,
        Tokenizer.from_file(tokenizer_path).encode_batch(list(sample_texts.values())),
    )
    expected = [
        (doc_id, len(text.encode()), n, n > 512)
        for (doc_id, text), n in zip(sample_texts.items(), counts)
    ]
    report_df = plans.token_counts(spark, corpus_dir)
    assert_same_rows(report_df.collect(), expected)
    assert "Exchange" not in report_df._jdf.queryExecution().executedPlan().toString()


def test_report_runs_from_cli(spark, corpus_dir, sample_texts, tmp_path):
    main(
        f"token_counts --data {corpus_dir} --limit 0 --output {tmp_path}/counts".split(),
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/counts").filter("over_limit").count() == len(
        sample_texts
    )


def test_rejects_unsupported_pretokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        MergeVocabulary(vocabulary_path("word_bpe_49k.json"))


def assert_round_trip(spark, rows, ranks_path, **chunk_options):
    reference = load_reference_encoding(ranks_path)
    result = bpe.decode(
        bpe.encode(documents(spark, rows), ranks_path, **chunk_options), ranks_path
    ).collect()
    expected = [
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text, _ in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.ids, bytes(row.decoded)) for row in result], expected
    )


def test_edge_cases_match_reference_and_round_trip(spark, ranks_path):
    rows = edge_case_rows()
    assert_round_trip(
        spark, rows + [row for row in rows if len(row[1] or "") > 30_000], ranks_path
    )


@pytest.mark.parametrize(
    "chunk_chars, overlap_chars", [(1, 0), (2, 5), (5, 1), (7, 3), (16, 8)]
)
def test_chunk_boundaries_do_not_affect_encoding(
    spark, ranks_path, chunk_chars, overlap_chars
):
    long_pretoken_rows = [
        (-1, "ab" * 50 + " " * 40 + "\n" * 30 + "'re" * 9 + "7" * 33, "a")
    ] * 2
    rows = random_edge_case_rows(250, 50) + long_pretoken_rows
    assert_round_trip(
        spark, rows, ranks_path, chunk_chars=chunk_chars, overlap_chars=overlap_chars
    )


def test_decoding_returns_partial_characters_and_skips_nulls(spark, ranks_path):
    reference = load_reference_encoding(ranks_path)
    first_token_id = reference.encode_ordinary("\U000323b0")[0]
    encoded_df = spark.createDataFrame(
        [([first_token_id, None],), (None,), ([],)], "ids array<int>"
    )
    decoded = bpe.decode(encoded_df, ranks_path).select(F.hex("decoded")).collect()
    assert [row[0].lower() for row in decoded] == [
        reference.decode_single_token_bytes(first_token_id).hex(),
        "",
        "",
    ]


def test_round_trip_report_hashes_match_reference(
    spark, corpus_dir, sample_texts, ranks_path
):
    reference = load_reference_encoding(ranks_path)
    expected = []
    for doc_id, text in sample_texts.items():
        ids = np.array(reference.encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
            )
        )
    assert_same_rows(plans.encoding_round_trip(spark, corpus_dir).collect(), expected)


def test_empty_table_has_no_tokens(spark, tokenizer_path, ranks_path):
    assert with_token_counts(documents(spark, []), tokenizer_path).collect() == []
    assert_round_trip(spark, [], ranks_path)
