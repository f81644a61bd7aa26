"""Test that packed sequences unpack to exactly the reference tokenizer's output."""

from collections import Counter
from itertools import islice

from tests.llm.corpus import documents, load_reference_encoding, edge_case_rows
from tillstream.llm import plans
from tillstream.llm.sequences import build_training_sequences
from tillstream.llm.vocabularies import vocabulary_path


def assert_unpacks_to(sequences, texts, ranks_path, capacity):
    actual = Counter()
    expected = Counter()
    reference = load_reference_encoding(ranks_path)
    for sequence in sequences:
        assert (
            0
            < len(sequence.ids)
            == sum(segment.n_tokens for segment in sequence.segments)
            <= capacity
        )
        ids = iter(sequence.ids)
        actual.update(
            (doc_id, start, tuple(islice(ids, n_tokens)))
            for doc_id, start, n_tokens in sequence.segments
        )
    for doc_id, text in texts:
        ids = reference.encode_ordinary(text or "")
        expected.update(
            (doc_id, offset, tuple(ids[offset : offset + capacity]))
            for offset in range(0, len(ids), capacity)
        )
    assert actual == expected


def test_packing_preserves_tokens_for_edge_cases(spark, ranks_path):
    sequences = build_training_sequences(
        documents(spark, edge_case_rows()), ranks_path, 1000
    ).collect()
    assert_unpacks_to(
        sequences, [row[:2] for row in edge_case_rows()], ranks_path, 1000
    )


def test_packing_efficiency_on_sample_corpus(spark, corpus_dir, sample_texts):
    sequences = plans.token_sequences(spark, corpus_dir).collect()
    assert_unpacks_to(
        sequences, sample_texts.items(), vocabulary_path(plans.RANKS), 2048
    )
    assert sum(len(sequence.ids) for sequence in sequences) > 0.99 * 2048 * len(
        sequences
    )


def test_empty_table(spark, ranks_path):
    assert build_training_sequences(documents(spark, []), ranks_path).collect() == []
