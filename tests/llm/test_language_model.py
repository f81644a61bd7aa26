"""Tests of the attention model against its definition, and of scores against a count-based reference."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    load_reference_encoding,
    edge_case_rows,
    random_prose,
    split_words,
)
from tillstream.llm import plans
from tillstream.llm.attention import Architecture, AttentionModel
from tillstream.llm.documents import document_key, sanitised_text
from tillstream.llm.language_model import with_scores
from tillstream.llm.unigram import unigram_scores

SMALL_ARCHITECTURE = Architecture(width=4, classes=4, context=5, stride=3)
BASELINE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")


@pytest.fixture
def model():
    """Return a model with six token ids, an end marker and random weights."""
    model = AttentionModel(np.array([9, 5, 3, 2, 1, 0, 4.0]), SMALL_ARCHITECTURE)
    model.parameters = np.random.default_rng(1).normal(0, 0.7, len(model.parameters))
    return model


def build_windows(model, *texts):
    return model.windows(
        np.array([id_ for text in texts for id_ in text], int),
        np.cumsum([0, *map(len, texts)]),
    )


def test_windows_score_each_token_and_end_marker_once(model):
    texts = [[], [1], [0, 1, 2], [5, 4], [3, 2, 1, 0, 1, 2, 3]]
    windows = build_windows(model, *texts)
    [(rows, score_mask)] = windows.batches(np.arange(len(windows.text)))
    assert list(rows[:, -SMALL_ARCHITECTURE.stride :][score_mask]) == [
        id_ for text in texts for id_ in (*text, model.marker)
    ]
    unbatched_scores = [
        model.log10_probabilities(build_windows(model, text))[0] for text in texts
    ]
    assert model.log10_probabilities(windows) == pytest.approx(unbatched_scores)


def test_untrained_model_matches_unigram_model():
    untrained = AttentionModel(np.array([9, 5, 3, 2, 1, 0, 4.0]), SMALL_ARCHITECTURE)
    expected = math.log10(10 / 31 * 1 / 31 * 3 / 31 * 5 / 31)
    assert untrained.log10_probabilities(
        build_windows(untrained, [0, 5, 3])
    ) == pytest.approx([expected], rel=1e-5)


def test_predictions_depend_only_on_earlier_tokens(model):
    rows = np.array([[0, 1, 2, 3, 4, 5], [0, 1, 2, 3, 0, 0], [5, 1, 2, 3, 4, 5]])
    predictions, *_ = model._forward(model.weights(model.parameters), rows)
    baseline, later_changed, earlier_changed = predictions.T.reshape(
        len(rows), SMALL_ARCHITECTURE.stride, -1
    )
    assert np.allclose(baseline.sum(axis=1), 1)
    assert np.allclose(baseline[:2], later_changed[:2]) and not np.allclose(
        baseline[2], later_changed[2]
    )
    assert not np.allclose(baseline[0], earlier_changed[0])


def test_gradients_match_finite_differences(model):
    windows = build_windows(model, [0, 1, 2, 3, 4, 5, 0], [2, 2])
    [batch] = windows.batches(np.arange(len(windows.text)))
    gradients, _ = model.gradients(model.weights(model.parameters), *batch)
    initial_params = model.parameters
    finite_diffs = []
    for perturbation in 1e-6 * np.eye(len(initial_params)):
        losses = []
        for model.parameters in (
            initial_params + perturbation,
            initial_params - perturbation,
        ):
            losses.append(-model.log10_probabilities(windows).sum() * math.log(10))
        finite_diffs.append((losses[0] - losses[1]) / 2e-6)
    assert np.concatenate(
        [gradient.ravel() for gradient in gradients]
    ) == pytest.approx(finite_diffs, abs=1e-5)


def reference_unigram_scores(rows, is_training):
    tokenized_docs = [
        [word.encode().lower() for word in split_words(row[1])] + [None] for row in rows
    ]
    counts = Counter(
        token
        for row, doc_tokens in zip(rows, tokenized_docs)
        if is_training(row[0])
        for token in doc_tokens
    )
    total = counts.total()
    for row, doc_tokens in zip(rows, tokenized_docs):
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        yield row[0], len(doc_tokens), sum(
            token in counts for token in doc_tokens
        ), total, score


def test_rare_words_are_counted_via_join(spark):
    rng = random.Random(2)
    rows = [
        (n, random_prose(rng, 40).title() + " É " + "long" * 20, "a") for n in range(60)
    ] + edge_case_rows()[:7]
    texts_df = documents(spark, rows).select(
        document_key().alias("doc"),
        sanitised_text().alias("text"),
        F.expr("doc_id % 3 != 1 AS is_training"),
    )
    result_df = unigram_scores(texts_df, broadcast_words=8).select(
        "doc.doc_id", *BASELINE_COLUMNS
    )
    assert_same_rows(
        result_df.collect(),
        set(reference_unigram_scores(rows, lambda doc_id: doc_id % 3 != 1)),
    )


def test_model_learns_word_order_and_scores_edge_cases(spark, ranks_path):
    rng = random.Random(4)
    phrases = [
        "the cat sat on the mat",
        "a dog ran in a park",
        "we like to read old books",
    ]
    rows = [
        (doc_id, " ".join(rng.choices(phrases, k=200)), "a") for doc_id in range(2, 300)
    ]
    ordered_text = " ".join(rng.choices(phrases, k=30))
    rows += [
        (0, ordered_text, "a"),
        (1, " ".join(rng.sample(ordered_text.split(), 180)), "a"),
        *edge_case_rows(),
    ]
    result = with_scores(
        documents(spark, rows), F.col("doc_id").between(2, 9004), ranks_path
    ).collect()
    expected = reference_unigram_scores(
        rows, lambda doc_id: doc_id is not None and 2 <= doc_id <= 9004
    )
    assert_same_rows(
        [(row.doc_id, *(row[name] for name in BASELINE_COLUMNS)) for row in result],
        expected,
    )
    scores = {row.doc_id: row.score for row in result}
    assert all(-math.inf < row.score < 0 for row in result)
    assert scores[0] > 0.5 * scores[1]
    assert scores[9001] == pytest.approx(scores[9002])
    assert_extra_columns_preserved(result, "n_tokens", "score")


def test_handles_empty_training_set_and_empty_input(spark, ranks_path):
    [row] = with_scores(
        documents(spark, [(1, "the", "a")]), F.lit(False), ranks_path
    ).collect()
    assert [row[name] for name in BASELINE_COLUMNS] == [2, 0, 0, 0]
    assert row.score == pytest.approx(
        -2 * math.log10(load_reference_encoding(ranks_path).n_vocab + 1), rel=1e-5
    )
    assert with_scores(documents(spark, []), F.lit(True), ranks_path).collect() == []


def test_attention_outperforms_subword_unigram_on_held_out_data(
    spark, corpus_dir, sample_texts, ranks_path
):
    def is_training(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 7 != 2

    result = plans.language_model_scores(spark, corpus_dir).collect()
    baseline = reference_unigram_scores(sample_texts.items(), is_training)
    expected = [(doc_id, not is_training(doc_id), *rest) for doc_id, *rest in baseline]
    assert_same_rows([row[:-1] for row in result], expected)

    encoding = load_reference_encoding(ranks_path)
    token_ids = {
        n: encoding.encode_ordinary(text.encode().lower().decode()) + [-1]
        for n, text in sample_texts.items()
    }
    counts = Counter(
        id_ for doc_id in filter(is_training, token_ids) for id_ in token_ids[doc_id]
    )
    held_out = [row for row in result if row.held_out]
    total = counts.total() + encoding.n_vocab + 1
    unigram_score = sum(
        math.log10((counts[id_] + 1) / total)
        for row in held_out
        for id_ in token_ids[row.doc_id]
    )
    assert sum(row.score for row in held_out) > 0.98 * unigram_score
