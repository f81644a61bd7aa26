"""Test the label model against known accuracies and the classifier against held-out labels."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    edge_case_rows,
    random_prose,
)
from tillstream.llm import plans
from tillstream.llm.label_model import ABSTAIN, LabelModel
from tillstream.llm.quality_classifier import QualityClassifier
from tillstream.sources.tables import table_path


def random_corrupted_text(rng: random.Random) -> str:
    """Generate synthetic, deliberately corrupted text."""
    words = random_prose(rng, rng.randint(60, 200)).split()
    return rng.choice(
        [
            "### ".join(words),
            "!! ".join(words).upper(),
            " ".join(sorted(words[:6] * 25)),
        ]
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.7, 0.6, 0.55])
    true_labels = (rng.random(40_000) < 0.7).astype(int)
    votes = np.where(
        rng.random((40_000, 5)) < accuracies,
        true_labels[:, None],
        1 - true_labels[:, None],
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    majority_vote = (votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)
    assert ((model.posteriors(votes) > 0.5) == true_labels).mean() > (
        majority_vote == true_labels
    ).mean() + 0.03


def test_classifies_unseen_documents_and_edge_cases(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            (
                random_corrupted_text(rng)
                if n % 5 == 0
                else random_prose(rng, rng.randint(3, 200))
            ),
            "a",
        )
        for n in range(700)
    ]
    classifier = QualityClassifier.fit(
        documents(spark, rows[:500] + edge_case_rows()), sample_documents=300
    )
    result = classifier.classify(
        documents(spark, rows[500:] + edge_case_rows())
    ).collect()
    assert len(result) == 200 + len(edge_case_rows())
    assert all(
        row.kept == (row.doc_id % 5 > 0) for row in result if row.doc_id in range(700)
    )
    assert all(
        row.quality_score == 0 and not row.kept
        for row in result
        if not (row.text or "").strip()
    )
    assert all(row.kept for row in result if row.doc_id in (9000, 9004, 9005))
    assert_extra_columns_preserved(result, "kept")


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(2)
    docs = documents(
        spark,
        [
            (doc_id, random_prose(rng, rng.randint(1, 300)), "a")
            for doc_id in range(300)
        ],
    )
    assert QualityClassifier.fit(docs).classify(docs).filter("NOT kept").count() == 0


def test_empty_table(spark):
    classifier = QualityClassifier.fit(documents(spark, []))
    assert classifier.classify(documents(spark, [])).collect() == []
    assert (
        classifier.classify(documents(spark, [(1, "Any text.", "a")]))
        .first()
        .quality_score
        == 0.5
    )


def test_accuracy_against_sample_labels(spark, corpus_dir):
    labels_df = spark.read.parquet(table_path(corpus_dir, "labels"))
    scored_rows = (
        plans.quality_scores(spark, corpus_dir).join(labels_df, "doc_id").collect()
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [row.kept == quality for row in scored_rows if row.quality == quality]
            )
            > 0.95
        )
