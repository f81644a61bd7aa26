"""A quality classifier trained without manual labels (weak supervision; Ratner et al., 2016).

Heuristic labelling functions vote on every document. Expectation-maximisation over the vote pattern counts estimates
their accuracies, giving a posterior label for each document. These soft labels train a logistic regression on hashed
features, which then scores the corpus without the heuristics' hard thresholds.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import enumerate_rows, sizes_to_offsets
from tillstream.llm.documents import document_key, sanitised_text
from tillstream.llm.label_model import LabelModel, sigmoid
from tillstream.llm.quality_signals import (
    LABELLERS,
    LabellingFunction,
    TextSignals,
    votes,
)
from tillstream.llm.tasks import (
    Batches,
    make_sliced_udf,
    iter_slices,
    sum_over_partitions,
)

# Vote patterns are collected to the driver, and n labellers can produce up to 3**n of them.
_MAX_LABELLERS = 12
_SHARD_BYTES = 8 << 20
_STEPS = 1500
_DOCUMENTS_PER_STEP = 32
_LEARNING_RATE = 2.0


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality model. ``weights`` holds one weight per hashed feature, followed by the intercept."""

    label_model: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labellers: Mapping[str, LabellingFunction] = LABELLERS,
        *,
        sample_documents: int = 20_000,
        num_features: int = 1 << 18,
    ) -> "QualityClassifier":
        """Fit the label model on all of ``docs`` and the logistic regression on about ``sample_documents`` of them.

        Documents are sampled by hash and partitioned into shards, and the per-shard weights are averaged. With no
        training rows, every text that contains a word scores 0.5.
        """
        if len(labellers) > _MAX_LABELLERS:
            raise ValueError(f"at most {_MAX_LABELLERS} labellers are supported")
        texts_df = docs.select(
            F.xxhash64(document_key()).alias("lot"), sanitised_text().alias("text")
        )
        spark = docs.sparkSession
        base3_powers = 3 ** np.arange(len(labellers))
        pattern_udf = make_sliced_udf(
            spark,
            lambda texts: pa.array(votes(TextSignals(texts), labellers) @ base3_powers),
            "long",
        )
        patterns_df = texts_df.select(
            pattern_udf("text").alias("pattern"), F.octet_length("text").alias("bytes")
        )
        pattern_stats = (
            patterns_df.groupBy("pattern").agg(F.count("*"), F.sum("bytes")).collect()
        )
        patterns, counts, sizes = (
            np.array(sorted(pattern_stats), np.int64).reshape(-1, 3).T
        )
        label_model = LabelModel.fit(patterns[:, None] // base3_powers % 3, counts)

        fraction = min(1.0, sample_documents / max(counts.sum(), 1))
        sample_df = texts_df.filter(
            F.pmod("lot", F.lit(1 << 40)) < int(fraction * (1 << 40))
        ).dropDuplicates(["lot"])
        sharded_df = sample_df.repartition(
            int(fraction * sizes.sum()) // _SHARD_BYTES + 1, "lot"
        ).sortWithinPartitions("lot")
        total = sum_over_partitions(
            sharded_df,
            lambda shard: _fit_shard(shard, label_model, labellers, num_features),
            num_features + 2,
        )
        return cls(label_model, total[:-1] / max(total[-1], 1))

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``quality_score`` (a probability) and ``kept`` (whether it is at least ``threshold``) to ``docs``.

        Texts without words, including null and empty ones, score 0. Short texts are not penalised for their length.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def score(texts: pa.Array) -> pa.Array:
            signals = TextSignals(texts)
            scores = _predict(
                broadcast_weights.value,
                *signals.features(len(broadcast_weights.value) - 1),
                len(texts),
            )
            return pa.array(np.where(signals.counts > 0, scores, 0.0))

        scored_df = docs.withColumn(
            "quality_score",
            make_sliced_udf(docs.sparkSession, score, "double")(sanitised_text()),
        )
        return scored_df.withColumn("kept", F.col("quality_score") >= threshold)


def _predict(
    weights: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    num_texts: int,
) -> np.ndarray:
    return sigmoid(
        np.bincount(rows, weights[columns] * values, num_texts) + weights[-1]
    )


def _fit_shard(
    batches: Batches,
    label_model: LabelModel,
    labellers: Mapping[str, LabellingFunction],
    num_features: int,
) -> np.ndarray:
    """Fit a logistic regression on soft labels using stochastic gradient descent.

    Returns the weights multiplied by the row count, followed by the row count, for weighted averaging across shards.
    """
    chunks = []
    for batch in iter_slices(batches, "text"):
        signals = TextSignals(batch["text"])
        rows, columns, values = signals.features(num_features)
        labels = label_model.posteriors(votes(signals, labellers))
        chunks.append(
            (np.bincount(rows, minlength=len(batch)), columns, values, labels)
        )
    weights = np.zeros(num_features + 1)
    if not chunks:
        return np.append(weights, 0)

    sizes, columns, values, labels = map(np.concatenate, zip(*chunks))
    offsets = sizes_to_offsets(sizes)
    for step, minibatch in enumerate(
        np.random.default_rng(0).integers(
            len(labels), size=(_STEPS, _DOCUMENTS_PER_STEP)
        )
    ):
        rows, positions = enumerate_rows(sizes[minibatch])
        indices = offsets[minibatch][rows] + positions
        errors = (
            _predict(weights, rows, columns[indices], values[indices], len(minibatch))
            - labels[minibatch]
        )
        errors *= _LEARNING_RATE * min(1, 2 - 2 * step / _STEPS) / len(minibatch)
        np.subtract.at(weights, columns[indices], errors[rows] * values[indices])
        weights[-1] -= errors.sum()
    return np.append(weights, 1) * len(labels)
