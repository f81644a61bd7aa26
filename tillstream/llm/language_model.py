"""Score documents with a self-attention language model trained on the corpus itself.

Texts are encoded to subword token ids once. Training is a single epoch, split into stages: in each stage, every
task trains the current model on its partition of the stage's documents, and the parameter updates are averaged
(McDonald, Hall and Mann, 2010). Only the fixed-size model is ever broadcast or collected.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm import pretokens
from tillstream.llm.arrays import to_binary_array, get_byte_buffers
from tillstream.llm.attention import Architecture, AttentionModel
from tillstream.llm.documents import (
    join_annotations,
    document_key,
    document_key_type,
    sanitised_text,
)
from tillstream.llm.tasks import Batches, map_slices, iter_slices, sum_over_partitions
from tillstream.llm.unigram import unigram_scores
from tillstream.llm.vocabularies import RankVocabulary
from tillstream.runtime import scratch_tables, materialize

# Stage boundaries, as percentages of the documents. Early stages are short because per-task models diverge most then.
_TRAINING_STAGES = (0, 5, 30, 100)
_LEARNING_RATE = 0.2


def with_scores(
    docs: DataFrame,
    is_training: Column,
    ranks_path: str,
    architecture: Architecture = Architecture(),
) -> DataFrame:
    """Add ``score``, the log10 probability of the text under a model trained on the ``is_training`` rows.

    The model input is the ASCII-lowercased text, encoded with the ``.tiktoken`` file ``ranks_path`` and followed by
    an end-of-text token. The columns of :func:`~tillstream.llm.unigram.unigram_scores` are added as a baseline.

    A null or empty text is just the end-of-text token. Training excludes rows where ``is_training`` is null and
    includes every duplicate row. Without training data, all token ids are equally likely. Training depends on the
    input partitioning, so ``score`` varies slightly with it; the baseline does not.
    """
    texts = docs.select(
        document_key().alias("doc"),
        sanitised_text().alias("text"),
        is_training.alias("is_training"),
    )
    scores = unigram_scores(texts).join(
        _compute_model_scores(texts, document_key_type(docs), ranks_path, architecture),
        "doc",
    )
    return join_annotations(
        docs,
        document_key(),
        scores,
        lambda row: {name: row[name] for name in scores.columns[1:]},
    )


def _compute_model_scores(
    texts: DataFrame, doc_type: str, ranks_path: str, architecture: Architecture
) -> DataFrame:
    sc = texts.sparkSession.sparkContext
    vocabulary = sc.broadcast(RankVocabulary(ranks_path))
    vocab_size = vocabulary.value.size

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        pieces, piece_offsets = pretokens.split(pc.ascii_lower(batch["text"]))
        ids, id_offsets = vocabulary.value.encode(pieces)
        return batch.set_column(
            1,
            "ids",
            to_binary_array(
                ids.astype(np.min_scalar_type(vocab_size)), id_offsets[piece_offsets]
            ),
        )

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        windows = model.value.windows(*_unpack_token_ids(batch, vocab_size))
        return pa.record_batch(
            {"doc": batch["doc"], "score": model.value.log10_probabilities(windows)}
        )

    with scratch_tables(texts.sparkSession) as store:
        encoded = store(
            map_slices(
                texts,
                "text",
                encode_batch,
                f"doc {doc_type}, ids binary, is_training boolean",
            )
        )
        model = sc.broadcast(
            _train(encoded.filter("is_training"), vocab_size, architecture)
        )
        scores = map_slices(
            encoded, "ids", score_batch, f"doc {doc_type}, score double"
        )
        return materialize(scores.groupBy("doc").agg(F.max("score").alias("score")))


def _unpack_token_ids(
    batch: pa.RecordBatch, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    (data, offsets), id_type = get_byte_buffers(batch["ids"]), np.min_scalar_type(
        vocab_size
    )
    return data.view(id_type), offsets // id_type.itemsize


def _iter_id_slices(
    batches: Batches, vocab_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        _unpack_token_ids(batch, vocab_size) for batch in iter_slices(batches, "ids")
    )


def _train(
    encoded: DataFrame, vocab_size: int, architecture: Architecture
) -> AttentionModel:
    def count_tokens(batches: Batches) -> np.ndarray:
        counts = np.zeros(vocab_size + 1)
        for ids, offsets in _iter_id_slices(batches, vocab_size):
            counts += np.append(
                np.bincount(ids, minlength=vocab_size), len(offsets) - 1
            )
        return counts

    model = AttentionModel(
        sum_over_partitions(encoded.select("ids"), count_tokens, vocab_size + 1),
        architecture,
    )
    percentile = F.pmod(F.xxhash64("doc"), F.lit(100))
    for stage_number, (start, end) in enumerate(pairwise(_TRAINING_STAGES), 1):
        stage_docs = encoded.filter(percentile.between(start, end - 1)).select("ids")
        model.parameters += _average_parameter_update(
            stage_docs, model, _LEARNING_RATE / stage_number
        )
    return model


def _average_parameter_update(
    encoded: DataFrame, model: AttentionModel, learning_rate: float
) -> np.ndarray:
    """Return the average of the per-task parameter updates, weighted by each task's window count."""
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    def compute_weighted_update(batches: Batches) -> np.ndarray:
        local_model = broadcast_model.value
        update, n_windows = local_model.descend(
            (
                local_model.windows(*ids)
                for ids in _iter_id_slices(batches, local_model.marker)
            ),
            learning_rate,
        )
        return np.append(update, 1) * n_windows

    total = sum_over_partitions(
        encoded, compute_weighted_update, len(model.parameters) + 1
    )
    broadcast_model.unpersist()
    return total[:-1] / max(total[-1], 1)
