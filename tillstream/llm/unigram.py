"""Word-level unigram model with add-one smoothing, used as a baseline for language model scores."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import to_list_array, sizes_to_offsets
from tillstream.llm.tasks import map_slices
from tillstream.llm.words import TokenizedWords
from tillstream.runtime import scratch_tables, materialize

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = ""
_MAX_BROADCAST_WORD_LENGTH = 32


def unigram_scores(texts_df: DataFrame, *, broadcast_words: int = 1 << 18) -> DataFrame:
    """Compute n_tokens, n_known, train_tokens and base_score per distinct ``doc`` in (doc, text, is_training).

    Tokens are ASCII-lowercased words plus one end token per text. Given N training tokens and vocabulary size V,
    a token with training count c adds log10((c + 1) / (N + V + 1)) to the score and is known if c > 0.

    All words are counted. Up to ``broadcast_words`` frequent words are broadcast for a map-side lookup. This
    removes the hot keys, and the remaining words are looked up with a join.
    """
    spark = texts_df.sparkSession
    with scratch_tables(spark) as store:
        partial_counts_df = map_slices(
            texts_df.where("is_training").select("text"),
            "text",
            _count_tokens,
            "word string, c long",
        )
        counts_df = store(partial_counts_df.groupBy("word").agg(F.sum("c").alias("c")))
        total_tokens, vocab_size, min_count = _summarise_counts(
            counts_df, broadcast_words
        )
        is_frequent = (F.col("c") >= min_count) & (
            F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
        )
        is_frequent |= F.col("word") == _END_TOKEN
        frequent_counts = spark.sparkContext.broadcast(
            counts_df.where(is_frequent).toArrow().to_pandas().set_index("word")["c"]
        )

        schema = f"doc {texts_df.dtypes[0][1]}, n_tokens long, n_frequent long, log_frequent double, rare array<string>"
        partial_scores_df = store(
            map_slices(
                texts_df,
                "text",
                lambda part: _look_up_frequent_words(part, frequent_counts.value),
                schema,
            )
        )
        rare_scores_df = (
            partial_scores_df.select("doc", F.explode("rare").alias("word"))
            .join(counts_df.where(~is_frequent), "word")
            .groupBy("doc")
            .agg(
                F.count("*").alias("n_rare"),
                F.sum(F.log10(F.col("c") + 1)).alias("log_rare"),
            )
        )
        # Duplicate rows share a key, so the rare-word totals must be divided by the number of copies.
        first_exprs = [
            F.first(name).alias(name)
            for name in ("n_tokens", "n_frequent", "log_frequent")
        ]
        joined_df = (
            partial_scores_df.groupBy("doc")
            .agg(F.count("*").alias("copies"), *first_exprs)
            .join(rare_scores_df, "doc", "left")
            .fillna(0)
        )
        return materialize(
            joined_df.selectExpr(
                "doc",
                "n_tokens",
                "n_frequent + n_rare DIV copies AS n_known",
                f"{total_tokens}L AS train_tokens",
                f"log_frequent + log_rare / copies - n_tokens * log10({total_tokens + vocab_size + 1}) AS base_score",
            )
        )


def _count_tokens(part: pa.RecordBatch) -> pa.RecordBatch:
    words = TokenizedWords(pc.ascii_lower(part["text"]))
    tokens = pa.concat_arrays(
        [words.vocabulary, pa.array([_END_TOKEN], words.vocabulary.type)]
    )
    return pa.record_batch(
        {"word": tokens, "c": np.append(np.bincount(words.codes), len(part))}
    )


def _summarise_counts(
    counts_df: DataFrame, broadcast_words: int
) -> tuple[int, int, int]:
    """Return the token total, vocabulary size and a count threshold met by at most ``broadcast_words`` words."""
    log2_buckets = (
        counts_df.groupBy(F.length(F.bin("c"))).agg(F.count("*"), F.sum("c")).collect()
    )
    buckets_over_limit = [
        bits
        for bits, _, _ in log2_buckets
        if sum(row[1] for row in log2_buckets if row[0] >= bits) > broadcast_words
    ]
    return (
        sum(row[2] for row in log2_buckets),
        sum(row[1] for row in log2_buckets),
        1 << max(buckets_over_limit, default=0),
    )


def _look_up_frequent_words(
    part: pa.RecordBatch, frequent_counts: pd.Series
) -> pa.RecordBatch:
    words = TokenizedWords(pc.ascii_lower(part["text"]))
    end_token_count = frequent_counts.get(_END_TOKEN, 0)
    indices = frequent_counts.index.get_indexer(
        words.vocabulary.to_numpy(zero_copy_only=False)
    )
    counts = np.append(frequent_counts.to_numpy(), 0)[indices]
    is_rare = (indices < 0)[words.codes]
    rare_offsets = sizes_to_offsets(is_rare)[words.offsets]
    log_sums = np.bincount(words.owners, np.log10(counts + 1)[words.codes], len(part))
    return pa.record_batch(
        {
            "doc": part["doc"],
            "n_tokens": words.counts + 1,
            "n_frequent": words.counts - np.diff(rare_offsets) + (end_token_count > 0),
            "log_frequent": log_sums + np.log10(end_token_count + 1),
            "rare": to_list_array(
                words.vocabulary.take(words.codes[is_rare]), rare_offsets
            ),
        }
    )
