"""Per-row reports that run the LLM operators on a directory with ``documents.parquet`` and ``embeddings.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import bpe, language_model
from tillstream.llm.boilerplate import drop_boilerplate
from tillstream.llm.near_duplicates import with_duplicate_classes
from tillstream.llm.neighbours import nearest_neighbours
from tillstream.llm.packing import exact_duplicate_cluster, pack
from tillstream.llm.quality_classifier import QualityClassifier
from tillstream.llm.quality_rules import METRIC_COLUMNS, apply_rules
from tillstream.llm.repeats import remove_repeats
from tillstream.llm.sequences import build_training_sequences
from tillstream.llm.token_counts import with_token_counts
from tillstream.llm.vocabularies import vocabulary_path
from tillstream.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

_BYTES = "CAST(coalesce(octet_length(text), 0) AS long) AS n_bytes"


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign document chunks to 2,048-token sequences that mix sources and keep near-duplicates apart."""
    docs = _documents(spark, data_dir).select("doc_id", "text", "source")
    # Count tokens first so that only the counts are shuffled when joining the duplicate clusters.
    token_counts_df = with_token_counts(docs, vocabulary_path(TOKENIZER, tokenizer_dir))
    # Document IDs can be null or non-unique, so identify each cluster by its minimum text hash instead.
    hash_keyed_df = token_counts_df.withColumnRenamed("doc_id", "own_id").withColumn(
        "doc_id", exact_duplicate_cluster()
    )
    clustered_df = with_duplicate_classes(hash_keyed_df)
    return pack(
        clustered_df.selectExpr(
            "own_id AS doc_id", "source", "class_id AS cluster", "n_tokens"
        )
    )


def token_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    capacity: int = 2048,
) -> DataFrame:
    """Return packed training sequences as token IDs, along with each document's span in them."""
    return build_training_sequences(
        _documents(spark, data_dir), vocabulary_path(RANKS, tokenizer_dir), capacity
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log probability under an attention model and a unigram model fit on 6/7 of the corpus."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    docs = _documents(spark, data_dir).select(
        "doc_id", "text", held_out.alias("held_out")
    )
    ranks_path = vocabulary_path(MULTILINGUAL_RANKS, tokenizer_dir)
    return language_model.with_scores(docs, ~F.col("held_out"), ranks_path).drop("text")


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative to keep."""
    return with_duplicate_classes(
        _documents(spark, data_dir).select("doc_id", "text")
    ).drop("text")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds a context window of ``limit`` tokens."""
    token_counts_df = with_token_counts(
        _documents(spark, data_dir), vocabulary_path(TOKENIZER, tokenizer_dir)
    )
    return token_counts_df.select(
        "doc_id",
        F.expr(_BYTES),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return substring deduplication statistics for each document.

    Reports the bytes removed as repeats of at least 400 bytes, a digest of the remaining bytes, and the number of
    words in repeats longer than 50 words.
    """
    deduplicated_df = remove_repeats(
        _documents(spark, data_dir).selectExpr("doc_id", "text", _BYTES),
        passage_words=51,
    )
    span_count = F.size("spans").cast("long").alias("n_spans")
    digest = F.sha2("kept_bytes", 256).alias("kept_sha256")
    return deduplicated_df.select(
        "doc_id", "n_bytes", "n_removed", span_count, digest, "n_passage_words"
    )


def encoding_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded bytes."""
    ranks_path = vocabulary_path(MULTILINGUAL_RANKS, tokenizer_dir)
    return bpe.decode(
        bpe.encode(_documents(spark, data_dir), ranks_path), ranks_path
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.pack_token_ids(spark, F.col("ids")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line and word counts, and whether it passes the rules."""
    evaluated_df = apply_rules(_documents(spark, data_dir))
    return evaluated_df.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words"
    )


def similar_vectors(
    spark: SparkSession, data_dir: str, query_every: int = 50
) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each one whose ID is a multiple of ``query_every``."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score from a weakly supervised classifier and whether it meets the threshold."""
    docs = _documents(spark, data_dir)
    return (
        QualityClassifier.fit(docs)
        .classify(docs)
        .select("doc_id", "quality_score", "kept")
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without its source's boilerplate lines, and the number of lines removed."""
    return drop_boilerplate(
        _documents(spark, data_dir).select("doc_id", "source", "text")
    )
