"""From raw documents to packed training sequences.

Quality filtering runs first so that later stages do not process low-quality documents. Boilerplate is removed
before near-duplicate detection because it inflates the similarity of unrelated pages. Near-duplicates are dropped
before substring deduplication, which would otherwise remove every copy of a document instead of keeping one.

Run it with ``spark-submit corpus_pipeline.py DATA OUTPUT``, where DATA contains ``documents.parquet``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.boilerplate import drop_boilerplate
from tillstream.llm.documents import WORD_PATTERN
from tillstream.llm.near_duplicates import drop_near_duplicates
from tillstream.llm.packing import pack_documents
from tillstream.llm.plans import TOKENIZER
from tillstream.llm.quality_classifier import QualityClassifier
from tillstream.llm.repeats import remove_repeats
from tillstream.llm.vocabularies import vocabulary_path
from tillstream.runtime import make_unique_path, materialize_at
from tillstream.session import create_cluster_session
from tillstream.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Low enough to catch any repeated passage of 50 typical words.
PASSAGE_BYTES = 200


def _refresh_documents(docs: DataFrame) -> DataFrame:
    """Drop documents with no words and recompute ``n_chars``."""
    return docs.filter(F.col("text").rlike(WORD_PATTERN)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or empty text."""
    return (
        QualityClassifier.fit(docs)
        .classify(docs)
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents with no words left."""
    return _refresh_documents(drop_boilerplate(docs).select(*DOCUMENT_COLUMNS))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near-duplicates, keeping the row with the smallest id in each duplicate class."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that occurs more than once and drop documents with no words left."""
    return _refresh_documents(
        remove_repeats(docs, PASSAGE_BYTES).select(*DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a sequence and an offset. Null or empty text yields an unassigned row."""
    return pack_documents(docs, vocabulary_path(TOKENIZER))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the sequence assignments of those that remain.

    Each stage is materialized in its own subdirectory of ``output_dir``, a new directory that defaults to a unique
    path in shared storage. Columns outside ``DOCUMENT_COLUMNS`` are dropped, nulls in the remaining columns are
    passed through, and empty input produces an empty result.
    """
    output_dir = output_dir or make_unique_path(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize_at(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result of each stage")
    options = parser.parse_args()
    run(create_cluster_session("corpus pipeline"), options.data, options.output)
