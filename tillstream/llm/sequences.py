"""Build packed training sequences by arranging token IDs according to their best-fit bin assignments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm import bpe
from tillstream.llm.documents import document_key
from tillstream.llm.packing import exact_duplicate_cluster, pack
from tillstream.runtime import scratch_tables, materialize


def build_training_sequences(
    docs: DataFrame,
    ranks_path: str,
    capacity: int = 2048,
    *,
    cluster: Column | None = None
) -> DataFrame:
    """Return one row per sequence with its ``bin_id``, up to ``capacity`` token ``ids``, and ``segments``.

    Each segment holds the ``doc_id``, ``token_start`` offset and ``n_tokens`` of a document piece, which a trainer
    uses to build its attention mask. No separators or padding are added. Texts are encoded once with the
    ``.tiktoken`` file at ``ranks_path`` and assigned to bins by :func:`~tillstream.llm.packing.pack`. By default,
    ``cluster`` groups exact duplicates.

    Null and empty texts are skipped, long texts span multiple sequences, and duplicate rows are each packed.
    Null IDs are preserved, null sources never cause a conflict, and all other columns are dropped.
    """
    cluster = exact_duplicate_cluster() if cluster is None else cluster
    metadata = F.struct(
        document_key().cast("string").alias("doc"),
        "doc_id",
        "source",
        cluster.alias("cluster"),
    )
    with scratch_tables(docs.sparkSession) as store:
        encoded_df = bpe.encode(
            docs.select(metadata.alias("doc_id"), "text"), ranks_path
        )
        encoded_df = store(
            encoded_df.selectExpr("doc_id.*", "ids", "size(ids) AS n_tokens")
        ).filter("n_tokens > 0")
        assignments_df = pack(
            encoded_df.selectExpr("doc AS doc_id", "source", "cluster", "n_tokens"),
            capacity,
        )
        packed_df = assignments_df.withColumnRenamed("doc_id", "doc").join(
            _split_into_pieces(encoded_df, capacity), ["doc", "piece"]
        )

        part = F.struct(
            "bin_offset",
            F.struct("doc_id", "token_start", "n_tokens").alias("segment"),
            "ids",
        )
        bins_df = packed_df.groupBy("bin_id").agg(
            F.sort_array(F.collect_list(part)).alias("parts")
        )
        return materialize(
            bins_df.selectExpr(
                "bin_id", "flatten(parts.ids) AS ids", "parts.segment AS segments"
            )
        )


def _split_into_pieces(encoded_df: DataFrame, capacity: int) -> DataFrame:
    """Split the ``ids`` of each distinct ``doc`` into pieces of at most ``capacity`` tokens."""
    ids, length = F.col("ids"), F.col("n_tokens")

    def slice_ids(start: Column) -> Column:
        # Spark's slice would copy the whole document for every piece.
        return F.transform(
            F.sequence(start, F.least(start + capacity, length) - 1), lambda i: ids[i]
        )

    pieces = F.transform(F.sequence(F.lit(0), length - 1, F.lit(capacity)), slice_ids)
    pieces_df = encoded_df.select(
        "doc", "doc_id", F.posexplode(pieces).alias("piece", "ids")
    )
    return pieces_df.dropDuplicates(["doc", "piece"])
