"""Byte-level BPE encoding and decoding, with long texts processed in overlapping chunks.

A long text is split into overlapping chunks that are pre-tokenised independently across tasks. A chunk's first
boundaries may be wrong, but the pre-tokeniser has no lookbehind, so they are correct from the first boundary
shared with the previous chunk onward. The chunks are merged at that boundary and the resulting pre-tokens are
encoded. A text that fits in one chunk needs no merging and is encoded without a shuffle.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import pretokens
from tillstream.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    get_byte_buffers,
)
from tillstream.llm.documents import document_key, sanitised_text
from tillstream.llm.tasks import Batches, make_sliced_udf, map_partitions, map_slices
from tillstream.llm.vocabularies import RankVocabulary

# The end of a chunk may truncate its last pre-token and split a contraction just before it.
_UNCERTAIN_BOUNDARIES = 2


def encode(
    docs: DataFrame,
    ranks_path: str,
    *,
    chunk_chars: int = 16_384,
    overlap_chars: int = 256,
) -> DataFrame:
    """Tokenise ``docs`` with the ``.tiktoken`` file at ``ranks_path``, returning ``doc_id`` and ``ids`` per row.

    The ids match tiktoken's output without special tokens, regardless of chunk and overlap size.
    Null or empty text produces an empty array.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(RankVocabulary(ranks_path))
    schema = f"doc_id {docs.select('doc_id').dtypes[0][1]}, ids array<int>"

    def encode_short(batch: pa.RecordBatch) -> pa.RecordBatch:
        pieces, piece_offsets = pretokens.split(batch["text"])
        ids, id_offsets = vocabulary.value.encode(pieces)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": to_list_array(ids, id_offsets[piece_offsets]),
            }
        )

    def encode_chunked(batches: Batches) -> Batches:
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            ids, _ = vocabulary.value.encode(_merge_chunks(row["chunks"][0].as_py()))
            encoded = pa.record_batch(
                {
                    "doc_id": row["doc_id"],
                    "ids": to_list_array(ids, np.array([0, len(ids)])),
                }
            )
            yield from (encoded for _ in range(row["copies"][0].as_py()))

    is_long = F.length(sanitised_text()) > chunk_chars
    short_docs = docs.filter(~is_long).select("doc_id", sanitised_text().alias("text"))
    chunked = _scan_chunks(docs.filter(is_long), chunk_chars, overlap_chars)
    return map_slices(short_docs, "text", encode_short, schema).union(
        map_partitions(chunked, encode_chunked, schema)
    )


def _scan_chunks(docs: DataFrame, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """Return each distinct document's row count (``copies``) and ordered ``chunks`` with pre-token boundaries."""
    chunk_pattern = F.lit(
        f"(?s)(?=(.{{1,{chunk_chars + overlap_chars}}}+)).{{1,{chunk_chars}}}+"
    )
    exploded = F.posexplode(F.regexp_extract_all("text", chunk_pattern, 1)).alias(
        "number", "chunk"
    )
    texts = docs.select(document_key().alias("doc"), sanitised_text().alias("text"))
    # The groupBy shuffles a text's chunks across tasks and deduplicates rows so each is scanned only once.
    chunks = (
        texts.select("doc", exploded)
        .groupBy("doc", "number", "chunk")
        .agg(F.count("*").alias("copies"))
    )
    chunk_struct = F.struct(
        "number",
        F.col("chunk").cast("binary").alias("bytes"),
        F.octet_length(F.substring("chunk", 1, chunk_chars)).alias("own_bytes"),
        make_sliced_udf(docs.sparkSession, _boundary_bits, "binary")("chunk").alias(
            "boundaries"
        ),
    )
    return (
        chunks.select("doc", "copies", chunk_struct.alias("scanned"))
        .groupBy("doc", "copies")
        .agg(F.sort_array(F.collect_list("scanned")).alias("chunks"))
        .select("doc.doc_id", "copies", "chunks")
    )


def _boundary_bits(chunks: pa.Array) -> pa.Array:
    data, offsets = get_byte_buffers(chunks)
    is_boundary = pretokens.boundaries(data, offsets)
    return pa.array(
        [
            np.packbits(is_boundary[start : end + 1]).tobytes()
            for start, end in zip(offsets, offsets[1:])
        ]
    )


def _merge_chunks(chunks: Sequence[dict]) -> pa.Array:
    """Merge the scanned chunks of one text and return its pre-tokens."""
    data = np.frombuffer(
        b"".join(chunk["bytes"][: chunk["own_bytes"]] for chunk in chunks), np.uint8
    )
    starts = sizes_to_offsets(np.array([chunk["own_bytes"] for chunk in chunks]))
    merged, pending = [], np.array([0])
    for chunk, start in zip(chunks, starts):
        end = start + len(chunk["bytes"])
        valid = slice(None if end == len(data) else -_UNCERTAIN_BOUNDARIES)
        splits = (
            start
            + np.flatnonzero(
                np.unpackbits(np.frombuffer(chunk["boundaries"], np.uint8))
            )[valid]
        )
        if len(splits) < 2:
            continue
        shared = np.intersect1d(pending, splits, assume_unique=True)
        sync_pos = shared[0] if len(shared) else pending[-1]
        if not len(shared):
            # A pre-token extends past the overlap, so rescan from the last confirmed boundary.
            splits = (
                sync_pos
                + np.flatnonzero(
                    pretokens.boundaries(
                        data[sync_pos:end], np.array([0, end - sync_pos])
                    )
                )[valid]
            )
        merged.append(pending[pending < sync_pos])
        pending = np.append(sync_pos, splits[splits > sync_pos])
    return to_binary_array(data, np.concatenate([*merged, pending]))


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add a ``decoded`` column holding the concatenated bytes of the tokens in ``ids``.

    The column is binary because a token sequence may end mid-character. Null or empty ``ids`` and null elements
    decode to no bytes. An out-of-vocabulary id raises an error.
    """
    vocabulary = encoded.sparkSession.sparkContext.broadcast(RankVocabulary(ranks_path))

    def decode_ids(ids: pa.Array) -> pa.Array:
        data, offsets = get_byte_buffers(
            vocabulary.value.tokens.take(ids.flatten()).fill_null(b"")
        )
        return to_binary_array(data, offsets[_list_offsets(ids)])

    return encoded.withColumn(
        "decoded", make_sliced_udf(encoded.sparkSession, decode_ids, "binary")("ids")
    )


def pack_token_ids(spark: SparkSession, ids: Column) -> Column:
    """Serialise token ids as little-endian uint32, the format that training jobs memory-map."""

    def pack(lists: pa.Array) -> pa.Array:
        return to_binary_array(
            lists.flatten().to_numpy().astype("<u4"), _list_offsets(lists)
        )

    return make_sliced_udf(spark, pack, "binary")(ids)


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
