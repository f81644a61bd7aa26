"""Best-fit packing of documents into training sequences, with no source or duplicate cluster repeated in a sequence.

Documents are split only when they exceed the sequence length (Ding et al., 2024). The pieces are hash-partitioned
into shards, so that every shard gets the same mix of sizes and sources, and each is packed by best-fit decreasing.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.documents import sanitised_text
from tillstream.llm.tasks import prepare_workers
from tillstream.llm.token_counts import with_token_counts
from tillstream.runtime import materialize

_PIECE_COLUMNS = ("doc_id", "source", "cluster", "piece", "token_start", "n_tokens")
_COPIES_PER_BATCH = 256


@dataclass(slots=True)
class _Bin:
    number: int
    residual: int
    sources: int = 0
    clusters: int = 0


def _iter_set_bits(bitmap: int) -> Iterator[int]:
    while bitmap:
        lowest_bit = bitmap & -bitmap
        yield lowest_bit
        bitmap ^= lowest_bit


class _OpenBins:
    """Open bins indexed by residual capacity. Sets of residuals are bitmaps, so the next set bit is the successor."""

    def __init__(self):
        self._by_residual: dict[int, list[_Bin]] = defaultdict(list)
        self._occupied = 0
        # Per source, the residuals at which every bin contains it (and the inverse map), so a hot source skips them.
        self._closed_to: dict[int, int] = defaultdict(int)
        self._shut_out: dict[int, int] = defaultdict(int)

    def add(self, bin_: _Bin) -> None:
        self._by_residual[bin_.residual].append(bin_)
        self._occupied |= 1 << bin_.residual
        for source_bit in _iter_set_bits(self._shut_out[bin_.residual] & ~bin_.sources):
            self._closed_to[source_bit] ^= 1 << bin_.residual
        self._shut_out[bin_.residual] &= bin_.sources

    def take_tightest(
        self, size: int, source_bit: int, cluster_bit: int
    ) -> _Bin | None:
        """Remove and return the fullest bin that fits ``size`` without a source or cluster conflict, if any."""
        for residual_bit in _iter_set_bits(
            (self._occupied & ~self._closed_to[source_bit]) >> size << size
        ):
            residual = residual_bit.bit_length() - 1
            bins = self._by_residual[residual]
            for index, bin_ in enumerate(bins):
                if not (bin_.sources & source_bit or bin_.clusters & cluster_bit):
                    self._occupied ^= residual_bit if len(bins) == 1 else 0
                    return bins.pop(index)
            if all(bin_.sources & source_bit for bin_ in bins):
                self._closed_to[source_bit] |= residual_bit
                self._shut_out[residual] |= source_bit
        return None


def _conflict_bits(labels: Sequence) -> Iterator[int]:
    """Map each repeated label to its own bit. Unique labels and nulls cannot conflict, so they map to 0."""
    repeated_labels = (
        label
        for label, count in Counter(labels).items()
        if count > 1 and label is not None
    )
    bit_positions = {label: position for position, label in enumerate(repeated_labels)}
    return (
        1 << bit_positions[label] if label in bit_positions else 0 for label in labels
    )


def best_fit(
    sizes: Sequence[int], sources: Sequence, clusters: Sequence, capacity: int
) -> list[tuple[int, int]]:
    """Return each item's (bin, offset) in input order. Ties go to the bin that reached that residual first."""
    bins, n_bins, placements = _OpenBins(), 0, []
    for size, source_bit, cluster_bit in zip(
        sizes, _conflict_bits(sources), _conflict_bits(clusters)
    ):
        bin_ = bins.take_tightest(size, source_bit, cluster_bit)
        if bin_ is None:
            bin_, n_bins = _Bin(n_bins, capacity), n_bins + 1
        placements.append((bin_.number, capacity - bin_.residual))
        if size < bin_.residual:
            bins.add(
                _Bin(
                    bin_.number,
                    bin_.residual - size,
                    bin_.sources | source_bit,
                    bin_.clusters | cluster_bit,
                )
            )
    return placements


def pack(
    items: DataFrame, capacity: int = 2048, *, shard_pieces: int = 20_000
) -> DataFrame:
    """Pack ``items`` (doc_id, n_tokens, source, cluster) into bins of ``capacity`` tokens.

    Returns one row per piece: doc_id, source, cluster, ``piece`` (zero-based), its ``token_start`` in the document,
    ``n_tokens``, ``bin_id`` and ``bin_offset``. No bin holds two pieces from the same source or cluster; null
    sources and clusters never conflict. Pieces of equal size are packed in id order, and duplicate rows are all
    packed. An item whose token count is null, zero or negative produces one empty piece with a null bin. Other
    columns are dropped.

    A shard has about ``shard_pieces`` pieces, and the result does not depend on how the input is partitioned.
    """
    tokens = F.greatest(F.col("n_tokens").cast("long"), F.lit(0))
    items = materialize(
        items.groupBy("doc_id", "source", "cluster", tokens.alias("tokens")).count()
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("tokens") - 1, F.lit(0)), F.lit(capacity)
    )
    pieces = (
        items.select("*", F.posexplode(starts).alias("piece", "token_start"))
        .withColumn(
            "n_tokens", F.least(F.col("tokens") - F.col("token_start"), F.lit(capacity))
        )
        .withColumn(
            "lot",
            F.explode(
                F.sequence(F.lit(0), F.col("count") - 1, F.lit(_COPIES_PER_BATCH))
            ),
        )
        .select(
            *_PIECE_COLUMNS,
            "lot",
            F.least(F.col("count") - F.col("lot"), F.lit(_COPIES_PER_BATCH)).alias(
                "copies"
            ),
        )
    )
    n_shards = (pieces.agg(F.sum("copies")).first()[0] or 0) // shard_pieces + 1

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [
                ("n_tokens", "descending"),
                *((name, "ascending") for name in _PIECE_COLUMNS[:-1]),
            ]
        )
        shard = shard.take(
            np.repeat(np.arange(len(shard)), shard["copies"].to_numpy())
        ).select(_PIECE_COLUMNS)
        sizes, sources, clusters = (
            shard[name].to_pylist() for name in ("n_tokens", "source", "cluster")
        )
        placements = np.zeros((len(shard), 2), np.int64)
        is_empty = np.equal(sizes, 0)
        placements[~is_empty] = np.reshape(
            best_fit([size for size in sizes if size], sources, clusters, capacity),
            (-1, 2),
        )
        shard = shard.append_column(
            "bin_id",
            pa.array(placements[:, 0] * n_shards + key[0].as_py(), mask=is_empty),
        )
        return shard.append_column(
            "bin_offset", pa.array(placements[:, 1], mask=is_empty)
        )

    prepare_workers(items.sparkSession)
    piece_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in pieces.select(*_PIECE_COLUMNS).dtypes
    )
    sharded = pieces.withColumn(
        "shard", F.pmod(F.xxhash64(*_PIECE_COLUMNS, "lot"), F.lit(n_shards))
    )
    return sharded.groupBy("shard").applyInArrow(
        pack_shard, f"{piece_schema}, bin_id long, bin_offset long"
    )


def exact_duplicate_cluster() -> Column:
    """Return a hash of the text as a cluster label shared by exact duplicates."""
    return F.xxhash64(sanitised_text())


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    *,
    cluster: Column | None = None,
) -> DataFrame:
    """Count tokens with the JSON tokenizer at ``tokenizer_path``, then :func:`pack` the documents.

    ``docs`` must have a ``source`` column. By default a cluster is a set of exact duplicates; pass a column of
    near-duplicate classes as ``cluster`` to separate those too.
    """
    cluster = exact_duplicate_cluster() if cluster is None else cluster
    labelled = docs.select("doc_id", "text", "source", cluster.alias("cluster"))
    return pack(with_token_counts(labelled, tokenizer_path), capacity)
