"""Find near-duplicate classes with LSH banding of DartMinHash signatures, verifying every edge exactly.

A text is represented by its lowercased word shingles, weighted by count. Exact duplicates form one *node*,
identified by a 64-bit hash of the text. Nodes whose signatures match in a band share a bucket. Candidate pairs are
never enumerated. Instead, nodes are compared in *tiles* of bounded size, and each tile emits only the edges needed
to connect its similar nodes:

1. Each node is compared with the smallest node it shares a bucket with. This connects nearly all of a large cluster.
2. Buckets that still span several components are resolved exhaustively. Nodes with too many unique shingles to
   match any other are pruned. The remaining *strays* (nodes outside the bucket's largest component) are compared
   with the whole bucket, block by block.

The classes are therefore the connected components of all similar pairs that share a bucket.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm import darts
from tillstream.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    derive_hashes,
    enumerate_rows,
    group_duplicate_hashes,
    run_offsets,
)
from tillstream.llm.bundles import map_with_duplicate_flags
from tillstream.llm.documents import (
    join_annotations,
    document_key,
    document_key_type,
    sanitised_text,
)
from tillstream.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_groups,
    map_slices,
    iter_slices,
)
from tillstream.llm.words import hash_words, hash_shingles
from tillstream.operators.identity import find_connected_components
from tillstream.operators.joins import look_up
from tillstream.runtime import scratch_tables, materialize

Materialiser = Callable[[DataFrame], DataFrame]

# Per-node overhead added to the text size when sizing blocks, which bounds the number of nodes in a tile.
_NODE_BYTES = 4096
# Maximum size of the broadcast candidate bitmap, in 64-bit words. Saturation only causes more false positives.
_BITMAP_WORDS = 1 << 18


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingles have a weighted Jaccard similarity of at least ``threshold``.

    A pair at similarity s shares no bucket with probability ``(1 - s ** band_rows) ** bands``. With the defaults
    that is 3e-6 at 0.8 and 4e-13 at 0.9. ``block_bytes`` controls the tile size and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    block_bytes: int = 2 << 20

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return each shingle's text index and hash, plus a ragged array of the indices of repeats within a text."""
        text_indices, shingles = hash_shingles(
            *hash_words(pc.utf8_lower(texts)), self.shingle_words
        )
        return (
            text_indices,
            shingles,
            *group_duplicate_hashes(
                shingles + text_indices.view(np.uint64) * GOLDEN_GAMMA
            ),
        )

    def weighted_shingles(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, hash and count of each text's distinct shingles, ordered by text."""
        text_indices, shingles, duplicate_indices, group_offsets = self._shingles(texts)
        counts = np.ones(len(shingles), np.int64)
        counts[duplicate_indices] = 0
        counts[duplicate_indices[group_offsets[:-1]]] = np.diff(group_offsets)
        is_first = counts > 0
        return text_indices[is_first], shingles[is_first], counts[is_first]

    def occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's text index and hash, rehashing repeats to get unweighted sets of equal similarity."""
        text_indices, shingles, duplicate_indices, group_offsets = self._shingles(texts)
        _, occurrence = enumerate_rows(np.diff(group_offsets))
        rehash_indices = duplicate_indices[occurrence > 0]
        shingles[rehash_indices] = derive_hashes(
            shingles[rehash_indices], occurrence[occurrence > 0]
        )
        return text_indices, shingles

    def buckets(self, texts: pa.Array) -> pa.Array:
        """Return the LSH bucket keys of each text, one hash per signature band."""
        signatures = darts.compute_signatures(
            *self.weighted_shingles(texts), self.bands * self.band_rows
        )
        keys = (
            signatures.reshape(-1, self.band_rows)
            .sum(axis=1, dtype=np.uint64)
            .view(np.int64)
        )
        return to_list_array(keys, np.arange(len(texts) + 1) * self.bands)


def with_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id``, ``class_size`` (in rows) and ``is_representative`` to ``docs``.

    A class's representative is the document with the smallest id, and that id is the ``class_id``. Null ids sort
    last, and ties are broken by text hash. A text shorter than a shingle is one shingle, so it matches only
    texts with the same words. All texts without words, including null texts, form one class.
    """
    columns = ("class_id", "class_size", "is_representative")
    return join_annotations(
        docs,
        document_key(),
        _classes(docs, config),
        lambda row: {name: row[name] for name in columns},
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, the representative, from each class of :func:`with_duplicate_classes`."""
    representatives = _classes(docs, config).filter("is_representative").select("doc")
    # Spark also applies the row limit before the shuffle, so a heavily duplicated row does not cause skew.
    row_number = F.row_number().over(
        Window.partitionBy("doc").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    # Match the join key types exactly so that the join reuses that shuffle.
    keyed = docs.select(
        document_key().cast(document_key_type(docs)).alias("doc"),
        F.struct("*").alias("row"),
    )
    return (
        keyed.withColumn("copy", row_number)
        .filter("copy = 1")
        .join(representatives, "doc")
        .select("row.*")
    )


def _classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_buckets(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes = pc.binary_length(batch["text"]).cast(pa.int64())
        return pa.record_batch(
            {
                "doc": batch["doc"],
                "bytes": sizes,
                "buckets": config.buckets(batch["text"]),
            }
        )

    texts = docs.select(document_key().alias("doc"), sanitised_text().alias("text"))
    node = F.col("doc.digest").alias("node")
    with scratch_tables(docs.sparkSession) as store:
        doc_buckets = store(
            map_slices(
                texts,
                "text",
                compute_buckets,
                f"doc {document_key_type(docs)}, bytes long, buckets array<long>",
            )
        )
        nodes = doc_buckets.select(node, "bytes", "buckets").distinct()
        members = store(
            _find_candidate_members(nodes, doc_buckets.count(), config.bands)
        )
        candidates = _prefilter_texts(
            texts.select(node, "text"), members
        ).dropDuplicates(["node"])
        candidates = store(
            candidates.join(members.select("node").distinct(), "node", "left_semi")
        )
        components = _find_components(members, candidates, config, store)

        doc_counts = doc_buckets.groupBy("doc").count().select("doc", "count", node)
        labelled = store(_with_components(doc_counts, components).drop("node"))
        representative = F.min(F.struct(F.col("doc.doc_id").isNull(), "doc"))["doc"]
        classes = labelled.groupBy("component").agg(
            representative.alias("first"), F.sum("count").alias("class_size")
        )
        return materialize(
            look_up(labelled, classes, ["component"]).selectExpr(
                "doc",
                "first.doc_id AS class_id",
                "class_size",
                "doc = first AS is_representative",
            )
        )


def _find_candidate_members(
    nodes: DataFrame, estimated_nodes: int, bands: int
) -> DataFrame:
    """Return each ``node`` and its ``bytes`` once for every ``bucket`` it shares with another node."""

    def iter_bucket_records(batches: Batches) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in iter_slices(batches, "buckets", 8 * SLICE_BYTES):
            node_ids, sizes = (
                np.repeat(batch[name].to_numpy(), bands) for name in ("node", "bytes")
            )
            yield batch["buckets"].flatten().to_numpy(), node_ids, sizes

    def select_shared_buckets(
        records: np.ndarray, is_duplicate: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            list(records[is_duplicate].T), ["bucket", "node", "bytes"]
        )

    return map_with_duplicate_flags(
        nodes,
        iter_bucket_records,
        select_shared_buckets,
        "bucket long, node long, bytes long",
        estimated_nodes * bands,
    )


def _prefilter_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Filter ``texts`` to ``members`` before any shuffle, using a fixed-size bitmap that allows false positives."""
    word = F.pmod(F.shiftright("node", 6), F.lit(_BITMAP_WORDS))
    bit = F.expr("shiftleft(1L, int(node & 63))")
    bitmap = members.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return texts.join(
        F.broadcast(bitmap),
        (word == F.col("word")) & (bit.bitwiseAND(F.col("bits")) != 0),
        "left_semi",
    )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_components(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig, store: Materialiser
) -> DataFrame:
    """Return the ``component`` of every ``node`` that has at least one edge."""
    bucket_pivots = members.groupBy("bucket").agg(F.min("node").alias("pivot"))
    nodes = store(
        look_up(members, bucket_pivots, ["bucket"])
        .groupBy("node", "bytes")
        .agg(F.min("pivot").alias("bucket"))
    )
    non_pivots = nodes.filter("node != bucket")
    pivots = nodes.drop("bucket").join(
        non_pivots.selectExpr("bucket AS node", "bucket").distinct(), "node"
    )
    pivot_groups = non_pivots.unionByName(pivots).selectExpr(
        "*", "node AS component", "node = bucket AS is_stray"
    )
    components = find_connected_components(
        store(_find_similarity_edges(store(pivot_groups), texts, config))
    )

    unresolved = store(_find_unresolved_members(_with_components(members, components)))
    unresolved_texts = texts.join(
        unresolved.select("node").distinct(), "node", "left_semi"
    )
    unmatchable = _find_unmatchable_nodes(
        unresolved_texts, nodes.agg(F.sum("bytes")).first()[0] or 0, config
    )
    unresolved = store(
        _find_unresolved_members(
            unresolved.drop("is_stray").join(store(unmatchable), "node", "left_anti")
        )
    )
    merged = find_connected_components(
        store(_find_similarity_edges(unresolved, texts, config))
    )
    relabelled = _with_components(components.toDF("member", "node"), merged).selectExpr(
        "member AS node", "component"
    )
    return relabelled.union(merged).distinct()


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets with several components. ``is_stray`` marks those outside the largest one.

    Buckets with identical members are deduplicated.
    """
    bucket_components = members.groupBy("bucket", "component").agg(
        F.count("*").alias("nodes"), F.bit_xor("node").alias("roster")
    )
    buckets = bucket_components.groupBy("bucket").agg(
        F.max(F.struct("nodes", "component"))["component"].alias("largest"),
        F.bit_xor("roster").alias("roster"),
        F.count("*").alias("components"),
    )
    unresolved = look_up(members, buckets.filter("components > 1"), ["bucket"])
    is_stray = (F.col("component") != F.col("largest")).alias("is_stray")
    return unresolved.select(
        F.col("roster").alias("bucket"), "node", "bytes", "component", is_stray
    ).distinct()


def _find_unmatchable_nodes(
    texts: DataFrame, max_total_bytes: int, config: SimilarityConfig
) -> DataFrame:
    """Return the nodes that share too few shingles with all others combined to reach the threshold with any one.

    This prunes the large buckets caused by shared boilerplate, in time linear in their size.
    """

    def iter_shingle_records(batches: Batches) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in iter_slices(batches, "text"):
            text_indices, hashes = config.occurrences(batch["text"])
            yield hashes, batch["node"].to_numpy()[text_indices], np.bincount(
                text_indices
            )[text_indices]

    def count_unique_shingles(
        records: np.ndarray, is_duplicate: np.ndarray
    ) -> pa.RecordBatch:
        _, nodes, sizes = records.compress(~is_duplicate, axis=0).T
        order = np.argsort(nodes)
        offsets = run_offsets(nodes[order])
        first_indices = order[offsets[:-1]]
        return pa.record_batch(
            {
                "node": nodes[first_indices],
                "size": sizes[first_indices],
                "count": np.diff(offsets),
            }
        )

    # A word and its trailing space take at least two bytes, which bounds the shingle count.
    partial_counts = map_with_duplicate_flags(
        texts,
        iter_shingle_records,
        count_unique_shingles,
        "node long, size long, count long",
        max_total_bytes // 2,
    )
    counts = partial_counts.groupBy("node", "size").agg(F.sum("count").alias("count"))
    return counts.filter(
        (F.col("size") - F.col("count")) / F.col("size") < config.threshold
    ).select("node")


def _find_similarity_edges(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges (a, b) connecting the components of similar pairs in a bucket where either node is a stray."""

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("bytes") + _NODE_BYTES)) / config.block_bytes
        )

    def find_tile_edges(tiles: pa.RecordBatch) -> Batches:
        text_indices, hashes = config.occurrences(tiles["text"])
        offsets = run_offsets(text_indices)
        components = tiles["component"].to_numpy()
        edges = []
        for start, end in pairwise(run_offsets(tiles["group"].to_numpy())):
            shingle_sets = (
                hashes[offsets[start] : offsets[end]],
                offsets[start : end + 1] - offsets[start],
            )
            edges.extend(
                _find_spanning_edges(
                    *shingle_sets, components[start:end], config.threshold
                )
            )
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
        )

    # Within a bucket, blocks of strays are numbered first. A tile pairs one of them with any other block.
    is_stray = F.col("is_stray")
    stray_blocks = F.col("strays")
    other_blocks = F.col("others")
    block_counts = members.groupBy("bucket").agg(
        count_blocks(is_stray).alias("strays"), count_blocks(~is_stray).alias("others")
    )
    block = F.when(is_stray, F.pmod("node", stray_blocks)).otherwise(
        stray_blocks + F.pmod("node", other_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_stray, stray_blocks + other_blocks).otherwise(stray_blocks) - 1,
    )
    replicated = look_up(members, block_counts, ["bucket"]).withColumn(
        "partner", F.explode(F.array_remove(partner_blocks, block))
    )
    tile_id = F.xxhash64(
        "bucket", F.least(block, "partner"), F.greatest(block, "partner")
    )
    tile_texts = (
        replicated.select(tile_id.alias("group"), "node", "component")
        .join(texts, "node")
        .drop("node")
    )
    return map_groups(tile_texts, "text", find_tile_edges, "a long, b long")


def _find_spanning_edges(
    hashes: np.ndarray, offsets: np.ndarray, components: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a star graph for each group of components connected by similar sets.

    Each traversal starts from one component and compares every visited set with only the unvisited ones, so a
    cluster of duplicates takes a single pass.
    """
    # Only elements found in several sets can be in an intersection, and a set with too few of them has no edge.
    duplicate_indices, group_offsets = group_duplicate_hashes(hashes)
    elements = np.full(len(hashes), -1)
    elements[duplicate_indices] = np.repeat(
        np.arange(len(group_offsets) - 1), np.diff(group_offsets)
    )
    shared = np.flatnonzero(elements >= 0)
    set_sizes = np.diff(offsets)
    elements = elements.take(shared)
    offsets = np.searchsorted(shared, offsets)
    shared_counts = np.diff(offsets)
    in_current_set = np.zeros(len(group_offsets), np.int32)
    is_candidate = (shared_counts > 0) & (shared_counts / set_sizes >= threshold)
    unvisited = np.flatnonzero(is_candidate)
    unvisited_elements = elements[np.repeat(is_candidate, shared_counts)]
    while len(unvisited) > 1:
        root = components[unvisited].min()
        reached, frontier = [root], []
        while True:
            if reached:
                is_unvisited = (components[unvisited, None] != reached).all(axis=1)
                frontier.extend(unvisited[~is_unvisited])
                unvisited, unvisited_elements = (
                    unvisited[is_unvisited],
                    unvisited_elements[
                        np.repeat(is_unvisited, shared_counts[unvisited])
                    ],
                )
                unvisited_starts = (
                    np.cumsum(shared_counts[unvisited]) - shared_counts[unvisited]
                )
            if not frontier or not len(unvisited):
                break
            current = frontier.pop()
            current_elements = elements[offsets[current] : offsets[current + 1]]
            in_current_set[current_elements] = 1
            overlaps = np.add.reduceat(
                in_current_set.take(unvisited_elements),
                unvisited_starts,
                dtype=np.int32,
            )
            in_current_set[current_elements] = 0
            similar = unvisited[
                overlaps / (set_sizes[current] + set_sizes[unvisited] - overlaps)
                >= threshold
            ]
            reached = sorted(set(components[similar].tolist()))
            yield from ((root, component) for component in reached)
