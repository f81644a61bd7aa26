"""Approximate cosine nearest-neighbour search using stable projections and kd-trees (SRS; Sun et al., 2014).

Unit vectors are projected onto a few Gaussian directions, so the ratio of projected to true squared distance is
chi-square distributed. A search visits points in order of projected distance and verifies each against the
original vectors. It stops early once any point nearer than the current k-th neighbour would, with the requested
confidence, already have been visited.

The top levels of the kd-tree are fitted on a sample and partition all rows into shards; each shard's subtree is
built in the task that searches it. A query first searches its home shard, then every shard whose bounding box the
stopping test cannot prune. On data without low-dimensional structure, most shards are searched.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.arrays import to_list_array, enumerate_rows, run_offsets
from tillstream.llm.kdtree import KdTree
from tillstream.llm.tasks import Batches, make_sliced_udf, map_partitions
from tillstream.operators.ranking import get_top_n_per_group
from tillstream.runtime import scratch_tables, materialize

_LEAF_POINTS = 128
_CELLS_PER_BATCH = 1 << 20
# Floating-point tolerance, so that the stopping test always treats equal vectors alike.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. Each true neighbour is found with probability at least ``confidence``; 1 is exhaustive.

    The partition tree is fitted on about ``sample_rows`` rows, and a shard holds at most about ``shard_rows``.
    """

    k: int = 5
    confidence: float = 0.99
    projections: int = 10
    shard_rows: int = 8192
    sample_rows: int = 100_000

    @cached_property
    def reach(self) -> float:
        """The early-stopping limit on projected squared distance, as a multiple of the k-th true squared distance."""
        return chi_square_quantile(self.confidence, self.projections)


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile by bisection on the power series of the CDF."""
    if probability >= 1:
        return math.inf
    shape = degrees_of_freedom / 2
    low = 0.0
    high = 2.0 * degrees_of_freedom + 100
    for _ in range(60):
        half_mid = (low + high) / 4
        series = 1 + np.cumprod(half_mid / (shape + np.arange(1, 1000))).sum()
        cdf = series * math.exp(
            shape * math.log(half_mid) - half_mid - math.lgamma(shape + 1)
        )
        low, high = (2 * half_mid, high) if cdf < probability else (low, 2 * half_mid)
    return high


class _Vectors:
    """An embedding column as a matrix, with row norms and random projections of the unit vectors."""

    def __init__(self, embeddings: pa.Array, n_projections: int):
        lengths = embeddings.value_lengths().to_numpy()
        matrix = np.zeros((len(lengths), lengths.max()))
        matrix[enumerate_rows(lengths)] = embeddings.flatten().to_numpy()
        # Scaling by a power of two is exact, and avoids overflow or underflow when squaring extreme components.
        self.matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt(np.einsum("ij,ij->i", self.matrix, self.matrix))
        directions = np.random.default_rng(0).standard_normal(
            (matrix.shape[1], n_projections)
        )
        self.points = self.matrix @ directions / self.norms[:, None]

    def cosines(
        self, rows: np.ndarray, queries: "_Vectors", query_index: int
    ) -> np.ndarray:
        n_dims = min(self.matrix.shape[1], queries.matrix.shape[1])
        dots = np.einsum(
            "ij,j->i",
            self.matrix.take(rows, axis=0)[:, :n_dims],
            queries.matrix[query_index, :n_dims],
        )
        return dots / (self.norms[rows] * queries.norms[query_index])


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's approximate ``k`` nearest rows in ``vectors`` as query_id, rank, vec_id and score.

    Both inputs have an integer ``vec_id`` and an ``embedding``; other columns are ignored. ``score`` is the cosine
    similarity of the original vectors in double precision. Ties go to the smaller id. A query never matches its
    own id, and returns all rows if there are fewer than ``k``.

    Rows are dropped if the id or vector is null, or the vector is empty, zero, or has a null or non-finite
    component. Rows are deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are
    treated as zero-padded.
    """
    with scratch_tables(vectors.sparkSession) as store:
        index = _ShardedIndex(
            store(_limit_duplicate_vectors(_clean_vectors(vectors), search.k + 1)),
            search,
            store,
        )
        sharded_queries = store(index.with_home_shard(_clean_vectors(queries)))
        home_results = store(
            index.search(sharded_queries.dropna().withColumn("radius", F.lit(math.inf)))
        )

        radius = F.when(
            F.count("*") >= search.k, 2 - 2 * F.min("score") + _TOLERANCE
        ).alias("radius")
        radii = home_results.groupBy(F.col("query_id").alias("vec_id")).agg(radius)
        bounded_queries = sharded_queries.join(radii, "vec_id", "left").withColumn(
            "radius", F.coalesce("radius", F.lit(math.inf))
        )
        candidates = home_results.union(
            index.search(index.in_other_shards(bounded_queries))
        )

        top_k = get_top_n_per_group(
            candidates, ["query_id"], [F.desc("score"), "vec_id"], search.k, "rank"
        )
        return materialize(top_k.select("query_id", "rank", "vec_id", "score"))


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the ``exact`` neighbours (e.g. from an exhaustive search) present in ``retrieved``."""
    n_exact = exact.count()
    return (
        exact.join(retrieved, ["query_id", "vec_id"], "left_semi").count() / n_exact
        if n_exact
        else 1.0
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    ).dropna()
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid = typed.filter(is_finite & F.exists("embedding", lambda value: value != 0))
    return valid.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _limit_duplicate_vectors(rows: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids per distinct vector. Ties go to those, so the rest are never returned."""
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        rows.withColumn("number", row_number)
        .filter(F.col("number") <= max_copies)
        .drop("number")
    )


def _fit_partition_tree(rows: DataFrame, search: SearchConfig) -> KdTree:
    def project(embeddings: pa.Array) -> pa.Array:
        points = _Vectors(embeddings, search.projections).points
        return to_list_array(
            points.ravel(), np.arange(len(points) + 1) * search.projections
        )

    fraction = min(1.0, search.sample_rows / max(rows.count(), 1))
    point = make_sliced_udf(rows.sparkSession, project, "array<double>")("embedding")
    sample = (
        rows.sample(fraction, seed=0)
        .select(point)
        .toArrow()[0]
        .combine_chunks()
        .flatten()
        .to_numpy()
    )
    return KdTree(sample.reshape(-1, search.projections), search.shard_rows * fraction)


class _ShardedIndex:
    """Rows indexed by partition tree cell (leaf). Each cell is split into ``parts`` shards based on its row count."""

    def __init__(
        self,
        rows: DataFrame,
        search: SearchConfig,
        store: Callable[[DataFrame], DataFrame],
    ):
        self._search = search
        self._top = rows.sparkSession.sparkContext.broadcast(
            _fit_partition_tree(rows, search)
        )
        self._cell = make_sliced_udf(
            rows.sparkSession, partial(_assign_cells, self._top, search), "long"
        )("embedding")
        self._rows = store(rows.withColumn("cell", self._cell))
        self._parts = store(
            self._rows.groupBy("cell").agg(
                F.ceil(F.count("*") / search.shard_rows).alias("parts")
            )
        )

    def _shard(self, part: Column) -> Column:
        return (F.col("cell") + self._top.value.leaves * part).alias("shard")

    def _sharded(self, rows: DataFrame) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), "parts")
        return rows.join(self._parts, "cell", "left").select(
            "vec_id", "embedding", self._shard(part)
        )

    def with_home_shard(self, queries: DataFrame) -> DataFrame:
        """Assign each query a ``shard`` in its own cell, or null if that cell is empty."""
        return self._sharded(queries.withColumn("cell", self._cell))

    def in_other_shards(self, queries: DataFrame) -> DataFrame:
        """Replicate each query to every non-home shard that may contain a row within its ``radius``."""
        route = partial(_with_candidate_cells, self._top, self._search)
        return (
            map_partitions(
                queries, route, f"{queries.schema.toDDL()}, cells array<long>"
            )
            .selectExpr(
                "vec_id",
                "embedding",
                "radius",
                "shard AS home",
                "explode(cells) AS cell",
            )
            .join(self._parts, "cell")
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("shard", self._shard(F.col("part")))
            .filter("shard IS DISTINCT FROM home")
            .select("vec_id", "embedding", "shard", "radius")
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return the nearest rows in each query's ``shard`` that lie within its ``radius``."""
        combined = (
            self._sharded(self._rows)
            .unionByName(queries, allowMissingColumns=True)
            .repartition("shard")
        )
        sort_key = 2 * F.col("shard") + F.col("radius").isNotNull().cast("int")
        sorted_rows = combined.withColumn("turn", sort_key).sortWithinPartitions("turn")
        return map_partitions(
            sorted_rows,
            partial(_search_shards, self._search),
            "query_id long, vec_id long, score double",
        )


def _assign_cells(
    top: Broadcast, search: SearchConfig, embeddings: pa.Array
) -> pa.Array:
    return pa.array(top.value.leaf_of(_Vectors(embeddings, search.projections).points))


def _with_candidate_cells(
    top: Broadcast, search: SearchConfig, batches: Batches
) -> Batches:
    step = max(1, _CELLS_PER_BATCH // top.value.leaves)
    for queries in (
        batch[start : start + step]
        for batch in batches
        for start in range(0, len(batch), step)
    ):
        points_and_radii = zip(
            _Vectors(queries["embedding"], search.projections).points,
            queries["radius"].to_numpy(),
        )
        cells = [
            np.flatnonzero(top.value.gaps(point) <= search.reach * radius)
            for point, radius in points_and_radii
        ]
        yield queries.append_column("cells", pa.array(cells, pa.list_(pa.int64())))


def _turns(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[start:end]
            for start, end in pairwise(run_offsets(batch["turn"].to_numpy()))
        )


def _search_shards(search: SearchConfig, batches: Batches) -> Batches:
    """Index each shard's rows (even ``turn``), then stream its queries (odd ``turn``) without buffering them all."""
    for sort_key, group in groupby(
        _turns(batches), lambda batch: batch["turn"][0].as_py()
    ):
        if sort_key % 2 == 0:
            shard = _Shard(pa.concat_batches(list(group)), search)
        else:
            yield from map(shard.answer, group)


class _Shard:
    def __init__(self, rows: pa.RecordBatch, search: SearchConfig):
        self._search = search
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = _Vectors(rows["embedding"], search.projections)
        self._tree = KdTree(self._vectors.points, _LEAF_POINTS)

    def answer(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        vectors = _Vectors(queries["embedding"], self._search.projections)
        query_ids = queries["vec_id"].to_numpy()
        indexed_queries = enumerate(zip(query_ids, queries["radius"].to_numpy()))
        ids, scores = zip(
            *(
                self._nearest(vectors, i, query_id, radius)
                for i, (query_id, radius) in indexed_queries
            )
        )
        repeated_query_ids = np.repeat(
            query_ids, [len(neighbour_ids) for neighbour_ids in ids]
        )
        return pa.record_batch(
            {
                "query_id": repeated_query_ids,
                "vec_id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
        )

    def _nearest(
        self, queries: _Vectors, query_index: int, query_id: int, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find one query's top k. ``radius`` is a squared unit-vector distance already known to cover ``k`` rows."""
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for rows, projected_distances in self._tree.nearest_first(
            queries.points[query_index]
        ):
            if projected_distances[0] > self._search.reach * radius:
                break
            cosines = self._vectors.cosines(rows, queries, query_index)
            is_candidate = (2 - 2 * cosines <= radius) & (self._ids[rows] != query_id)
            ids = np.append(ids, self._ids[rows[is_candidate]])
            scores = np.append(scores, cosines[is_candidate])
            top_k = np.lexsort((ids, -scores))[: self._search.k]
            ids, scores = ids[top_k], scores[top_k]
            if len(top_k) == self._search.k:
                radius = min(radius, 2 - 2 * scores[-1] + _TOLERANCE)
        return ids, scores
