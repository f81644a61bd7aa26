"""Item-based collaborative filtering: recommend products that a buyer has not purchased yet.

The *co-purchase count* of two products is the number of buyers who bought both. Each product's counts, smoothed toward
overall popularity, give a conditional probability for every other product. A buyer's score for a product is the mean
of these probabilities over all the products they have purchased.

The result is exact, but products that cannot reach the top N are pruned (after Fagin, Lotem and Naor, 2003). Each
product has a list of its top neighbours and an upper bound (``ceiling``) on the rest. The lists for a buyer's products
give lower and upper bounds on every score, which usually leaves a few candidates (``finalists``). Otherwise, longer
lists are tried before falling back to a sum over all co-purchases.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.keys import hash_bucket
from tillstream.operators.joins import look_up, semi_join
from tillstream.operators.ranking import number_rows, get_top_n_per_group
from tillstream.runtime import materialise, scratch_tables, materialize

NUM_RECOMMENDATIONS = 10

# Weight of the popularity prior used for smoothing, as a pseudo-count of co-purchases.
_PRIOR_CO_PURCHASES = 100
# Relative tolerance: sums closer than this may differ only because of floating-point summation order.
_ROUNDING_TOLERANCE = 1e-11


def get_first_purchases(order_lines: DataFrame) -> DataFrame:
    """Return each distinct (``user_id``, ``sku_id``) with its earliest order time as ``first_ordered``."""
    valid_lines = order_lines.dropna(subset=["user_id", "sku_id"])
    return valid_lines.groupBy("user_id", "sku_id").agg(
        F.min("ordered_at").alias("first_ordered")
    )


@dataclass(frozen=True)
class _CoPurchaseCounts:
    """Co-purchase counts (``together``) per (``owned``, ``offered``) pair. Products are identified by sales rank.

    A reseller's basket would generate too many pairs, so ``pairs`` covers regular baskets only. Purchases in
    ``wide`` baskets are stored unaggregated and counted on demand.
    """

    pairs: DataFrame
    wide: DataFrame
    priors: DataFrame

    def with_wide_baskets(self, pairs: DataFrame) -> DataFrame:
        """Add wide-basket counts to ``together``, and count the owned product's wide baskets as ``wide_owners``."""
        buyers_by_product = self.wide.groupBy("owned").agg(F.collect_list("witness"))
        pairs = look_up(
            pairs, buyers_by_product.toDF("owned", "of_owned"), ["owned"], "left"
        )
        pairs = look_up(
            pairs, buyers_by_product.toDF("offered", "of_offered"), ["offered"], "left"
        )
        counts = {
            "together": F.expr(
                "nvl(together, 0) + nvl(array_size(array_intersect(of_owned, of_offered)), 0)"
            ),
            "wide_owners": F.expr("nvl(array_size(of_owned), 0)"),
        }
        return pairs.withColumns(counts).drop("of_owned", "of_offered")

    def leaders(self, buyers: DataFrame, depth: int) -> DataFrame:
        """Return the top ``depth`` neighbours of each product ``buyers`` own, with an upper bound on the rest."""
        owned = buyers.select(F.explode("basket").alias("owned")).distinct()
        # Products with no co-purchases have only their prior, so of those only the best sellers can make the list.
        popular = owned.select(
            "owned", F.explode(F.sequence(F.lit(1), F.lit(depth + 1))), F.lit(0)
        )
        candidates = (
            semi_join(self.pairs, owned, ["owned"]).union(popular).repartition("owned")
        )
        candidates = candidates.groupBy("owned", "offered").agg(
            F.max("together").alias("together")
        )
        candidates = look_up(candidates, self.priors, ["offered"]).withColumn(
            "pull", F.expr("together + prior")
        )
        top_pairs = self.with_wide_baskets(
            get_top_n_per_group(
                candidates, ["owned"], [F.desc("pull"), "offered"], depth + 1
            )
        )
        is_within_depth = F.col("rank_no") <= depth
        neighbours = top_pairs.groupBy("owned").agg(
            F.collect_list(
                F.when(is_within_depth, F.struct("offered", "together", "prior"))
            ).alias("listed"),
            F.max(
                F.when(is_within_depth, 0).otherwise(F.expr("pull + wide_owners"))
            ).alias("ceiling"),
        )
        return neighbours.select(
            "owned", "ceiling", "listed.offered", "listed.together", "listed.prior"
        )

    def summed(self, buyers: DataFrame) -> DataFrame:
        """Return each buyer's score contributions (``pull``) for co-purchased products, excluding the prior."""
        owned = buyers.select(
            "user_id",
            F.inline(F.arrays_zip("basket", "evidence")).alias("owned", "evidence"),
        )
        regular_terms = owned.join(self.pairs, "owned").selectExpr(
            "user_id", "offered", "together / evidence AS pull"
        )
        wide_matches = owned.join(self.wide, "owned").filter("witness != user_id")
        overlaps = wide_matches.groupBy("user_id", "witness").agg(
            F.sum(1 / F.col("evidence")).alias("pull")
        )
        return regular_terms.unionByName(
            overlaps.join(self.wide.toDF("witness", "offered"), "witness").drop(
                "witness"
            )
        )


@dataclass(frozen=True)
class Recommender:
    """Item-based co-purchase recommender.

    ``products`` holds each product's sales rank (``place``) by purchase ``share``. ``buyers`` holds each buyer's
    ``basket`` of product ranks and the corresponding normalising constants (``evidence``).
    """

    purchases: DataFrame
    buyers: DataFrame
    products: DataFrame
    purchase_count: int
    product_count: int

    @classmethod
    def fit(cls, purchases: DataFrame) -> "Recommender":
        """Rank products and build baskets. A product's ``evidence`` is the prior weight plus its total co-purchases."""
        purchases = materialise(purchases.select("user_id", "sku_id"))
        purchase_count = purchases.count()
        basket_size = F.count("*").alias("owns")
        with_basket_size = look_up(
            purchases, purchases.groupBy("user_id").agg(basket_size), ["user_id"]
        )
        normaliser = (F.sum(F.col("owns") - 1) + _PRIOR_CO_PURCHASES).alias("evidence")
        prior = (_PRIOR_CO_PURCHASES * F.count("*") / purchase_count).alias("prior")
        product_stats = with_basket_size.groupBy("sku_id").agg(
            (F.count("*") / purchase_count).alias("share"), prior, normaliser
        )
        products, product_count = number_rows(
            product_stats, [F.desc("share"), "sku_id"], "place"
        )
        owned = F.sort_array(
            F.collect_list(F.struct("sku_id", "place", "evidence"))
        ).alias("owned")
        baskets = (
            purchases.join(products, "sku_id")
            .groupBy("user_id")
            .agg(basket_size, owned)
        )
        buyers = baskets.selectExpr(
            "user_id", "owns", "owned.place AS basket", "owned.evidence AS evidence"
        )
        return cls(
            purchases, materialise(buyers), products, purchase_count, product_count
        )

    def recommend(
        self,
        size: int = NUM_RECOMMENDATIONS,
        *,
        tile_purchases: int = 16_384,
        tile_products: int = 512,
        depths: Sequence[int] = (64, 1024),
    ) -> DataFrame:
        """Return the top ``size`` products that each buyer has not purchased.

        Buyers are scored in hash buckets (tiles) of about ``tile_purchases`` purchases, trying each neighbour list
        length in ``depths`` in turn. A basket with more than ``tile_products`` products is wide: it is never expanded
        into pairs, and its buyer goes straight to exhaustive scoring. These settings affect performance only.
        """
        with scratch_tables(self.buyers.sparkSession) as write_scratch:
            buyers = write_scratch(self.buyers)
            is_wide = F.col("owns") > tile_products
            pending, wide_buyers, owned = (
                buyers.filter(~is_wide),
                buyers.filter(is_wide),
                F.explode("basket").alias("owned"),
            )
            pairs = pending.select(owned, "basket").select(
                "owned", F.explode("basket").alias("offered")
            )
            co_purchases = _CoPurchaseCounts(
                write_scratch(
                    pairs.filter("owned != offered")
                    .groupBy("owned", "offered")
                    .agg(F.count("*").alias("together"))
                ),
                write_scratch(
                    wide_buyers.select(F.col("user_id").alias("witness"), owned)
                ),
                write_scratch(self.products.selectExpr("place AS offered", "prior")),
            )
            resolved = []
            for depth in depths:
                if num_purchases := pending.agg(F.sum("owns")).first()[0]:
                    num_tiles = (
                        num_purchases * depth // (tile_purchases * depths[0]) + 1
                    )
                    pruned = write_scratch(
                        self._by_bounds(
                            pending,
                            write_scratch(co_purchases.leaders(pending, depth)),
                            size,
                            num_tiles,
                        )
                    )
                    resolved.append(pruned.filter("finalists IS NOT NULL"))
                    pending = pruned.filter("finalists IS NULL").drop("finalists")
            resolved.append(
                write_scratch(
                    self._by_full_sums(
                        write_scratch(pending.union(wide_buyers)), co_purchases, size
                    )
                )
            )
            candidates = reduce(DataFrame.unionByName, resolved)
            scored = self._scores(
                candidates,
                co_purchases,
                self.purchase_count // tile_purchases + 1,
                write_scratch,
            )
            return materialize(
                _top_recommendations(
                    scored.join(self.products.select("place", "sku_id"), "place"), size
                )
            )

    def _by_bounds(
        self, buyers: DataFrame, neighbours: DataFrame, size: int, num_tiles: int
    ) -> DataFrame:
        """Add ``finalists`` using score bounds, or null if a product outside the neighbour lists could qualify."""

        def prune_tile(buyers: pa.Table, neighbours: pa.Table) -> pa.Table:
            buyers, neighbours = buyers.drop_columns("tile"), neighbours.sort_by(
                "owned"
            )
            owned = neighbours["owned"].to_numpy()
            tail_bounds = neighbours["ceiling"].to_numpy()
            neighbour_ids, counts, priors = (
                np.stack(neighbours[name].to_numpy())
                for name in ("offered", "together", "prior")
            )
            margins = counts + priors - tail_bounds[:, None]
            candidates = []
            for basket, normalisers in zip(
                buyers["basket"].to_numpy(), buyers["evidence"].to_numpy()
            ):
                rows = owned.searchsorted(basket)
                weights = 1 / normalisers
                # Append the basket so that the buyer's own products are indexed along with the neighbours.
                product_ids, indices = np.unique(
                    np.append(neighbour_ids[rows], basket), return_inverse=True
                )
                indices, owned_indices = (
                    indices[: -len(basket)],
                    indices[-len(basket) :],
                )
                lower = np.zeros(len(product_ids))
                unseen_bound = tail_bounds[rows] @ weights
                lower[indices] = priors[rows].ravel() * weights.sum()
                lower += np.bincount(
                    indices, (counts[rows] * weights[:, None]).ravel(), len(product_ids)
                )
                upper = (
                    np.bincount(
                        indices,
                        (margins[rows] * weights[:, None]).ravel(),
                        len(product_ids),
                    )
                    + unseen_bound
                )
                lower[owned_indices], upper[owned_indices] = 0, -1
                threshold = (
                    np.partition(lower, -size)[-size] * (1 - _ROUNDING_TOLERANCE)
                    if len(lower) >= size
                    else 0
                )
                candidates.append(
                    product_ids[upper >= threshold]
                    if unseen_bound <= threshold
                    else None
                )
            return buyers.append_column(
                "finalists", pa.array(candidates, pa.list_(pa.int64()))
            )

        schema = buyers.withColumn(
            "finalists", F.lit(None).cast("array<long>")
        ).schema.toNullable()
        buyers = buyers.withColumn("tile", hash_bucket("user_id", num_tiles))
        required_products = (
            buyers.select("tile", F.explode("basket").alias("owned"))
            .distinct()
            .toDF("for_tile", "owned")
        )
        neighbours_by_tile = required_products.join(
            neighbours.hint("merge"), "owned"
        ).groupBy("for_tile")
        return (
            buyers.groupBy("tile")
            .cogroup(neighbours_by_tile)
            .applyInArrow(prune_tile, schema)
        )

    def _by_full_sums(
        self, buyers: DataFrame, co_purchases: _CoPurchaseCounts, size: int
    ) -> DataFrame:
        """Add ``finalists`` by exhaustively scoring each buyer's co-purchased products and the best sellers."""
        top_ranks = F.explode(F.sequence(F.lit(1), F.col("owns") + size))
        terms = co_purchases.summed(buyers).union(
            buyers.select("user_id", top_ranks, F.lit(0.0))
        )
        weights = buyers.selectExpr(
            "user_id",
            "aggregate(evidence, 0D, (total, each) -> total + 1 / each) AS weight",
        )
        candidates = (
            terms.groupBy("user_id", "offered")
            .agg(F.sum("pull").alias("pull"))
            .join(
                buyers.select("user_id", F.explode("basket").alias("offered")),
                ["user_id", "offered"],
                "left_anti",
            )
            .join(
                self.products.selectExpr("place AS offered", "sku_id", "prior"),
                "offered",
            )
            .join(weights, "user_id")
        )
        quantised_score = F.floor(
            F.log(F.expr("pull + prior * weight")) / _ROUNDING_TOLERANCE
        )
        top_n = get_top_n_per_group(
            candidates, ["user_id"], [F.desc(quantised_score), "sku_id"], size
        )
        return buyers.join(
            top_n.groupBy("user_id").agg(F.collect_list("offered").alias("finalists")),
            "user_id",
        )

    def _scores(
        self,
        buyers: DataFrame,
        co_purchases: _CoPurchaseCounts,
        num_tiles: int,
        write_scratch: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Compute the exact ``score`` of each buyer's candidates, identified by sales rank (``place``)."""

        def score_tile(buyers: pa.Table, pairs: pa.Table) -> pa.Table:
            keys = pairs["owned"].to_numpy() * stride + pairs["offered"].to_numpy()
            sort_order = np.argsort(keys)
            keys, smoothed_counts = (
                keys[sort_order],
                pairs["pull"].to_numpy()[sort_order],
            )
            baskets, normalisers, candidates = (
                buyers[name].to_numpy() for name in ("basket", "evidence", "finalists")
            )
            # Sum row by row so that tied scores stay tied regardless of the number of candidates.
            scores = [
                sum(
                    smoothed_counts[
                        keys.searchsorted(basket[:, None] * stride + candidate_ids)
                    ]
                    / basket_normalisers[:, None]
                )
                / len(basket)
                for basket, basket_normalisers, candidate_ids in zip(
                    baskets, normalisers, candidates
                )
            ]
            user_ids = buyers["user_id"].take(
                np.repeat(np.arange(len(buyers)), [*map(len, candidates)])
            )
            return pa.table(
                {
                    "user_id": user_ids,
                    "place": np.concatenate(candidates),
                    "score": np.concatenate(scores),
                }
            )

        stride = self.product_count + 1
        buyers = buyers.filter("size(finalists) > 0").withColumn(
            "tile", hash_bucket("user_id", num_tiles)
        )
        owned = buyers.selectExpr(
            "tile AS for_tile", "explode(basket) AS owned", "finalists"
        ).repartition("for_tile")
        required_pairs = owned.selectExpr(
            "for_tile", "owned", "explode(finalists) AS offered"
        ).distinct()
        pair_counts = co_purchases.with_wide_baskets(
            required_pairs.join(
                co_purchases.pairs.hint("merge"), ["owned", "offered"], "left"
            )
        )
        smoothed_pairs = pair_counts.join(co_purchases.priors, "offered").withColumn(
            "pull", F.expr("together + prior")
        )
        pairs_by_tile = write_scratch(
            smoothed_pairs.select("for_tile", "owned", "offered", "pull")
        ).groupBy("for_tile")
        schema = f"user_id {dict(buyers.dtypes)['user_id']}, place long, score double"
        return (
            buyers.groupBy("tile")
            .cogroup(pairs_by_tile)
            .applyInArrow(score_tile, schema)
        )

    def best_sellers(self, size: int = NUM_RECOMMENDATIONS) -> DataFrame:
        """Return the popularity baseline: the best-selling products that each buyer has not purchased."""
        # A buyer has purchased at most ``owns`` of the top ``owns + size`` products, so lower ranks cannot qualify.
        top_ranks = self.buyers.select(
            "user_id",
            F.explode(F.sequence(F.lit(1), F.col("owns") + size)).alias("place"),
        )
        popular = top_ranks.join(self.products, "place").selectExpr(
            "user_id", "sku_id", "share AS score"
        )
        return _top_recommendations(
            popular.join(self.purchases, ["user_id", "sku_id"], "left_anti"), size
        )

    def hit_rate(
        self, recommendations: DataFrame, holdout_purchases: DataFrame
    ) -> float | None:
        """Return the fraction of known buyers with holdout purchases who bought a recommended product."""
        hits = (
            holdout_purchases.join(recommendations, ["user_id", "sku_id"], "left")
            .groupBy("user_id")
            .agg((F.count("rank_no") > 0).cast("double").alias("hit"))
        )
        return (
            hits.join(self.buyers, "user_id", "left_semi").agg(F.avg("hit")).first()[0]
        )


def _top_recommendations(scored: DataFrame, size: int) -> DataFrame:
    top_n = get_top_n_per_group(scored, ["user_id"], [F.desc("score"), "sku_id"], size)
    return top_n.select("user_id", "rank_no", "sku_id", "score")
