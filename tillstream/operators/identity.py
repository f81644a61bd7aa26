"""Identity resolution: group devices that are linked through shared sign-ins."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.values import non_empty, or_zero
from tillstream.operators.joins import look_up
from tillstream.runtime import materialise

_ORDERED_ITERATIONS = 3


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (a, b) with its ``component``, identified by a member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the member of its
    neighbourhood with the lowest hash. On average the graph shrinks by a constant factor per iteration regardless of
    topology, so long chains take O(log n) iterations. The first iterations rank by node id instead, which
    collapses a star centred on its smallest node in one step. Adjacency lists are never collected.
    """
    mappings = []
    for iteration in count():
        edges = materialise(
            edges.filter("a != b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
        if edges.isEmpty():
            break
        mapping = materialise(_find_min_neighbours(edges, iteration))
        mappings.append(mapping)
        for column in ("a", "b"):
            edges = (
                edges.join(mapping.toDF(column, "merged"), column)
                .drop(column)
                .withColumnRenamed("merged", column)
            )

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return labels


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    def rank_key(column: str) -> Column:
        rank = (
            F.lit(0)
            if iteration < _ORDERED_ITERATIONS
            else F.xxhash64(F.lit(iteration), column)
        )
        return F.struct(rank.alias("rank"), F.col(column).alias("node"))

    df = edges.select(
        F.least(rank_key("a"), rank_key("b")).alias("lower"),
        F.explode(F.array("a", "b")).alias("node"),
    )
    return df.groupBy("node").agg(F.min("lower")["node"].alias("component"))


def resolve_device_groups(events: DataFrame) -> DataFrame:
    """Return each device with its group id (the smallest device id) and the group's device and user counts."""
    sign_ins = materialise(
        events.select("mid", non_empty("uid").alias("uid")).distinct()
    )
    # Link each of a user's devices to the one with the smallest id, connecting them without generating all pairs.
    first_devices = (
        sign_ins.dropna().groupBy("uid").agg(F.min("mid").alias("first_mid"))
    )
    edges = look_up(sign_ins, first_devices, ["uid"]).selectExpr(
        "mid AS a", "first_mid AS b"
    )
    user_counts = first_devices.groupBy(F.col("first_mid").alias("mid")).agg(
        F.count("*").alias("users")
    )
    devices = materialise(
        sign_ins.select("mid")
        .distinct()
        .join(user_counts, "mid", "left")
        .join(find_connected_components(edges).toDF("mid", "component"), "mid", "left")
        .select("mid", "users", F.coalesce("component", "mid").alias("component"))
    )
    groups = devices.groupBy("component").agg(
        F.min("mid").alias("group_id"),
        F.count("*").alias("group_devices"),
        or_zero(F.sum("users")).alias("group_users"),
    )
    return look_up(devices, groups, ["component"]).drop("component", "users")
