"""Connected components of an undirected graph, for graphs of any size.

Alternates two steps on the edge table until it no longer changes: every
node hands its larger neighbours to its smallest neighbour, then every node
hands its smaller neighbours to the smallest of them. What remains is one
star per component, centred on its smallest node. Each step is a minimum per
node (pre-aggregated before the shuffle) and one join; no neighbour list is
ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.llm.staging import materialize


def _link_to_smallest_neighbour(edges: DataFrame) -> DataFrame:
    both = edges.select("node", "root").unionByName(
        edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    smallest = both.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("least_root"))
    return edges.join(smallest, "root").select(
        "node", F.least("root", "least_root").alias("root"))


def _link_smaller_neighbours(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("node").agg(F.min("root").alias("least_root"))
    moved = (edges.join(smallest, "node").where(F.col("root") != F.col("least_root"))
             .select(F.col("root").alias("node"), F.col("least_root").alias("root")))
    return moved.unionByName(smallest.withColumnRenamed("least_root", "root"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that an edge touches, but the roots themselves.

    ``edges`` has two columns of one orderable type; self-loops, repeats and
    nulls are ignored. Returns ``node, root`` with one row per node that is
    not the smallest of its component; no edges give no rows.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = materialize(
        edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(),
        "links")
    state = _state(edges)
    while True:
        edges = materialize(_link_smaller_neighbours(_link_to_smallest_neighbour(edges).distinct()).distinct(),
                            "links")
        before, state = state, _state(edges)
        if state == before:
            return edges
