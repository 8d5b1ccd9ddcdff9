"""Nearest neighbours with one vantage-point tree per shard.

Vectors are dealt to regions, each around the nearest of some sampled pivots,
and regions to shards of bounded size; each shard's tree becomes one row of an
index table. A tree node splits its vectors at the median distance from a
vantage point; by the triangle inequality a query skips the side that cannot
hold a nearer vector. The same bound spares whole regions: a query first
searches its own shard, then visits only regions that reach within the radius
found there. A ``relax`` factor above one skips more and may miss some; one is
exact.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sieve.llm.staging import materialize

SHARD_VECTORS = 8192
BLOCK_QUERIES = 1024
LEAF_VECTORS = 128
# Pivots are sent to every task, so there are at most this many. Regions of
# larger tables have more shards instead.
MOST_PIVOTS = 4096
# Relative slack for rounding when a bound is compared with a distance.
ROUNDING = 1e-9
# Bytes of one step's differences between queries and vectors.
STEP_BYTES = 1 << 26


def distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision, query by vector."""
    queries, vectors = queries.astype(float), vectors.astype(float)
    step = max(1, STEP_BYTES // max(1, vectors.nbytes))
    return np.concatenate([np.sqrt(((queries[i:i + step, None, :] - vectors[None, :, :]) ** 2).sum(axis=2))
                           for i in range(0, max(1, len(queries)), step)])


def _within(bound: np.ndarray, reach: np.ndarray, relax: float) -> np.ndarray:
    return relax * bound <= reach * (1 + ROUNDING) + ROUNDING


class VantageTree:
    """``root`` is a leaf (array of positions) or a node: vantage position,
    largest inner distance, smallest outer distance, inner and outer tree.
    Of vectors equally near, the one at the smaller position comes first."""

    def __init__(self, vectors: np.ndarray, leaf: int = LEAF_VECTORS):
        self.vectors = vectors
        self.root = self._split(np.arange(len(vectors)), leaf)

    def _split(self, members: np.ndarray, leaf: int):
        if len(members) <= leaf:
            return members
        vantage = members[len(members) // 2]
        away = distances(self.vectors[vantage][None], self.vectors[members])[0]
        order = np.argsort(away, kind="stable")
        half = len(members) // 2
        return (vantage, away[order[half - 1]], away[order[half]],
                self._split(members[order[:half]], leaf), self._split(members[order[half:]], leaf))

    def search(self, queries: np.ndarray, k: int, relax: float = 1.0,
               reach: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Distances and positions of each query's ``k`` nearest, padded with
        infinity. Vectors farther than ``reach`` may be left out."""
        reach = np.full(len(queries), np.inf) if reach is None else reach
        best = np.full((len(queries), k), np.inf)
        places = np.full((len(queries), k), len(self.vectors))

        def visit(node, active: np.ndarray) -> None:
            if not len(active):
                return
            if not isinstance(node, tuple):
                far = np.concatenate([best[active], distances(queries[active], self.vectors[node])], axis=1)
                found = np.concatenate([places[active], np.broadcast_to(node, (len(active), len(node)))], axis=1)
                order = np.lexsort((found, far), axis=1)[:, :k]
                best[active] = np.take_along_axis(far, order, axis=1)
                places[active] = np.take_along_axis(found, order, axis=1)
                return
            vantage, inner_most, outer_least, inner, outer = node
            away = distances(queries[active], self.vectors[vantage][None])[:, 0]
            near_inner = away <= (inner_most + outer_least) / 2
            visit(inner, active[near_inner])
            visit(outer, active[~near_inner])
            for side, rest, bound in ((outer, near_inner, outer_least - away), (inner, ~near_inner, away - inner_most)):
                visit(side, active[rest & _within(bound, np.minimum(best[active, -1], reach[active]), relax)])

        visit(self.root, np.arange(len(queries)))
        return best, places


@lru_cache(maxsize=1)
def _shard(content: bytes) -> tuple[np.ndarray, np.ndarray, VantageTree]:
    return pickle.loads(content)


def _by_length(column: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, positions and matrix of the vectors of each length."""
    lengths = column.map(len).to_numpy()
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        yield int(length), places, np.stack(column.iloc[places].to_numpy())


def valid_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id, vector`` of rows with an id and a usable vector: not null, not
    all zero, all components finite. Float components stay floats, all others
    become doubles."""
    vector = F.col(vector_column)
    if table.schema[vector_column].dataType.simpleString() != "array<float>":
        vector = vector.cast("array<double>")
    unusable = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return table.where(F.col(id_column).isNotNull() & F.coalesce(
        ~unusable & F.exists(vector, lambda x: x != 0), F.lit(False))).select(
        F.col(id_column).cast("long").alias("id"), vector.alias("vector"))


def choose_pivots(vectors: DataFrame, shard_vectors: int = SHARD_VECTORS) -> dict[int, np.ndarray]:
    """Pivots by length of vector: a sample with about one for every shard,
    and at least one for every length that occurs."""
    lengths = vectors.groupBy(F.size("vector")).agg(F.count("*"), F.min_by("vector", "id")).collect()
    wanted = min(MOST_PIVOTS, -(-sum(n for _, n, _ in lengths) // shard_vectors))
    sample = vectors.orderBy(F.xxhash64("id", "vector"), "id").limit(wanted).select("vector").collect()
    pivots: dict[int, list] = {length: [vector] for length, _, vector in lengths}
    for (vector,) in sample:
        pivots[len(vector)].append(vector)
    return {length: np.unique(np.array(found, float), axis=0) for length, found in pivots.items()}


def deal_to_regions(vectors: DataFrame, pivots: dict[int, np.ndarray],
                    shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """``row, id, vector, length, pivot, part``: rows numbered and dealt to the
    region of a near pivot, and to parts of about ``shard_vectors`` rows."""
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, places, matrix in _by_length(batch["vector"]):
                own = pivots[length]
                nearest = np.concatenate([np.argmin((own ** 2).sum(axis=1) - 2 * matrix[i:i + BLOCK_QUERIES] @ own.T, axis=1)
                                          for i in range(0, len(matrix), BLOCK_QUERIES)])
                yield batch.iloc[places].assign(length=length, pivot=nearest)

    kind = vectors.schema["vector"].dataType.simpleString()
    numbered = vectors.select(F.monotonically_increasing_id().alias("row"), "id", "vector")
    dealt = materialize(numbered.mapInPandas(deal, f"row long, id long, vector {kind}, length int, pivot int"), "vectors")
    # One row per pivot.
    parts = dealt.groupBy("length", "pivot").agg(F.ceil(F.count("*") / shard_vectors).alias("parts"))
    return dealt.join(F.broadcast(parts), ["length", "pivot"]).withColumn(
        "part", F.pmod(F.xxhash64("row"), "parts").cast("int")).drop("parts")


def build_index(dealt: DataFrame, pivots: dict[int, np.ndarray], queries: str, k: int, relax: float) -> DataFrame:
    """One row per shard: its tree, its size and its least and largest distance
    from the pivot. ``rows`` are those that the condition ``queries`` selects,
    and ``reach`` is how far each one's ``k`` nearest of the shard lie."""
    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "row"])
        length, pivot, part = (int(group[c].iloc[0]) for c in ("length", "pivot", "part"))
        matrix = np.stack(group["vector"].to_numpy())
        tree = VantageTree(matrix)
        away = distances(pivots[length][pivot][None], matrix)[0]
        wanted = group["wanted"].to_numpy()
        reach = tree.search(matrix[wanted], k, relax)[0][:, -1]
        return pd.DataFrame({
            "length": [length], "pivot": [pivot], "part": [part], "size": [len(group)], "least": [away.min()],
            "most": [away.max()], "rows": [group["row"].to_numpy()[wanted]], "reach": [reach],
            "tree": [pickle.dumps((group["row"].to_numpy(), group["id"].to_numpy(), tree))]})

    marked = dealt.withColumn("wanted", F.coalesce(F.expr(queries), F.lit(False)))
    return materialize(marked.groupBy("length", "pivot", "part").applyInPandas(
        build, "length int, pivot int, part int, size long, least double, most double, rows array<long>, "
               "reach array<double>, tree binary"), "index")


def own_reach(index: DataFrame) -> DataFrame:
    """``row, reach`` of the rows that were searched in their own shard."""
    return index.select(F.explode(F.arrays_zip("rows", "reach")).alias("q")).select(
        F.col("q.rows").alias("row"), "q.reach")


def route(queries: DataFrame, index: DataFrame, pivots: dict[int, np.ndarray], k: int, relax: float) -> DataFrame:
    """``length, pivot, part, queries``: blocks of queries (``row, vector,
    reach``) for every shard that may hold one of their ``k`` nearest."""
    regions = index.groupBy("length", "pivot").agg(
        F.sum("size").alias("size"), F.min("least").alias("least"), F.max("most").alias("most"),
        F.count("*").alias("parts")).toPandas()  # one row per pivot

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, places, matrix in _by_length(batch["vector"]):
                near = regions[regions["length"] == length]
                for i in range(0, len(places), BLOCK_QUERIES):
                    block, vectors = batch.iloc[places[i:i + BLOCK_QUERIES]], matrix[i:i + BLOCK_QUERIES]
                    away = distances(vectors, pivots[length][near["pivot"]])
                    # Regions that lie within a distance as a whole hold k vectors within it.
                    whole = away + near["most"].to_numpy()
                    order = np.argsort(whole, axis=1)
                    enough = np.cumsum(near["size"].to_numpy()[order], axis=1) >= k
                    surely = np.where(enough, np.take_along_axis(whole, order, axis=1), np.inf).min(axis=1)
                    reach = np.minimum(block["reach"].to_numpy(), surely)
                    bound = np.maximum(away - near["most"].to_numpy(), near["least"].to_numpy() - away)
                    visits = _within(bound, reach[:, None], relax)
                    for region, visit in zip(near.itertuples(), visits.T, strict=True):
                        if visit.any():
                            content = pickle.dumps((block["row"].to_numpy()[visit], vectors[visit], reach[visit]))
                            yield pd.DataFrame({"length": length, "pivot": region.pivot, "part": range(region.parts),
                                                "queries": content})

    return queries.select("row", "vector", "reach").mapInPandas(
        send, "length int, pivot int, part int, queries binary")


def nearest(table: DataFrame, queries: str, k: int = 10, relax: float = 1.0, id_column: str = "vec_id",
            vector_column: str = "embedding", shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``k`` nearest rows of every row that the condition ``queries`` (on
    the column ``id``) selects: ``query_id, rank, <id>, score``.

    The query's own row is no candidate, equal vectors under other rows are.
    Repeated ids are searched and found row by row. Rows without an id or a
    usable vector take no part; vectors of different lengths are never near
    each other. Fewer candidates than ``k`` are all returned.
    """
    vectors = valid_vectors(table, id_column, vector_column)
    pivots = choose_pivots(vectors, shard_vectors)
    dealt = deal_to_regions(vectors, pivots, shard_vectors)
    # One more than asked for, since a row finds itself.
    index = build_index(dealt, pivots, queries, k + 1, relax)
    wanted = dealt.where(queries).select("row", "id", "vector")
    # Equal vectors are searched once, under the smallest row.
    distinct = materialize(wanted.join(own_reach(index), "row").groupBy("vector").agg(
        F.min("row").alias("row"), F.min("reach").alias("reach")), "queries")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tree, content in zip(batch["tree"], batch["queries"], strict=True):
                asking, matrix, reach = pickle.loads(content)
                rows, ids, shard = _shard(tree)
                far, places = shard.search(matrix, k + 1, relax, reach)
                kept = np.isfinite(far) & _within(far, reach[:, None], 1.0)
                yield pd.DataFrame({"asking": np.repeat(asking, kept.sum(axis=1)), "row": rows[places[kept]],
                                    "id": ids[places[kept]], "score": far[kept]})

    shard = ["length", "pivot", "part"]
    found = (index.select(*shard, "tree").join(route(distinct, index, pivots, k + 1, relax), shard)
             .select("tree", "queries").mapInPandas(search, "asking long, row long, id long, score double"))
    order = Window.partitionBy("asking").orderBy("score", "id", "row")
    found = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    askers = wanted.join(distinct.select("vector", F.col("row").alias("asking")), "vector").select(
        "asking", F.col("row").alias("own"), F.col("id").alias("query_id"))
    order = Window.partitionBy("own").orderBy("place")
    return (askers.join(found, "asking").where("row != own").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score"))
