"""Nearest neighbours against brute force."""

import numpy as np

from sieve.llm import vantage_trees as V


def brute_force(rows, wanted, k):
    usable = [(i, np.array(v, float)) for i, v in rows
              if i is not None and v is not None and None not in v and np.isfinite(v).all() and any(v)]
    out = []
    for q, (i, v) in enumerate(usable):
        if wanted(i):
            near = sorted((float(np.sqrt(((v - w) ** 2).sum())), j) for p, (j, w) in enumerate(usable)
                          if p != q and len(v) == len(w))[:k]
            out += [(i, rank, j, round(d, 9)) for rank, (d, j) in enumerate(near, start=1)]
    return sorted(out)


def found(df):
    return sorted((*r[:3], round(r.score, 9)) for r in df.collect())


def test_exact_search_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 4)]) for i in range(900)]  # many ties and zero vectors
    rows += [(901, None), (902, [1.0, None, 2.0, 3.0]), (903, [float("nan")] * 4), (904, [float("inf"), 0.0, 0.0, 1.0]),
             (None, [1.0] * 4), (50, [1.0, 2.0, 0.5, 1.0]), (50, [1.0, 2.0, 0.5, 1.0])]
    rows += [(i, [1.0, float(i % 7)]) for i in range(950, 965)] + [(1000, [1.0] * 9), (905, [])]  # other lengths
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = V.nearest(df, "id % 50 = 0", k=7, shard_vectors=300)
    assert found(got) == brute_force(rows, lambda i: i % 50 == 0, 7)
    assert V.nearest(df.limit(0), "id % 50 = 0").count() == 0
    few = V.nearest(df.where("vec_id < 3"), "id = 0 or id = 1")
    assert {r["rank"] for r in few.collect()} <= {1, 2}


def test_a_vector_that_a_third_of_the_rows_share(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [1.0, 2.0, 3.0] if i % 3 == 0 else [float(x) for x in rng.normal(size=3)]) for i in range(1500)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert found(V.nearest(df, "id % 20 = 0", k=5, shard_vectors=100)) == brute_force(rows, lambda i: i % 20 == 0, 5)


def test_doubles_keep_their_precision(spark):
    rows = [(0, [1.0, 0.0]), (1, [16777218.0, 0.0])]  # a distance that no 32-bit float holds
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert V.nearest(df, "id = 0").first().score == 16777217.0


def test_queries_skip_regions_out_of_reach(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 6)) * 100
    rows = [(i, [float(x) for x in centres[i % 30] + rng.normal(size=6)]) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, vector array<double>")
    pivots = V.choose_pivots(df, 100)
    dealt = V.deal_to_regions(df, pivots, 100)
    index = V.build_index(dealt, pivots, "id < 30", 6, 1.0)
    queries = dealt.join(V.own_reach(index), "row")
    visits = sum(len(V.pickle.loads(r.queries)[0]) for r in V.route(queries, index, pivots, 6, 1.0).collect())
    assert index.count() >= 30 and visits < 30 * index.count() / 4


def test_relaxed_pruning_trades_recall():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(4000, 8)).astype(np.float32)
    tree = V.VantageTree(vectors, leaf=32)
    exact = np.argsort(V.distances(vectors[:100], vectors), axis=1)[:, :11]
    recall = [np.mean([len(set(a) & set(b)) / 11 for a, b in zip(
        tree.search(vectors[:100], 11, relax)[1], exact, strict=True)]) for relax in (1.0, 1.5, 4.0)]
    assert recall[0] == 1.0 and recall[1] > 0.9 and recall[2] <= recall[1]
