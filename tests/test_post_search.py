"""Post search and mention ranks against plain Python."""

import math
from collections import Counter

import pytest
import regex

from sieve.operators.post_search import PostSearch, mention_rank
from sieve.session import scratch_path
from sieve.sources.tables import read_table


def bm25(rows, phrase):
    def words(text):
        return [w.lower() for w in regex.findall(r"[\p{L}\p{N}]+", text)]
    posts = {i: words(text) for i, text in rows}
    mean = sum(map(len, posts.values())) / len(posts)
    out = {}
    for word in set(words(phrase)):
        uses = {i: Counter(ws)[word] for i, ws in posts.items() if word in ws}
        rarity = math.log(1 + (len(posts) - len(uses) + 0.5) / (len(uses) + 0.5))
        for i, n in uses.items():
            matched, score = out.get(i, (0, 0.0))
            out[i] = matched + 1, score + rarity * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(posts[i]) / mean))
    return out


def ranks(links, people):
    """Power iteration in which those who mention nobody hand on to everyone."""
    rank = dict.fromkeys(people, 1 / len(people))
    for _ in range(300):
        idle = sum(r for p, r in rank.items() if not links.get(p))
        new = dict.fromkeys(people, (0.15 + 0.85 * idle) / len(people))
        for source, targets in links.items():
            for target in targets:
                new[target] += 0.85 * rank[source] / len(targets)
        rank = new
    return rank


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_scores(spark, data_root, folder):
    posts = read_table(spark, f"{data_root}/{folder}", "posts")
    rows = [(r.id, r.text) for r in posts.select("id", "text").collect()]
    index = PostSearch(spark, scratch_path(spark, "search"))
    index.build(posts)
    for phrase in ("Night market coffee", "coffee, COFFEE café", "wordthatnobodyuses", ""):
        found = {r.id: (r.matched, r.score) for r in index.find(phrase).collect()}
        wanted = bm25(rows, phrase)
        assert found.keys() == wanted.keys()
        assert all(found[i][0] == n and math.isclose(found[i][1], s, rel_tol=1e-9) for i, (n, s) in wanted.items())


def test_ranks_with_circles_and_silent_people(spark):
    posts = [("ann", "@bob @bob hello"), ("ann", "@bob hello"), ("bob", "@ann @cat"), ("cat", "@ann, x@bob"),
             ("dan", "@dan only me"), ("eve", ""), ("bob", "@Ann")]
    links = {"ann": {"bob"}, "bob": {"ann", "cat", "Ann"}, "cat": {"ann"}}
    wanted = ranks(links, {"ann", "bob", "cat", "dan", "eve", "Ann"})
    found = {r.person: r for r in mention_rank(spark.createDataFrame(posts, "author string, text string")).collect()}
    assert found.keys() == wanted.keys()
    assert all(math.isclose(found[p]["rank"], r, rel_tol=1e-3) for p, r in wanted.items())
    assert {p: r.mentioned_by for p, r in found.items()} == {"ann": 2, "bob": 1, "cat": 1, "Ann": 1, "dan": 0, "eve": 0}
