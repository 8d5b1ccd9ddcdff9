"""SimHash fingerprints and groups against brute force."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from sieve.llm import simhash as S
from sieve.llm.components import connected_components


def groups_by_brute_force(prints: dict, radius: int) -> dict:
    root = {k: k for k in prints}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    ids = sorted(prints)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= radius:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: find(k) for k in ids}


def test_fingerprint_by_majority():
    text = "The cat\tSAT on\n\x0b the mat the cat sat É"
    words = "the cat sat on the mat the cat sat É".split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert S.simhash(text) == expected
    assert S.simhash(None) == S.simhash(" \n") == 0
    assert S.simhash("One two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert S.simhash("a b") == xxhash.xxh64_intdigest("a b".encode(), 42)


def test_long_text_in_steps(monkeypatch):
    text = " ".join(str(i % 977) for i in range(5000))
    whole = S.simhash(text)
    monkeypatch.setattr(S, "HASHES_AT_ONCE", 100)
    assert S.simhash(text) == whole


def test_groups_match_brute_force(spark):
    random.seed(5)
    prints = [random.getrandbits(64) for _ in range(40)] + [0, 1 << 63, (1 << 64) - 1]
    for base in prints[:25]:  # chains of neighbours, some just out of reach
        for _ in range(random.randrange(8)):
            for _ in range(random.randrange(5)):
                base ^= 1 << random.randrange(64)
            prints.append(base)
    signed = [int(np.uint64(p).astype(np.int64)) for p in dict.fromkeys(prints)]
    for radius in (1, 2, 3):
        links = S.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), radius)
        found = {r.node: r.root for r in connected_components(links).collect()}
        by_value = groups_by_brute_force({p: p & (1 << 64) - 1 for p in signed}, radius)
        assert {p: found.get(p, p) for p in signed} == by_value


def test_large_bucket_in_blocks():
    random.seed(6)
    # 3000 numbers in 16 free bits: several blocks, many links.
    members = np.array(random.sample(range(1 << 16), 3000), dtype=np.int64)
    got = {frozenset(g.tolist()) for g in S.linked_groups(members, 1)}
    roots = groups_by_brute_force({int(m): int(m) for m in members}, 1)
    expected: dict = {}
    for k, r in roots.items():
        expected.setdefault(r, set()).add(k)
    assert got == {frozenset(g) for g in expected.values() if len(g) > 1}


def test_documents_with_odd_rows(spark):
    rows = [(5, "a b c d e"), (3, "A b\nc  d e"), (9, None), (8, " "), (7, "x y"), (7, "x y"), (None, "x y"),
            (None, "only one"), (2, "something else entirely")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    got = S.near_duplicate_groups(df)
    assert sorted(map(str, [(r[0], r[2]) for r in got.collect()])) == sorted(map(str, [
        (5, 3), (3, 3), (9, 8), (8, 8), (7, 7), (7, 7), (None, 7), (None, None), (2, 2)]))
    assert S.near_duplicate_groups(df.limit(0)).count() == 0


def test_components_of_chains(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 102), (7, 7), (None, 4), (102, 100), (102, 100)]
    df = spark.createDataFrame(edges, "a long, b long")
    assert {r.node: r.root for r in connected_components(df).collect()} == {i: 0 for i in range(1, 61)} | {101: 100, 102: 100}
    assert connected_components(df.limit(0)).count() == 0
