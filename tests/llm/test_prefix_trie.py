"""The prefix trie against one built prefix by prefix."""

import hashlib
import random

import pytest

from sieve.llm import prefix_trie as P


def trie_by_brute_force(conversations):
    """conversations: id -> list of (role, text)."""
    members = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    children = {}
    for prefix in members:
        if prefix:
            children.setdefault(prefix[:-1], []).append(prefix)
    rows = []
    for prefix, ids in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(prefix))
        rows.append((min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids),
                     len(children.get(prefix, [])), sum(p not in children for p in below),
                     sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(map(str, rows))


def forked_conversations(seed, count):
    """Made-up chats that share openings."""
    rng = random.Random(seed)
    made = {0: []}
    for i in range(1, count):
        start = made[rng.choice(list(made))]
        kept = start[:rng.randrange(len(start) + 1)] if rng.random() < .8 else start
        made[i * 7 - 30] = kept + [(rng.choice(["user", "assistant"]), rng.choice(["hi", "é", "", "no way"]))
                                   for _ in range(rng.choice([0, 0, 1, 2, 6]))]
    return made


def as_tables(spark, conversations):
    turns = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return (spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"),
            spark.createDataFrame([(c,) for c in conversations], "conv_id long"))


@pytest.mark.parametrize("batch_rows", [3, 10000])
def test_nodes_match_brute_force(spark, batch_rows):
    made = forked_conversations(5, 250)
    many_copies = {1000 + i: [("user", "hello"), ("assistant", "hi")] for i in range(60)}
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        for conversations in (made, made | many_copies, {4: []}, {5: [("a", "b")]}):
            got = P.prefix_trie(*as_tables(spark, conversations)).collect()
            assert sorted(str(tuple(r)) for r in got) == trie_by_brute_force(conversations)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_odd_turns(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (1, 3, "user", "x"), (1, 3, "user", "x"),
            (None, 0, "user", "nobody"), (2, 9, "user", "first"), (2, 10, "", ""), (3, 1, "user", "first " * 50_000)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    expected = trie_by_brute_force({1: [("user", "first"), ("", ""), ("user", "x"), ("user", "x")],
                                    2: [("user", "first"), ("", "")], 3: [("user", "first " * 50_000)]})
    clashing = df.selectExpr("*", "1 as depth", "'x' as path")
    assert sorted(str(tuple(r)) for r in P.prefix_trie(clashing).collect()) == expected
    assert P.prefix_trie(df.limit(0)).count() == 0
