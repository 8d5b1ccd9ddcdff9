"""Periodic runs against a search of every period at every place."""

import random

from pyspark.sql import functions as F

from sieve.llm import jobs
from sieve.llm import periodic_runs as R


def runs_by_brute_force(words):
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted((start, length, q) for (start, length), q in found.items())


def looping_texts(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        words = []
        while len(words) < rng.choice([5, 40, 300]):
            part = [rng.choice("abc") for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 17, 40]))]
            words += (part * rng.choice([1, 3, 4, 5, 9]))[:rng.randrange(1, 400)]
        yield " ".join(words)


def test_runs_match_brute_force(spark):
    texts = [*looping_texts(3, 300), "", None, " \t\n", "a " * 5, "a\ta\na a\x0ba a", "a a " * 6,
             "x " * 4000, " ".join(f"{i % 700}" for i in range(5000))]
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, texts[1]), (0, texts[0]), (None, "b " * 9)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("clash"))
    got = R.with_runs(df).collect()
    assert len(got) == len(rows)
    expected = []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        runs = runs_by_brute_force(words)
        dropped = {i for s, length, q in runs for i in range(s + q, s + length)}
        expected.append((str(doc_id), runs, b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()))
    assert sorted((str(r.doc_id), [tuple(x) for x in r.runs], r.collapsed_text) for r in got) == sorted(expected)


def test_report_names_the_longest_run(spark):
    df = spark.createDataFrame([(1, "x y x y x y x y z z z z z z z z"), (2, "none here"), (3, None)],
                               "doc_id long, text string")
    got = {r.doc_id: r for r in jobs.report_runs(df).collect()}
    assert (got[1].n_runs, got[1].start, got[1].length, got[1].period, got[1].exponent_milli) == (2, 0, 8, 2, 4000)
    assert (got[2].n_runs, got[2].start, got[2].exponent_milli) == (0, None, None)
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert (got[2].runs_sha256, got[3].runs_sha256, got[3].collapsed_sha256) == (empty,) * 3
    assert jobs.report_runs(df.limit(0)).count() == 0
