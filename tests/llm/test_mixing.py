"""Sampling probabilities meet the target shares."""

import random

from pyspark.sql import functions as F

from sieve.llm import mixing as M


def test_expected_tokens_meet_every_margin(spark):
    rng = random.Random(4)
    cells = [(f"s{s}", f"l{lang}", f"t{t}", rng.randint(50, 3000) * (10 if s == 0 else 1))
             for s in range(6) for lang in range(3) for t in range(3) if rng.random() < 0.9]
    df = spark.createDataFrame(cells, "source string, lang string, topic string, tokens long")
    targets = {m: M.token_targets(df, m, M.even_shares(df, m), 0.4) for m in M.MARGINS}
    fitted = M.fit_probabilities(df, targets, 0.4)
    assert fitted.where("probability <= 0 or probability > 1").count() == 0
    for margin, target in targets.items():
        got = {r[0]: r[1] for r in fitted.groupBy(margin).agg(F.sum(F.expr("tokens * probability"))).collect()}
        for name, wanted in target.collect():
            assert abs(got[name] - wanted) <= 0.01 * wanted


def test_sample_follows_probabilities_and_keeps_odd_rows_apart(spark):
    rng = random.Random(5)
    rows = [(i, "word " * rng.randint(5, 60) + ("a@b.example" if i % 10 == 0 else ""),
             "en" if i % 4 else None, "hot" if i % 3 else f"s{i % 7}") for i in range(4000)]
    rows += [(9000, None, "en", "hot"), (9001, " ", None, None), (None, "one", "en", "hot")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("draw", F.lit("x"))
    mixed = M.mix(df)
    assert mixed.columns == [*df.columns, "topic", "tokens", "probability", "sampled"]
    out = mixed.collect()
    assert len(out) == len(rows) and {r.draw for r in out} == {"x"}
    assert not [r for r in out if r.doc_id in (9000, 9001) and r.sampled]
    drawn = sum(r.tokens for r in out if r.sampled)
    assert 0.5 < drawn / sum(r.tokens for r in out) < 1
    half = M.mix(df, size=0.5).where("sampled").agg(F.sum("tokens")).first()[0]
    assert abs(half / sum(r.tokens for r in out) - 0.5) < 0.03
    assert sorted(map(str, out)) == sorted(map(str, M.mix(df.repartition(3)).collect()))
    assert M.mix(df.limit(0)).count() == 0


def test_given_shares_are_met_or_reported(spark):
    rows = [(i, "ten words of text that all of these rows share", "en" if i % 2 else "de",
             "big" if i % 10 else ("small" if i % 20 else None)) for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    source = spark.createDataFrame([("big", 0.75), ("small", 0.25)], "source string, share double")
    mixed = M.mix(df, shares={"source": source})
    # 200 rows are a quarter of the largest sample that has these shares, and no row without a source is wanted.
    assert mixed.where("source is null and sampled").count() == 0
    assert abs(mixed.agg(F.sum("probability")).first()[0] - 800) < 30
    assert {r.name: r.met for r in M.shares_reached(mixed, {"source": source}).collect()} == {
        "big": True, "small": True, None: True}
    lacking = spark.createDataFrame([("big", 0.5), ("absent", 0.5)], "source string, share double")
    report = M.shares_reached(M.mix(df, shares={"source": lacking}), {"source": lacking}).collect()
    assert {r.name: (round(r.reached, 2), r.met) for r in report} == {
        "big": (1.0, False), "absent": (0.0, False), "small": (0.0, True), None: (0.0, True)}


def test_present_shares_keep_everything(spark):
    df = spark.createDataFrame([(i, "some words", "en", f"s{i % 3}") for i in range(300)],
                               "doc_id long, text string, lang string, source string")
    assert M.mix(df, evenness=1.0).where("sampled").count() == 300


def test_topics(spark):
    df = spark.createDataFrame([("Licensed under X",), ("write to me@site.example",), ("call 5551234",), ("",)], "t string")
    assert [r[0] for r in df.select(M.topic_of(F.col("t"))).collect()] == ["licences", "contacts", "figures", "general"]


def test_plans_do_not_double_with_every_margin(spark, monkeypatch):
    joins, write = [], M.materialize

    def noted(df, name):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join Inner"))
        return write(df, name)

    monkeypatch.setattr(M, "materialize", noted)
    df = spark.createDataFrame([("a", "x", "t", 10), ("b", "y", "t", 30)], "source string, lang string, topic string, tokens long")
    targets = {m: df.groupBy(m).agg((F.sum("tokens") / 2).alias("target")) for m in M.MARGINS}
    fitted = M.fit_probabilities(df, targets)
    assert {r.probability for r in fitted.collect()} == {0.5}
    assert max(joins) <= len(M.MARGINS)
