"""Classifiers on held-out made-up texts, and their odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from sieve.llm import quality_classifier as Q
from sieve.llm import toxicity as T
from sieve.llm.labelled import held_out


def word(rng):
    return "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9)))


def split_scores(scored, labels, folds, fold, limit):
    rows = scored.join(labels, "doc_id").where(held_out(F.col("doc_id"), folds, fold)).collect()
    return np.mean([(r.score >= limit) == (r.label == 1) for r in rows])


def test_quality_on_held_out_texts(spark):
    rng, rows = random.Random(1), []
    for i in range(500):
        good = " ".join(word(rng) for _ in range(rng.randint(30, 300)))
        junk = i % 4 == 0
        rows.append((i, good + " " + " | ".join(word(rng).upper() + "!!" for _ in range(90)) if junk else good, int(not junk)))
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    labels = df.select("doc_id", "label")
    docs = df.select("doc_id", "text", F.lit("clash").alias("score"))
    scored = Q.with_quality(docs, Q.train(docs, labels, "label"))
    assert split_scores(scored, labels, 3, 1, 0.5) > 0.97
    none = Q.train(docs, labels.limit(0), "label")
    assert {r.score for r in Q.with_quality(docs, none).limit(5).collect()} == {0.5}
    assert Q.with_quality(docs.limit(0), none).count() == 0


def test_quality_is_learnt_from_every_passage(spark):
    # Made-up texts of 80 passages; the telling ones lie between evenly spaced plain ones.
    spaced = set(np.linspace(0, 79, 40).round().astype(int).tolist())
    rng, rows = random.Random(3), []
    for i in range(150):
        words = [word(rng) for _ in range(80 * Q.PASSAGE_WORDS)]
        if i % 2:
            words = [w if k // Q.PASSAGE_WORDS in spaced else w.upper() + "!!" for k, w in enumerate(words)]
        rows.append((i, " ".join(words), 1 - i % 2))
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    docs, labels = df.select("doc_id", "text"), df.select("doc_id", "label")
    assert split_scores(Q.with_quality(docs, Q.train(docs, labels, "label")), labels, 3, 1, 0.5) > 0.97
    assert Q.train(docs, labels, "label", passages=79).score("any text") == 0.5


def test_attention_gradients():
    rng = np.random.default_rng(1)
    bags = [rng.random((n, Q.ENCODED)) for n in (1, 3, 2)]
    x, starts, y = np.concatenate(bags), np.array([0, 1, 4]), np.array([1.0, 0.0, 1.0])
    shapes = {"W": (Q.ENCODED, 3), "b": (3,), "V": (3, 3), "U": (3, 3), "u": (3,), "c": (3,), "c0": ()}
    model = Q.AttentionModel({k: np.asarray(rng.normal(size=s)) for k, s in shapes.items()})

    def loss():
        p = model.forward(x, starts)["score"]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for name, gradient in model.gradients(x, starts, y, 0.0).items():
        kept = model.weights[name]
        step = np.zeros(kept.shape)
        step[(0,) * kept.ndim] = 1e-5
        model.weights[name] = kept + step
        up = loss()
        model.weights[name] = kept - step
        assert abs((up - loss()) / 2e-5 - gradient[(0,) * kept.ndim]) < 1e-6
        model.weights[name] = kept


def test_passages_of_odd_texts():
    for text in (None, "", " \n ", "a", "a " * 64, " a" * 65, "é" * 10000, "x\x00y z"):
        passages = Q.encode_passages(text)
        assert len(passages) == max(1, -(-len((text or "").split()) // Q.PASSAGE_WORDS)) and np.isfinite(passages).all()


def test_toxicity_on_held_out_texts(spark):
    # Invented marker words stand in for insults.
    rng, rows = random.Random(2), []
    for i in range(900):
        words = [word(rng) for _ in range(rng.randint(20, 150))]
        toxic = i % 6 == 0
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["zorgwax", "Quixblat", "vizzkrump", "jexxolk"]))
        rows.append((i, " ".join(words), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    docs, labels = df.select("doc_id", "text"), df.select("doc_id", "label")
    model = T.train(docs, labels, "label")
    assert split_scores(T.with_toxicity(docs, model), labels, 4, 2, 0.3) > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("fine words",), ("zorgwax " * 5000,)], "text string")
    scores = [r.score for r in T.with_toxicity(odd, model).collect()]
    assert scores[0] == scores[1] < 0.1 and 0 <= min(scores) <= max(scores) <= 1
    assert T.fit([], []).weights[3] < 0 < T.fit(["a b c d"], [1]).weights[3]
