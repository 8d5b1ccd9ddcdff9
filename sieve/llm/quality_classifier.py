"""Document quality by attention over passages.

A document is a bag of passages with one label. Every passage is encoded from
its characters and word repetition; gated attention weighs the passages, and
the weighted sum decides. Only document labels are needed to learn which
passages matter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.llm.labelled import labelled_sample
from sieve.llm.staging import materialize

PASSAGE_WORDS = 64
# Characters that get a class of their own, next to the classes of letters,
# digits, white space and bytes beyond ASCII.
MARKS = b".,;:!?'\"-_()[]{}<>|/\\#$%&*+=@^~"
HIDDEN = 24
EPOCHS = 100
# Labelled documents the classifier is fitted on, at most, and their passages
# in total. A document counts with all its passages or not at all.
FITTED_ROWS = 3000
FITTED_PASSAGES = 120_000


def _character_classes() -> np.ndarray:
    classes = np.zeros(256, np.int64)
    for group, members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                     b" \t\n\r\x0b\x0c", bytes(range(128, 256))), start=1):
        classes[list(members)] = group
    classes[list(MARKS)] = np.arange(6, 6 + len(MARKS))
    return classes


CLASSES = _character_classes()
KINDS = 6 + len(MARKS)
REPEAT_DISTANCES = (1, 2, 3)
ENCODED = KINDS + 3 + len(REPEAT_DISTANCES)


def encode_passages(text: str | None) -> np.ndarray:
    """One row per passage of ``PASSAGE_WORDS`` words (a text without words is
    one empty passage): square roots of the shares of each character class,
    of word starts in capitals and of capitals and marks inside words, and
    of words equal to the one 1, 2 or 3 before."""
    data = (text or "").encode()
    words = data.split()
    count = max(1, -(-len(words) // PASSAGE_WORDS))
    out = np.zeros((count, ENCODED))
    if not words:
        return out
    kinds = CLASSES[np.frombuffer(data, np.uint8)]
    inside = kinds != 4
    starts = np.flatnonzero(inside & np.append(True, ~inside[:-1]))
    cuts = starts[::PASSAGE_WORDS]
    passage = np.repeat(np.arange(count), np.diff(np.append(cuts, len(kinds))))
    kinds = kinds[cuts[0]:]
    out[:, :KINDS] = np.bincount(passage * KINDS + kinds, minlength=count * KINDS).reshape(count, KINDS)
    out[:, :KINDS] /= np.bincount(passage, minlength=count)[:, None]

    of_word = np.arange(len(words)) // PASSAGE_WORDS
    size = np.bincount(of_word, minlength=count)
    first = kinds[starts - cuts[0]]
    second = kinds[np.minimum(starts - cuts[0] + 1, len(kinds) - 1)]
    ends = kinds[np.append(starts[1:] - 1, len(kinds)) - cuts[0] - 1]
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    flags = [first == 2, second == 2, ends > 5]
    for back in REPEAT_DISTANCES:
        flags.append(np.append(np.zeros(min(back, len(words)), bool), hashes[back:] == hashes[:-back]))
    for i, flag in enumerate(flags):
        out[:, KINDS + i] = np.bincount(of_word, weights=flag, minlength=count) / size
    return np.sqrt(out)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class AttentionModel:
    """Passage encoder, gated attention and document score.

    h = tanh(x W + b); attention = softmax(u . tanh(h V) * sigmoid(h U));
    score = sigmoid(c . sum(attention * h) + c0)."""

    weights: dict[str, np.ndarray]

    def forward(self, passages: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All documents at once; ``starts`` has each one's first passage."""
        w = self.weights
        h = np.tanh(passages @ w["W"] + w["b"])
        t, g = np.tanh(h @ w["V"]), _sigmoid(h @ w["U"])
        raw = (t * g) @ w["u"]
        sizes = np.diff(np.append(starts, len(passages)))
        attention = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
        attention /= np.repeat(np.add.reduceat(attention, starts), sizes)
        pooled = np.add.reduceat(attention[:, None] * h, starts)
        return {"h": h, "t": t, "g": g, "a": attention, "z": pooled, "sizes": sizes,
                "score": _sigmoid(pooled @ w["c"] + w["c0"])}

    def gradients(self, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray,
                  penalty: float) -> dict[str, np.ndarray]:
        """Gradient of the mean logistic loss plus a squared-weight penalty."""
        w, f = self.weights, self.forward(passages, starts)
        d_score = (f["score"] - labels) / len(labels)
        d_pooled = np.repeat(d_score[:, None] * w["c"], f["sizes"], axis=0)
        a = f["a"][:, None]
        through = (d_pooled * f["h"]).sum(axis=1)
        mean = np.repeat(np.add.reduceat(f["a"] * through, starts), f["sizes"])
        d_raw = (f["a"] * (through - mean))[:, None]
        d_t = d_raw * w["u"] * f["g"] * (1 - f["t"] ** 2)
        d_g = d_raw * w["u"] * f["t"] * f["g"] * (1 - f["g"])
        d_h = (a * d_pooled + d_t @ w["V"].T + d_g @ w["U"].T) * (1 - f["h"] ** 2)
        out = {"W": passages.T @ d_h, "b": d_h.sum(axis=0), "V": f["h"].T @ d_t, "U": f["h"].T @ d_g,
               "u": (f["t"] * f["g"]).T @ d_raw[:, 0], "c": f["z"].T @ d_score, "c0": d_score.sum()}
        return {k: g + penalty * w[k] for k, g in out.items()}

    def score(self, text: str | None) -> float:
        return float(self.forward(encode_passages(text), np.array([0]))["score"][0])


def constant_model(share: float) -> AttentionModel:
    """Scores every text alike; for labels of one kind only."""
    shapes = {"W": (ENCODED, 1), "b": 1, "V": (1, 1), "U": (1, 1), "u": 1, "c": 1}
    weights = {k: np.zeros(s) for k, s in shapes.items()}
    return AttentionModel(weights | {"c0": np.array(np.log(share / (1 - share)))})


def fit(bags: list[np.ndarray], labels: np.ndarray, seed: int = 1, rate: float = 0.02,
        penalty: float = 1e-5) -> AttentionModel:
    """Adam on the whole sample. Without labels the score is 0.5; with one
    kind of label it is near that label everywhere."""
    if len(set(labels.tolist())) < 2:
        return constant_model((labels.sum() + 1) / (len(labels) + 2))
    rng = np.random.default_rng(seed)
    passages = np.concatenate(bags).astype(np.float32)
    starts = np.cumsum([0, *map(len, bags[:-1])])
    shapes = {"W": (ENCODED, HIDDEN), "b": (HIDDEN,), "V": (HIDDEN, HIDDEN), "U": (HIDDEN, HIDDEN),
              "u": (HIDDEN,), "c": (HIDDEN,), "c0": ()}
    model = AttentionModel({k: np.asarray(rng.normal(0, 1 / np.sqrt(max(s[:1] or (1,))), s), np.float32) for k, s in shapes.items()})
    first = {k: np.zeros(s, np.float32) for k, s in shapes.items()}
    second = {k: np.zeros(s, np.float32) for k, s in shapes.items()}
    for step in range(1, EPOCHS + 1):
        for k, g in model.gradients(passages, starts, labels, penalty).items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            move = first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
            model.weights[k] = model.weights[k] - rate * move
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", folds: int = 3, fold: int = 1,
          rows: int = FITTED_ROWS, passages: int = FITTED_PASSAGES) -> AttentionModel:
    """Fit on every passage of at most ``rows`` labelled documents outside the
    held-out fold. Documents that would bring the sample over ``passages``
    passages are left out, in an order that does not depend on their length."""
    @F.arrow_udf("array<float>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([encode_passages(text.as_py()).ravel().astype(np.float32) for text in texts],
                        pa.list_(pa.float32()))

    sample = materialize(labelled_sample(docs, labels, label, rows, folds, fold).select(
        F.monotonically_increasing_id().alias("row"), F.xxhash64("text").alias("order"),
        encode("text").alias("bag"), "label"), "passages")
    sizes = sample.select("order", "row", (F.size("bag") / ENCODED).cast("int").alias("n")).collect()
    chosen, room = [], passages
    for _, row, n in sorted(sizes):
        if n <= room:
            chosen.append(row)
            room -= n
    if len(chosen) < len(sizes):
        sample = sample.where(F.col("row").isin(chosen))
    sample = sample.select("bag", "label").toArrow().sort_by("label")
    bags = [b.values.to_numpy().reshape(-1, ENCODED) for b in sample["bag"]]
    return fit(bags, sample["label"].to_numpy().astype(np.float32))


def with_quality(docs: DataFrame, model: AttentionModel, text_column: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) from all passages of the text.

    Null and blank texts are scored as one empty passage. A column ``score``
    is replaced; an empty table gives no rows.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text.as_py()) for text in texts], pa.float64())

    return docs.withColumn("score", score(F.col(text_column)))
