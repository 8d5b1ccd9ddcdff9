"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on windows that mark toxic texts
and one on ordinary text. A window that the toxic dictionary shortens more
than the ordinary one speaks for toxicity, also for forms of a word that
never occurred in training. How much each pair of lengths says is calibrated
on labelled texts, and a text is scored by its strongest windows.

A window is one lower-cased word, written a few times in a row because
zstandard stores very short inputs as they are.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from math import log

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.llm.labelled import labelled_sample

COPIES = 4
LEVEL = 19
TOXIC_BYTES, ORDINARY_BYTES = 8192, 32768
STRONGEST = 4
# Labelled documents the dictionaries and thresholds are fitted on, at most.
FITTED_ROWS = 6000
# A window marks toxic texts if its log-likelihood ratio against an even
# spread over both kinds of text is above this.
LEAST_RATIO = 8.0
# Words whose evidence is remembered per Python worker before starting afresh.
REMEMBERED_WORDS = 300_000


def windows(text: str | None) -> set[bytes]:
    return set((text or "").lower().encode().split())


def _padded(word: bytes) -> bytes:
    return (b" " + word) * COPIES + b" "


def _train_dictionary(counts: dict[bytes, int], size: int) -> bytes:
    """A dictionary of words, each weighted by its count (up to 50)."""
    samples = [b" " + w + b" " for w, n in sorted(counts.items()) for _ in range(min(n, 50))]
    order = np.random.default_rng(1).permutation(len(samples))
    joined = [b"".join(samples[k] for k in order[i:i + 8]) for i in range(0, len(order), 8)][:100_000]
    try:
        return zstandard.train_dictionary(size, joined, k=16, d=6).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: use them as they are
        return b"".join(joined)[-size:]


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    evidence: tuple[tuple[tuple[int, int, int], float], ...]
    weights: tuple[float, ...]


class Scorer:
    def __init__(self, model: ToxicityModel):
        self.compress = [self._compressor(d) for d in (model.ordinary, model.toxic)]
        self.evidence = dict(model.evidence)
        self.weights = np.array(model.weights)
        self.known: dict[bytes, float] = {}

    @staticmethod
    def _compressor(content: bytes):
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, min_match=3, write_content_size=False, write_dict_id=False, write_checksum=False)
        dictionary = zstandard.ZstdCompressionDict(content)
        dictionary.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress

    def lengths(self, word: bytes) -> tuple[int, int, int]:
        """Length under the ordinary and the toxic dictionary, and of the word."""
        data = _padded(word)
        return len(self.compress[0](data)), len(self.compress[1](data)), min(len(word), 12)

    def strongest(self, text: str | None) -> np.ndarray:
        """Evidence of the strongest window, the two and the four strongest."""
        words = windows(text)
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        for word in words.difference(self.known):
            self.known[word] = max(0.0, self.evidence.get(self.lengths(word), 0.0))
        top = sorted(map(self.known.__getitem__, words), reverse=True)[:STRONGEST]
        return np.array([sum(top[:1]), sum(top[:2]), sum(top), 1.0])

    def score(self, text: str | None) -> float:
        return float(0.5 * (1 + np.tanh(0.5 * self.strongest(text) @ self.weights)))


@lru_cache(maxsize=2)
def scorer(model: ToxicityModel) -> Scorer:
    return Scorer(model)


def _without_copies(texts: list[str], labels: list[int]) -> list[tuple[set[bytes], str, int]]:
    """One text for each smallest shingle hash: near copies share it, and
    would make their words look typical of one label."""
    found: dict[int, tuple[set[bytes], str, int]] = {}
    for text, label in zip(texts, labels, strict=True):
        words = (text or "").lower().encode().split()
        key = min((xxhash.xxh64_intdigest(b" ".join(s)) for s in zip(words, words[1:], words[2:], strict=False)),
                  default=len(found))
        found.setdefault(key, (set(words), text, label))
    return list(found.values())


def fit(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Dictionaries, calibration and weights from labelled texts. With labels
    of one kind only, every text gets a score near that label (0 without any)."""
    rows = _without_copies(texts, labels)
    total = [sum(label == k for *_, label in rows) for k in (0, 1)]
    if not all(total):
        return ToxicityModel(b" ", b" ", (), (0.0, 0.0, 0.0, 5.0 if total[1] else -5.0))
    counts = (Counter(), Counter())
    for words, _, label in rows:
        counts[label].update(words)
    share = total[1] / sum(total)

    def ratio(word: bytes) -> float:
        ordinary, toxic = counts[0][word], counts[1][word]
        expected = (ordinary + toxic) * share
        if toxic <= 4 * expected * (1 - share):
            return 0.0
        return toxic * log(toxic / expected) + (ordinary and ordinary * log(ordinary / ((ordinary + toxic) * (1 - share))))

    marking = {w: n for w, n in counts[1].items() if ratio(w) > LEAST_RATIO}
    marking = marking or dict(counts[1].most_common(50))
    draft = ToxicityModel(_train_dictionary(marking, TOXIC_BYTES), _train_dictionary(counts[0], ORDINARY_BYTES), (),
                          (0.0,) * 4)
    lengths = {w: scorer(draft).lengths(w) for w in set(counts[0]) | set(counts[1])}
    seen = (Counter(), Counter())  # texts that hold a window with these lengths
    for words, _, label in rows:
        seen[label].update({lengths[w] for w in words})
    evidence = {k: log((n + 0.1) / total[1]) - log((seen[0][k] + 1) / total[0]) for k, n in seen[1].items()}
    draft = ToxicityModel(draft.toxic, draft.ordinary, tuple(sorted(evidence.items())), draft.weights)

    calibrated = Scorer(draft)
    x = np.array([calibrated.strongest(text) for _, text, _ in rows])
    y = np.array([label for *_, label in rows], float)
    w = np.zeros(4)
    for _ in range(30):  # Newton steps of a slightly penalized logistic regression
        p = 0.5 * (1 + np.tanh(0.5 * x @ w))
        w += np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 0.1 * np.eye(4), x.T @ (y - p) - 0.1 * w)
    return ToxicityModel(draft.toxic, draft.ordinary, draft.evidence, tuple(map(float, w)))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", folds: int = 4, fold: int = 2,
          rows: int = FITTED_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents outside the held-out fold."""
    sample = labelled_sample(docs, labels, label, rows, folds, fold).toArrow().sort_by([("label", "ascending"), ("text", "ascending")])
    return fit(sample["text"].to_pylist(), sample["label"].to_pylist())


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is more toxic) from all words of the text.

    Null and blank texts have no windows and get the lowest score. A column
    ``score`` is replaced; an empty table gives no rows.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        model_scorer = scorer(model)
        return pa.array([model_scorer.score(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn("score", score(F.col(text_column)))
