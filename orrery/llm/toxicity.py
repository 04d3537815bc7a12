"""Toxic passages: maximum-scoring segments over the log-odds of a text's words.

Each word's log-odds of occurring in toxic rather than clean texts are smoothed by Dirichlet priors: the prior of a word
is the rate of its first letters, so unseen forms of a known stem score like the stem. A linear-time scan finds every
segment whose sum cannot be raised by growing or shrinking it. The best score that clean text of a given length reaches by
chance follows an extreme-value distribution, which tells how significant a segment is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orrery.llm.labelled import labelled_sample
from orrery.session import map_batches

WORD = re.compile(r"[^\W_]+")
STEMS = (4, 5, 7, 8)
PRIOR = 2.0  # texts that a prior counts for
TOXIC_WEIGHT = 2.0  # how much worse a missed toxic text is than a false alarm
DRIFT = 1.0  # taken from each word's log-odds, so that chance runs end
CACHE_WORDS = 500_000
EULER = 0.5772156649


class WordScores(dict):
    """Each word's log-odds less the drift, remembered."""

    def __init__(self, sample: list[tuple[str, int]]):
        super().__init__()
        self.counts: tuple[Counter, Counter] = Counter(), Counter()
        for text, label in sample:
            words = set(WORD.findall(text.lower()))
            self.counts[label].update(words | {w[:n] + "*" for w in words for n in STEMS if len(w) >= n})
        self.own: tuple[dict, dict] = {}, {}  # scores without one text of a label, remembered while the sample is judged
        self.texts = [max(1, sum(label == value for _, label in sample)) for value in (0, 1)]
        once = [k for k in self.counts[0] | self.counts[1] if self.counts[0][k] + self.counts[1][k] < 2]
        for key in once:  # one text says nothing, and most entries are such
            self.counts[0].pop(key, None), self.counts[1].pop(key, None)

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHE_WORDS:
            self.clear()
        score = self[word] = self.weigh(word)
        return score

    def weigh(self, word: str, without: int | None = None) -> float:
        """The score of a word; ``without`` leaves out one text of that label that holds it."""
        (clean, toxic), (n_clean, n_toxic) = self.counts, self.texts
        most, a, b = max(self.texts), 1.0, 1.0
        for key in [*[word[:n] + "*" for n in STEMS if len(word) >= n], word]:
            share, in_clean, in_toxic = (a + b) * most, clean.get(key, 0), toxic.get(key, 0)
            if without == 0 and in_clean:
                in_clean -= 1
            elif without == 1 and in_toxic:
                in_toxic -= 1
            a, b = in_clean / n_clean + PRIOR * a / share, in_toxic / n_toxic + PRIOR * b / share
        return log(b / a) - DRIFT


def segments(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal segments of positive sum, as ``(sum, start, end)``, in one pass.

    Each positive number opens a segment. It is joined to an earlier one if that raises the sum of both.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[float, float, int, int, int]] = []  # sums before and after, start, end, nearest lower segment
    for i in np.flatnonzero(scores > 0).tolist():
        low, high, start, end = float(total[i]), float(total[i + 1]), i, i + 1
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][0] >= low:
                k = found[k][4]
            if k < 0 or found[k][1] >= high:
                found.append((low, high, start, end, k))
                break
            low, start = found[k][0], found[k][2]
            del found[k:]
    return [(high - low, start, end) for low, high, start, end, _ in found]


def varied_sum(words: list[str], scores: np.ndarray) -> float:
    """The best sum within a segment in which a word that repeats counts once, so that one frequent word is no passage."""
    scores, seen = scores.copy(), set()
    for i in np.flatnonzero(scores > 0).tolist():
        if words[i] in seen:
            scores[i] = -DRIFT
        seen.add(words[i])
    return max(s for s, _, _ in segments(scores))


class ToxicityModel:
    """Word scores, the extreme-value fit of clean texts, and the step from significance to a probability."""

    def __init__(self, sample: list[tuple[str, int]]):
        self.words = WordScores(sample)
        found = [self.passages(text, label) for text, label in sample]
        toxic = np.array([label for _, label in sample])
        clean = np.array([best - log(n + 1) for (best, n, _), label in zip(found, toxic) if not label])
        self.scale = max(float(clean.std()) * 6**0.5 / np.pi, 0.25)
        self.place = float(clean.mean()) - EULER * self.scale
        x = np.array([[1.0, self.evidence(n, passages)] for _, n, passages in found])
        weight = len(toxic) / 2 / np.where(toxic, toxic.sum() / TOXIC_WEIGHT, len(toxic) - toxic.sum())  # whatever each class's share is
        self.curve = np.zeros(2)
        for _ in range(25):  # Newton's steps of a logistic regression, held back by a weak prior
            p = 1 / (1 + np.exp(-x @ self.curve))
            slope = x.T @ (weight * (toxic - p)) - 0.01 * self.curve
            self.curve += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
        self.words.own = {}, {}

    def passages(self, text: str | None, own: int | None = None) -> tuple[float, int, list[tuple[float, int, int]]]:
        """The best segment's sum, the number of words, and all segments. A word counts once in each segment that holds it.

        ``own`` is the label of a text that the word scores were learned from; its own share is then taken out.
        """
        words = WORD.findall((text or "").lower())
        if own is None:
            scores = np.fromiter(map(self.words.__getitem__, words), np.float64, len(words))
        else:
            known = self.words.own[own]
            for word in words:
                if word not in known:
                    known[word] = self.words.weigh(word, own)
            scores = np.fromiter(map(known.__getitem__, words), np.float64, len(words))
        found = [(varied_sum(words[a:b], scores[a:b]) if b - a > 1 else s, a, b) for s, a, b in segments(scores)]
        return max((s for s, _, _ in found), default=0.0), len(words), found

    def surprise(self, score: float, words: int) -> float:
        """Minus the logarithm of the chance that clean text of so many words has a segment of this score."""
        z = (score - log(words + 1) - self.place) / self.scale
        return max(0.0, z) if z > 20 else -log(max(-np.expm1(-exp(-max(z, -5))), 1e-300))

    def evidence(self, words: int, found: list[tuple[float, int, int]]) -> float:
        """The surprise of all passages of a text together; one alone counts for no more than 12."""
        return sum(min(12.0, self.surprise(s, words)) for s, _, _ in found)

    def judge(self, text: str | None) -> tuple[float, int]:
        """The probability that a text is toxic, and how many of its passages are significant (chance below 1 %)."""
        _, n, found = self.passages(text)
        a, b = self.curve
        p = 1 / (1 + exp(-max(-30.0, min(30.0, a + b * self.evidence(n, found)))))
        return p, sum(self.surprise(s, n) > 4.6 for s, _, _ in found)


def toxicity_scores(docs: DataFrame, labels: DataFrame, train: Column, threshold: float = 0.7, per_class: int = 2500) -> DataFrame:
    """``doc_id``, ``score`` (the probability of ``labels.toxic`` = 1), ``predicted`` and ``n_passages`` of each row's whole text.

    The model learns from at most ``per_class`` texts of each class, among the rows for which ``train`` holds, and is calibrated on
    all of them. A null text counts as empty; repeated rows and null ids are scored like any other. Without labelled rows of both
    classes nothing can be learned, and every score is 0.
    """
    sample = labelled_sample(docs, labels, "toxic", train, per_class)
    model = ToxicityModel(sample) if len({label for _, label in sample}) == 2 else None
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.judge(text.as_py()) if shared.value else (0.0, 0) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([p for p, _ in found], pa.float64()),
                                              pa.array([n for _, n in found], pa.int32())], ["doc_id", "score", "n_passages"])

    scored = map_batches(docs.select(F.col("doc_id").cast("long"), "text"), scan, "doc_id long, score double, n_passages int")
    return scored.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "n_passages")
