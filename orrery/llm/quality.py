"""A text-quality classifier: a small convolutional network over raw bytes, trained and run with NumPy.

Learned filters slide over the bytes of the whole text. Their responses are averaged within overlapping chunks, a hidden
layer judges each chunk, and the strongest response of each hidden unit over all chunks gives one probability. So junk
anywhere in a text counts, in a text of any length, and memory depends on a chunk, not on the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orrery.llm.labelled import labelled_sample
from orrery.session import map_batches

EMBED, WIDTH, STRIDE, FILTERS, HIDDEN = 8, 8, 4, 24, 16
CHUNK = 64  # filter positions in a chunk; the next one starts half-way


def chunks_of(text: str | None) -> np.ndarray:
    """The bytes of a text as overlapping chunks, one row each; the last one is padded with zero bytes."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    step, size = CHUNK // 2 * STRIDE, (CHUNK - 1) * STRIDE + WIDTH
    n = max(1, -(-(len(data) - size) // step) + 1)
    padded = np.zeros((n - 1) * step + size, np.uint8)
    padded[:len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, size)[::step]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x.astype(np.float64), -30, 30)))


class ByteNetwork:
    """The network's weights, with its forward pass and training by Adam."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        shapes = {"embed": (256, EMBED), "filters": (WIDTH * EMBED, FILTERS), "filter_bias": (FILTERS,),
                  "hidden": (FILTERS, HIDDEN), "hidden_bias": (HIDDEN,), "out": (HIDDEN,), "out_bias": (1,)}
        self.weights = {k: (rng.normal(size=s) / np.sqrt(s[0]) if len(s) > 1 else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}
        self.weights["embed"] = rng.normal(size=(256, EMBED)).astype(np.float32)
        self.weights["out"] = rng.normal(size=HIDDEN).astype(np.float32) / 4

    def _chunk_layers(self, chunks: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        windows = np.lib.stride_tricks.sliding_window_view(chunks, WIDTH, axis=1)[:, ::STRIDE]
        seen = w["embed"][windows].reshape(-1, WIDTH * EMBED)
        active = np.maximum(seen @ w["filters"] + w["filter_bias"], 0)
        mean = active.reshape(len(chunks), CHUNK, FILTERS).mean(axis=1)
        return windows, seen, active, mean, np.maximum(mean @ w["hidden"] + w["hidden_bias"], 0)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability of label 1 for each text."""
        best = np.zeros((len(texts), HIDDEN), np.float32)
        for i, text in enumerate(texts):
            chunks = chunks_of(text)
            for part in range(0, len(chunks), 256):
                best[i] = np.maximum(best[i], self._chunk_layers(chunks[part:part + 256])[-1].max(axis=0))
        return sigmoid(best @ self.weights["out"] + self.weights["out_bias"])

    def fit(self, sample: list[tuple[str, int]], epochs: int = 9, batch: int = 32, rate: float = 4e-3, seed: int = 1) -> ByteNetwork:
        rng, step = np.random.default_rng(seed), 0
        texts, labels = [chunks_of(text) for text, _ in sample], np.array([label for _, label in sample], np.float32)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        for epoch in range(epochs):
            order = rng.permutation(len(sample))
            for at in range(0, len(order), batch):
                some = order[at:at + batch]
                picked = [self._strongest(texts[i]) for i in some]
                step += 1
                for key, slope in self._slopes(picked, labels[some]).items():
                    one, two = moments[key]
                    one += 0.1 * (slope - one)
                    two += 0.01 * (slope * slope - two)
                    scale = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                    self.weights[key] -= (scale * one / (np.sqrt(two) + 1e-7)).astype(np.float32)
        return self

    def _strongest(self, chunks: np.ndarray) -> np.ndarray:
        """The chunks of a whole text that give the maximum of some hidden unit; no others affect the loss."""
        if len(chunks) <= 4 * HIDDEN:  # few enough to take as they are
            return chunks
        hidden = np.concatenate([self._chunk_layers(chunks[part:part + 256])[-1] for part in range(0, len(chunks), 256)])
        return chunks[np.unique(hidden.argmax(axis=0))]

    def _slopes(self, texts: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the log loss over a few texts. Only the chunk that won each maximum is changed."""
        w, counts = self.weights, [len(t) for t in texts]
        windows, seen, active, mean, hidden = self._chunk_layers(np.concatenate(texts))
        starts = np.r_[0, np.cumsum(counts)[:-1]]
        won = np.stack([s + hidden[s:s + n].argmax(axis=0) for s, n in zip(starts, counts)])
        units = np.arange(HIDDEN)
        best = hidden[won, units]
        error = (sigmoid(best @ w["out"] + w["out_bias"]) - labels)[:, None] / len(texts)
        d_hidden = np.zeros_like(hidden)
        np.add.at(d_hidden, (won, units), error * w["out"] * (best > 0))
        rows = np.unique(won)
        d_mean = (d_hidden[rows] @ w["hidden"].T)[:, None] / CHUNK
        at = (rows[:, None] * CHUNK + np.arange(CHUNK)).ravel()
        d_active = (d_mean * (active[at].reshape(len(rows), CHUNK, FILTERS) > 0)).reshape(-1, FILTERS)
        d_seen = (d_active @ w["filters"].T).reshape(-1, EMBED)
        used = windows[rows].ravel()
        d_embed = np.stack([np.bincount(used, d_seen[:, k], 256) for k in range(EMBED)], axis=1)
        return {"embed": d_embed, "filters": seen[at].T @ d_active, "filter_bias": d_active.sum(0), "hidden": mean.T @ d_hidden,
                "hidden_bias": d_hidden.sum(0), "out": (error * best).sum(0), "out_bias": error.sum(0)}


def quality_scores(docs: DataFrame, labels: DataFrame, train: Column, threshold: float = 0.3, per_class: int = 1200) -> DataFrame:
    """``docs`` with ``score``, the probability that ``labels.quality`` is 1, and ``predicted`` (1 from ``threshold`` on).

    The network learns from at most ``per_class`` texts of each class, among the rows for which ``train`` holds. A null text
    counts as empty. Without labelled rows of both classes nothing can be learned, and every score is 0.5. Columns of ``docs`` with
    the names of the results are replaced.
    """
    docs = docs.drop("score", "predicted")
    sample = labelled_sample(docs, labels, "quality", train, per_class)
    network = ByteNetwork().fit(sample) if len({label for _, label in sample}) == 2 else None

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            scores = network.score(texts) if network else np.full(len(texts), 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    schema = docs.schema.simpleString().removeprefix("struct<").removesuffix(">")
    return map_batches(docs, scan, f"{schema},score:double").withColumn("predicted", (F.col("score") >= threshold).cast("int"))
