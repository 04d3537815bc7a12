"""Mixing documents to target weights of domains that are known only by probability.

A classifier trained on a labelled table gives each document a probability for every domain. Each document then gets a
rate, how often it occurs in the mixture, such that the expected tokens of each domain meet the targets. The rates solve a
least-squares problem with no rate below zero, by projected gradient steps. Overlapping domains would make plain steps crawl, so each
is scaled by the small table of how the domains share documents. A step needs one sum over all documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orrery.llm.graph import keep
from orrery.llm.packing import encoder
from orrery.session import map_batches

FEATURES = 4096


def byte_features(text: str | None) -> np.ndarray:
    """Hashed counts of all three-byte windows, as a vector of length one."""
    wide = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint16)
    hashed = (wide[:-2] * np.uint16(40503) + wide[1:-1] * np.uint16(7919) + wide[2:] * np.uint16(263)) >> np.uint16(4)
    counts = np.sqrt(np.bincount(hashed, minlength=FEATURES))
    return counts / max(np.linalg.norm(counts), 1)


def fit_domains(sample: list[tuple[str, str]], steps: int = 150) -> tuple[list[str], np.ndarray]:
    """A softmax regression of the domain on byte features: the domains, and a weight column for each."""
    names = sorted({name for _, name in sample})
    x = np.stack([np.append(byte_features(text), 1) for text, _ in sample])
    y = np.eye(len(names))[[names.index(name) for _, name in sample]]
    weights = np.zeros((x.shape[1], len(names)))
    ahead = weights
    for step in range(steps):
        slope = x.T @ (softmax(x @ ahead) - y) / len(x) + 1e-5 * ahead
        weights, before = ahead - 2 * slope, weights
        ahead = weights + step / (step + 3) * (weights - before)
    return names, weights


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def domain_posteriors(docs: DataFrame, labelled: DataFrame, tokenizer_file: str, per_domain: int = 300) -> tuple[list[str], DataFrame]:
    """The domains of ``labelled`` (``doc_id``, ``domain``), and ``docs`` with ``n_tokens`` and ``posterior`` (one per domain).

    Tokens are those of the byte-level ``tokenizer_file``, as in packed sequences; a null text has none.
    The classifier learns from about ``per_domain`` documents of each domain, chosen by a hash of their ids.
    """
    known = labelled.where("domain IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("domain").alias("domain"))
    sizes = {row["domain"]: row["n"] for row in known.groupBy("domain").agg(F.count(F.lit(1)).alias("n")).collect()}
    share = F.lit(0.0)
    for name, n in sizes.items():
        share = F.when(F.col("domain") == name, per_domain / n).otherwise(share)
    some = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    found = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(some), "doc_id").collect()
    sample = [(row["text"], row["domain"]) for row in sorted(found, key=lambda row: (row["doc_id"], row["text"]))]
    names, weights = fit_domains(sample) if sample else (["all"], np.zeros((FEATURES + 1, 1)))

    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(definition.value)
        for batch in batches:
            for part in range(0, batch.num_rows, 512):
                rows = batch.slice(part, 512)
                texts = rows.column("text").to_pylist()
                n_tokens = [len(tokens.encode(text)) for text in texts]
                p = softmax(np.stack([byte_features(text) for text in texts]) @ weights[:-1] + weights[-1])
                yield pa.RecordBatch.from_arrays([rows.column("row"), rows.column("doc_id"), pa.array(n_tokens, pa.int64()), pa.array(p.tolist(), pa.list_(pa.float64()))],
                                                 ["row", "doc_id", "n_tokens", "posterior"])

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return names, map_batches(texts, scan, "row long, doc_id long, n_tokens long, posterior array<double>").drop("row")


def mixing_rates(posteriors: DataFrame, weights: list[float | None], at_least: float = 0.0, tolerance: float = 1e-3, most_steps: int = 50) -> DataFrame:
    """``posteriors`` with ``rate``: how often each document should occur so that its domains' tokens have these weights.

    Rates stay as near to one as the targets allow, and none falls below ``at_least``; with 1 every document stays. The total is the
    smallest at which no weighted domain has to shrink, so scarce domains are repeated and none is thinned out for another one's sake.
    A domain whose weight is None has no target: on its own account its documents keep a rate of one. A domain without tokens cannot
    be filled and is left out. The column ``missed`` tells by how much of all tokens the worst domain misses its target. It is
    above ``tolerance`` only if no rates reach the targets, as when each document may belong to every domain, or when all must stay and
    repeating one also adds to a domain that is full already; rates then come as close as they can.
    """
    rows = keep(posteriors)
    domains = range(len(weights))
    p, n = [F.col("posterior")[d] for d in domains], F.col("n_tokens")

    def unbounded(pull: np.ndarray) -> Column:
        return sum((p[d] * float(pull[d]) for d in domains), F.lit(1.0))

    def rate_of(pull: np.ndarray) -> Column:
        return F.greatest(unbounded(pull), F.lit(at_least))

    def look(pull: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each domain's tokens, and how they change with every domain's pull: the only numbers that leave the executors."""
        rate = rate_of(pull)
        free = F.when(unbounded(pull) >= at_least, n)  # also where a rate just meets its bound, as all do at first if that is one
        pairs = [F.sum(free * p[d] * p[e]) for d in domains for e in domains]
        found = np.array([value or 0.0 for value in rows.agg(*[F.sum(rate * n * p[d]) for d in domains], *pairs).first()], float)
        return found[:len(weights)], found[len(weights):].reshape(len(weights), -1)

    pull = np.zeros(len(weights))
    now, change = look(pull)
    fixed = np.array([w is not None and t > 1e-9 for w, t in zip(weights, now)], bool)
    share = np.array([w or 0.0 for w in weights])
    target = share * max((t / w for t, w, f in zip(now, share, fixed) if f and w), default=0)
    whole, missed = max(target[fixed].sum(), 1.0), 0.0
    error = lambda now, pull: np.where(fixed, (target - now) / whole - 1e-7 * pull, 0)  # the last part keeps pulls finite
    for _ in range(most_steps if fixed.any() and target.any() else 0):
        missed = float(np.abs((now - target)[fixed]).max() / whole)
        gap = error(now, pull)
        if missed <= tolerance or np.abs(gap).max() < 1e-9:
            break
        step = np.zeros(len(weights))
        step[fixed] = np.linalg.solve(change[np.ix_(fixed, fixed)] / whole + 1e-7 * np.eye(fixed.sum()), gap[fixed])
        for _ in range(12):  # a shorter step where many rates have met their bound
            then, change_then = look(pull + step)
            if np.linalg.norm(error(then, pull + step)) < np.linalg.norm(gap):
                break
            step /= 2
        else:
            break
        pull, now, change = pull + step, then, change_then
    return rows.withColumn("rate", rate_of(pull)).withColumn("missed", F.lit(missed))


def copies(rate: Column, doc_id: Column) -> Column:
    """A whole number of copies that is ``rate`` on average; the same document always gets the same number."""
    return F.floor(rate + F.pmod(F.xxhash64(doc_id, F.lit("copies")), F.lit(1 << 20)) / float(1 << 20)).cast("int")
