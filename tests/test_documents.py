"""Clustering documents by their words, against a brute-force NumPy version."""

import glob
import hashlib
import re
import time

import numpy as np

from orrery.plans import documents
from orrery.plans.documents import cluster_documents


def brute(texts: dict[int, str], k: int) -> dict[int, tuple[int, float]]:
    words = {i: [w for w in re.split("[ \t\n\r\f]+", t or "") if w] for i, t in texts.items()}
    ids = [i for i in texts if words[i]]
    vocabulary = {w: j for j, w in enumerate(sorted({w for i in ids for w in words[i]}))}
    x = np.zeros((len(ids), len(vocabulary)))
    for row, i in enumerate(ids):
        for w in words[i]:
            x[row, vocabulary[w]] += 1
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    group = np.array([int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % k for i in ids])
    while True:
        cosine = np.full((len(ids), k), -1.0)
        for c in set(group.tolist()):
            mean = x[group == c].mean(axis=0)
            cosine[:, c] = x @ mean / np.linalg.norm(mean)
        best = cosine.argmax(axis=1)
        if (best == group).all():
            return {i: (int(g), float(cosine[row, g])) for row, (i, g) in enumerate(zip(ids, group))}
        group = best


def test_documents_cluster_by_their_words(spark):
    rng = np.random.default_rng(3)
    topics = [[f"{t}{i}" for i in range(30)] for t in "abc"]
    texts = {i: " \t".join(rng.choice(topics[i % 3] + topics[0][:5], rng.integers(3, 60))) for i in range(90)}
    texts |= {100: None, 101: "", 102: " \n", 103: texts[3], 104: " ".join(reversed(texts[4].split()))}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: (r["cluster_id"], r["similarity"]) for r in cluster_documents(docs, k=4).collect()}
    expected = brute(texts, 4)
    assert {i: c for i, (c, _) in got.items()} == {i: c for i, (c, _) in expected.items()}
    assert all(abs(got[i][1] - s) < 1e-9 for i, (_, s) in expected.items())
    assert got[103][0] == got[3][0] and got[104][0] == got[4][0]


def test_no_documents_give_no_clusters(spark):
    assert cluster_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def _left_shuffles() -> set[str]:
    return {re.search(r"blockmgr-.*shuffle_\d+_", f)[0].replace(f.split("/")[-2], "") for f in glob.glob("/tmp/**/blockmgr-*/*/shuffle_*.data", recursive=True)}


def test_steps_over_many_blocks_leave_no_shuffle_files(spark, monkeypatch):
    for name, value in (("PART_DOCS", 10), ("BLOCK_PARTS", 3), ("BLOCK_COUNTS", 200)):
        monkeypatch.setattr(documents, name, value, raising=False)
    rng = np.random.default_rng(5)
    texts = {i: " ".join(f"w{j}" for j in rng.zipf(1.4, 30) % 500) for i in range(100)}
    before = _left_shuffles()
    got = {r["doc_id"]: r["cluster_id"] for r in cluster_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), k=3).collect()}
    assert got == {i: c for i, (c, _) in brute(texts, 3).items()}
    for _ in range(50):  # they are removed in the background
        left = _left_shuffles() - before
        if len(left) <= 3:
            break
        time.sleep(0.1)
    assert len(left) <= 3  # those of the stored counts
