import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from orrery.llm import hard_negatives as negatives
from orrery.llm.hard_negatives import hard_negatives, shared_list, walk
from orrery.llm.queries import code_report
from orrery.llm.vector_codes import BoxTree, compress_vectors, nearest_entries

SCHEMA = "vec_id long, label int, embedding array<double>, id long, anchor string, codes int"
ODD = [[0.0] * 8, None, [], [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8]


def made_up_vectors(n=300, seed=0, grouped=True):
    """Random vectors with some copies, some odd ones, null labels, and columns named like those of the results."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 8))
    x = (centres[rng.integers(0, 6, n)] if grouped else 0) + rng.normal(size=(n, 8)) * 0.4
    x[50:80] = x[49]
    rows = [(i, int(rng.integers(0, 3)), row.tolist(), 7, "x", 3) for i, row in enumerate(x)]
    return rows + [(n + i, 1, row, 7, "x", 3) for i, row in enumerate(ODD)] + [(n + 10, None, x[0].tolist(), 7, "x", 3)]


def brute_negatives(rows):
    known = {i: (label, np.floor(np.array(x) * 256).astype(int)) for i, label, x, *_ in rows
             if i is not None and label is not None and x and None not in x and np.isfinite(np.array(x, float)).all()}
    for a in sorted(i for i in known if i % 10 == 0):
        ranked = sorted((-int(known[a][1] @ x), i, label) for i, (label, x) in known.items() if i != a)
        for p_score, p, _ in [row for row in ranked if row[2] == known[a][0]][:5]:
            fits = [row for row in ranked if row[2] != known[a][0] and 30 * -p_score <= 100 * -row[0] <= 90 * -p_score]
            yield from ((a, p, rank, i, -p_score, -score) for rank, (score, i, _) in enumerate(fits[:10], 1))


@pytest.mark.parametrize("shard, block", [(32768, 4096), (70, 9)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, shard, block):
    monkeypatch.setattr(negatives, "SHARD_ROWS", shard)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", block)
    rows = made_up_vectors()
    found = hard_negatives(spark.createDataFrame(rows + rows[:40] + [(None, 1, rows[0][2], 7, "x", 3)], SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(brute_negatives(rows))


def test_hard_negatives_of_an_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_members_stop_before_the_end_of_the_shared_list():
    rng = np.random.default_rng(1)
    centres = np.eye(8)[rng.integers(0, 8, 20000)]
    x = np.floor(256 * (centres + rng.normal(size=(20000, 8)) * 0.05))
    members = x[:40][centres[:40, 0] == 1]
    order, bound = shared_list(members, x)
    everything = np.full((len(members), 1), np.iinfo(np.int64).max)
    scores, _, seen = walk(members, order, bound, x, lambda i, j: np.ones((len(i), len(j)), bool), -everything, everything, 10)
    assert (scores[:, 0] == -np.sort(-(members @ x.T), axis=1)[:, :10]).all() and seen.max() < 6000


def brute_codes(rows, entries=16, rounds=4):
    kept = sorted((i, np.floor(np.array(x) * 1024).astype(int).reshape(4, -1)) for i, _, x, *_ in rows if x and None not in x and np.isfinite(np.array(x, float)).all())
    x = np.stack([v for _, v in kept])
    books = x[:entries].swapaxes(0, 1).copy()
    for last in [False] * rounds + [True]:
        codes = np.stack([((x[:, p, None] - books[p][None]) ** 2).sum(-1).argmin(1) for p in range(4)], axis=1)
        for p in range(0 if last else 4):
            for e in set(codes[:, p]):
                books[p, e] = np.floor_divide(x[codes[:, p] == e, p].sum(0), (codes[:, p] == e).sum())
    errors = sum(((x[:, p] - books[p][codes[:, p]]) ** 2).sum(1) for p in range(4))
    return books, {i: (c.tolist(), int(e)) for (i, _), c, e in zip(kept, codes, errors)}


def test_codes_equal_brute_force(spark):
    rows = made_up_vectors()
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), entries=16)
    want_books, want = brute_codes(rows)
    assert (books == want_books).all()
    assert {r["vec_id"]: (r["codes"], r["error"]) for r in coded.collect()} == want
    report = code_report(coded, books).collect()
    digest = hashlib.sha256(",".join(map(str, want_books.ravel())).encode()).hexdigest()
    labels = {i: label for i, label, *_ in rows}
    for row in report:
        assert row["code"] == bytes(want[row["vec_id"]][0]).hex() and row["codebooks_sha256"] == digest
        assert row["label_error"] == sum(e for i, (_, e) in want.items() if labels[i] == labels[row["vec_id"]])
    assert len(report) == len(want)


def test_codes_of_few_or_no_vectors(spark):
    coded, books = compress_vectors(spark.createDataFrame([(5, 1, [0.5] * 8, 1, "x", 1)] * 3, SCHEMA))
    assert [tuple(r) for r in coded.collect()] == [(5, 1, [0] * 4, 0)] * 3 and books.shape == (4, 3, 2)
    coded, books = compress_vectors(spark.createDataFrame([(5, 1, None, 1, "x", 1)], SCHEMA))
    assert code_report(coded, books).collect() == []


def test_whole_nodes_join_one_entry():
    rng = np.random.default_rng(2)
    entries = rng.integers(-1000, 1000, (40, 4))
    rows = entries[rng.integers(0, 40, 4000)] + rng.integers(-9, 9, (4000, 4))
    tree = BoxTree(rows, 32)
    winner, whole, compared = nearest_entries(tree, entries)
    assert (winner == ((tree.rows[:, None] - entries) ** 2).sum(-1).argmin(1)).all()
    assert len(whole) > 20 and compared.mean() < 0.6
