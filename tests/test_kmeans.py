"""k-means jobs against the brute-force NumPy version of their rules, and the laws of the spread-out fits."""

import math

import numpy as np
import pytest

from orrery.plans import clustering, jobs, specimens
from orrery.plans.vectors import SEED_MODEL, VALID_SQL, csv_model_sql
from tests.brute_kmeans import lloyd, nearest, sample_seed_ids, seeded_hash


def _valid_points(con, with_label=False):
    rows = con.sql(f"SELECT point_id, features, label FROM ({VALID_SQL}) ORDER BY point_id").fetchall()
    ids = [r[0] for r in rows]
    x = np.array([r[1] for r in rows], dtype=float)
    labels = [r[2] for r in rows]
    return ids, x, labels


def _by_cluster(df):
    return sorted(df.collect(), key=lambda r: r["cluster_id"])


def _close(a, b, tol=1e-9):
    assert np.allclose(np.asarray(a, dtype=float), np.asarray(b, dtype=float), rtol=tol, atol=tol)


def test_kmeans_sample(spark, sf001, duck_sf001):
    ids, x, _ = _valid_points(duck_sf001)
    index = {i: n for n, i in enumerate(ids)}
    seeds = [x[index[i]] for i in sample_seed_ids(ids, 12)]
    c, steps, conv, _, _ = lloyd(x, seeds)
    got = _by_cluster(clustering.kmeans_sample(spark, sf001))
    _close([r["centroid"] for r in got], c)
    best, _ = nearest(x, c)
    assert [r["size"] for r in got] == list(np.bincount(best, minlength=12))
    assert {r["steps"] for r in got} == {steps} and {r["converged"] for r in got} == {conv}


def test_kmeans_from_seed_file(spark, sf001, duck_sf001):
    _, x, _ = _valid_points(duck_sf001)
    seeds = [r[1] for r in duck_sf001.sql(csv_model_sql(SEED_MODEL) + " ORDER BY cluster_id").fetchall()]
    c, steps, _, _, _ = lloyd(x, seeds)
    got = _by_cluster(clustering.kmeans_from_seed_file(spark, sf001))
    _close([r["centroid"] for r in got], c)
    assert {r["steps"] for r in got} == {steps}


def test_kmeans_partition(spark, sf001, duck_sf001):
    ids, x, labels = _valid_points(duck_sf001)
    groups = np.array([seeded_hash(i) % 12 for i in ids])
    seeds = [x[groups == g].mean(axis=0) if (groups == g).any() else np.zeros(16) for g in range(12)]
    c, steps, conv, history, assigned = lloyd(x, seeds, stop="max_shift")
    got = _by_cluster(clustering.kmeans_partition(spark, sf001))
    _close([r["centroid"] for r in got], c)
    last = assigned[-1]
    assert [r["size"] for r in got] == list(np.bincount(last, minlength=12))
    for r in got:
        expect = sorted({lab for lab, a in zip(labels, last) if a == r["cluster_id"] and lab is not None})
        assert list(r["labels"]) == expect
    assert {r["steps"] for r in got} == {steps}


def test_specimen_kmeans(spark, sf001, duck_sf001):
    rows = duck_sf001.sql("""SELECT specimen_id, [outer_len, outer_wid, inner_len, inner_wid], label FROM specimens
      WHERE outer_len IS NOT NULL AND outer_wid IS NOT NULL AND inner_len IS NOT NULL AND inner_wid IS NOT NULL
      ORDER BY specimen_id""").fetchall()
    ids = [r[0] for r in rows]
    x = np.array([r[1] for r in rows], dtype=float)
    index = {i: n for n, i in enumerate(ids)}
    c, steps, _, _, _ = lloyd(x, [x[index[i]] for i in sample_seed_ids(ids, 6)])
    got = _by_cluster(specimens.specimen_kmeans(spark, sf001))
    _close([r["centroid"] for r in got], c)
    best, _ = nearest(x, c)
    for r in got:
        expect = sorted({row[2] for row, b in zip(rows, best) if b == r["cluster_id"] and row[2] is not None})
        assert list(r["labels"]) == expect


def _check_local_optimum(got, x):
    c = np.array([r["centroid"] for r in got])
    best, _ = nearest(x, c)
    sizes = np.bincount(best, minlength=len(c))
    assert [r["size"] for r in got] == list(sizes)
    assert sum(sizes) == len(x) and (sizes > 0).all()
    for i in range(len(c)):
        assert np.allclose(c[i], x[best == i].mean(axis=0), rtol=1e-4, atol=1e-9)


def test_kmeans_auto_is_local_optimum(spark, sf001, duck_sf001):
    _, x, _ = _valid_points(duck_sf001)
    _check_local_optimum(_by_cluster(clustering.kmeans_auto(spark, sf001)), x)


def test_kmeans_plus_plus_job_is_local_optimum(spark, sf001, duck_sf001):
    rows = duck_sf001.sql("""SELECT [outer_len, outer_wid, inner_len, inner_wid] FROM specimens
      WHERE outer_len IS NOT NULL AND outer_wid IS NOT NULL AND inner_len IS NOT NULL AND inner_wid IS NOT NULL""").fetchall()
    _check_local_optimum(_by_cluster(specimens.kmeans_plus_plus_job(spark, sf001)), np.array([r[0] for r in rows]))


def test_kmeans_elbow_matches_separate_fits(spark, sf001, duck_sf001):
    ids, x, _ = _valid_points(duck_sf001)
    index = {i: n for n, i in enumerate(ids)}
    pool = [x[index[i]] for i in sample_seed_ids(ids, 12)]
    got = {r["k"]: r for r in clustering.kmeans_elbow(spark, sf001).collect()}
    for k in (2, 7, 12):
        c, steps, _, _, _ = lloyd(x, pool[:k])
        _, dist = nearest(x, c)
        assert math.isclose(got[k]["sse"], float(dist.sum()), rel_tol=1e-9)
        assert got[k]["steps"] == steps


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_partition_results_do_not_depend_on_partitioning(spark, request, which):
    tables = request.getfixturevalue(which)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        first = _by_cluster(clustering.kmeans_sample(spark, tables))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        second = _by_cluster(clustering.kmeans_sample(spark, tables))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    _close([r["centroid"] for r in first], [r["centroid"] for r in second])
    assert [r["size"] for r in first] == [r["size"] for r in second]


def test_kmeans_sample_trace(spark, sf001, duck_sf001):
    ids, x, _ = _valid_points(duck_sf001)
    index = {i: n for n, i in enumerate(ids)}
    _, steps, _, history, assigned = lloyd(x, [x[index[i]] for i in sample_seed_ids(ids, 12)])
    got = sorted(clustering.kmeans_sample_trace(spark, sf001).collect(), key=lambda r: r["step"])
    assert [r["step"] for r in got] == list(range(1, steps + 1))
    for r in got:
        old, new, own = history[r["step"] - 1], history[r["step"]], assigned[r["step"] - 1]
        sq = ((new - old) ** 2).sum(axis=1)
        assert math.isclose(r["total_sq_shift"], float(sq.sum()), rel_tol=1e-6, abs_tol=1e-12)
        assert math.isclose(r["max_shift"], float(math.sqrt(sq.max())), rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(r["sse"], float(((x - old[own]) ** 2).sum()), rel_tol=1e-9)
        assert r["empty"] == int((np.bincount(own, minlength=12) == 0).sum())
