"""Fitting every group of a table, and numbering rows in order, at sizes that span many tasks."""

import numpy as np

from orrery.functions.vectors import feature_columns
from pyspark.sql import functions as F
from orrery.operators.ranking import number_in_order
from orrery.plans.grouped import fit_groups
from tests.brute_kmeans import lloyd, sample_seed_ids


def test_many_small_groups_and_one_large_group_match_brute_force(spark):
    rng = np.random.default_rng(11)
    groups = ["large"] * 900 + [f"small {i % 600}" for i in range(3000)] + ["tiny"] * 2
    x = rng.normal(rng.integers(0, 4, (len(groups), 1)) * 4, 1, (len(groups), 2))
    rows = [(g, i, float(a), float(b)) for i, (g, (a, b)) in enumerate(zip(groups, x))]
    points = spark.createDataFrame(rows, "team string, id long, _f0 double, _f1 double").repartition(6)
    got = {}
    for r in fit_groups(points, "team", "id", 3, 2, part_rows=100).collect():
        got.setdefault(r["team"], {})[r["cluster_id"]] = r
    assert len(got) == 601 and "tiny" not in got
    for team in ["large", *[f"small {i}" for i in range(0, 600, 7)]]:
        ids = [i for i, g in enumerate(groups) if g == team]
        centroids, steps, _, _, _ = lloyd(x[ids], x[sample_seed_ids(ids, 3)])
        mine = [got[team][c] for c in range(3)]
        np.testing.assert_allclose([r["centroid"] for r in mine], centroids, rtol=1e-9, atol=1e-9)
        assert {r["steps"] for r in mine} == {steps} and sum(r["size"] for r in mine) == len(ids)


def test_rows_are_numbered_in_order_across_ranges(spark):
    words = sorted({f"{i * 7919 % 5000:x}" for i in range(3000)})
    df = spark.createDataFrame([(w,) for w in reversed(words)], "word string").repartition(7)
    got = {r["word"]: r["place"] for r in number_in_order(df, "word", "place").collect()}
    assert got == {w: i for i, w in enumerate(words)}
    assert number_in_order(df.limit(0), "word", "place").collect() == []


def test_steps_collect_no_sums_with_the_driver(spark, monkeypatch, capsys):
    kind = type(spark.range(1))
    stored = kind.checkpoint

    def shown(df, *args):
        result = stored(df, *args)
        df.explain()
        return result
    monkeypatch.setattr(kind, "checkpoint", shown)
    points = spark.range(200).selectExpr("id AS point_id", "concat('g', id % 5) AS source", "double(id * 7 % 31) AS x1", "double(id * 5 % 17) AS x2")
    fit_groups(points.select("point_id", "source", *[F.col(f"x{j + 1}").alias(c) for j, c in enumerate(feature_columns(2))]), "source", "point_id", 3, 2)
    plans = capsys.readouterr().out
    joins = [line for line in plans.splitlines() if "Join [" in line and "cluster_id" in line]
    assert joins and not [line for line in joins if "BroadcastHashJoin" in line]
