from datetime import date

import numpy as np
import pytest

from orrery.operators.clustering import nearest_rows
from orrery.operators.summaries import summarise, weighted_kmeans
from orrery.plans.daily_models import fit_days, kmeans_daily_summaries_job, store_daily_summaries
from orrery.plans.vectors import D, SEED_MODEL, VALID_SQL, saved_model
from orrery.session import scratch_path
from tests.helpers import duck_connection


def cost(x, centroids):
    return nearest_rows(x, np.array(centroids))[1].sum()


def frame(spark, x, days):
    return spark.createDataFrame([(date(2026, 1, int(day)), i, row.tolist()) for i, (row, day) in enumerate(zip(x, days))], "day date, id long, x array<double>")


def test_any_range_of_days_is_clustered_from_small_summaries(spark):
    rng = np.random.default_rng(4)
    centres, shares = rng.normal(size=(6, 4)) * 5, [0.6, 0.2, 0.1, 0.05, 0.04, 0.01]
    x, days = centres[rng.choice(6, 30_000, p=shares)] + rng.normal(size=(30_000, 4)), rng.choice([1, 2, 3, 9], 30_000, p=[0.7, 0.1, 0.1, 0.1])
    points, path = frame(spark, x, days), scratch_path(spark, "summaries")
    store_daily_summaries(spark, path, points.where("day < '2026-01-03'"), 4, most_rows=800)
    folder = store_daily_summaries(spark, path, points.where("day > '2026-01-01'"), 4, most_rows=800)  # the second day again
    sizes = {r["day"].day: (r["n"], r["total"]) for r in spark.read.parquet(folder).groupBy("day").agg({"x": "count", "weight": "sum"}).toDF("day", "n", "total").collect()}
    assert {day: n for day, (n, _) in sizes.items()} == {1: 800, 2: 800, 3: 800, 9: 800}
    assert all(abs(total / (days == day).sum() - 1) < 0.1 for day, (_, total) in sizes.items())
    for first, last in ((1, 1), (2, 3), (1, 9)):
        some = x[(days >= first) & (days <= last)]
        found = [r["centroid"] for r in fit_days(spark, path, centres.tolist(), f"2026-01-0{first}", f"2026-01-0{last}").orderBy("cluster_id").collect()]
        assert cost(some, found) <= 1.05 * cost(some, weighted_kmeans(some, np.ones(len(some)), centres))


def test_small_groups_are_kept_whole(spark):
    x = np.array([[1.0, 1.0]] * 5 + [[2.0, 3.0]])
    rows = summarise(frame(spark, x, [1] * 5 + [2]), "day", 2, most_rows=5).collect()
    assert sorted((r["day"].day, r["x"], r["weight"]) for r in rows) == [(1, [1.0, 1.0], 1.0)] * 5 + [(2, [2.0, 3.0], 1.0)]


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_months_cost_about_what_full_kmeans_reaches(spark, tables, request):
    folder = request.getfixturevalue(tables)
    rows = duck_connection(folder).sql(f"""SELECT strftime(loaded_at, '%Y-%m-01'), features FROM ({VALID_SQL.replace('GROUP BY point_id)', 'GROUP BY point_id, loaded_at)')})""").fetchall()
    start, found = np.array(saved_model(spark, folder, SEED_MODEL)), {}
    for r in kmeans_daily_summaries_job(spark, folder).orderBy("cluster_id").collect():
        found.setdefault(str(r["month"]), []).append(r["centroid"])
    assert set(found) == {month for month, _ in rows}
    for month, centroids in found.items():
        x = np.array([features for m, features in rows if m == month])
        assert len(centroids) == 12 and len(centroids[0]) == D
        assert cost(x, centroids) <= 1.05 * cost(x, weighted_kmeans(x, np.ones(len(x)), start)) + 1e-9
