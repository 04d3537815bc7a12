import numpy as np
import pyarrow as pa
import pytest

from orrery.operators.nearest import NearestSearch, _open_regions, _regions, nearest_of_many
from orrery.plans import large_models
from tests.helpers import assert_same_bag, duck_rows, spark_rows


def frame(spark, x, first_id=0):
    return spark.createDataFrame([(i + first_id, row.tolist()) for i, row in enumerate(x)], "id long, x array<double>").repartition(3)


@pytest.mark.parametrize("pivots, part_rows, visits", [(2048, 8192, 100_000), (5, 40, 70), (1, 100, 1000)])
def test_nearest_centroids_equal_brute_force(spark, pivots, part_rows, visits):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 5)) * 6
    model = centres[rng.choice(4, 900, p=[0.7, 0.1, 0.1, 0.1])] + rng.normal(size=(900, 5))
    model[100:400] = model[99]  # equal centroids: the smallest id wins
    model[500:520] = np.round(model[500:520])
    points = np.concatenate([centres[rng.choice(4, 400, p=[0.7, 0.1, 0.1, 0.1])] + rng.normal(size=(400, 5)), model[90:120], np.round(model[500:520]) + 0.5])
    dist = sum((points[:, j:j + 1] - model[None, :, j]) ** 2 for j in range(5))
    found = {r["id"]: (r["centroid_id"], r["sq_dist"]) for r in nearest_of_many(frame(spark, points, 5000), frame(spark, model), pivots, part_rows, visits).collect()}
    assert found == {5000 + i: (int(row.argmin()), row.min()) for i, row in enumerate(dist)}


@pytest.mark.parametrize("scale, shift", [(1, 0), (1, 1e9), (1e-25, 0), (1e30, 0), (1e100, 0)])
def test_search_is_exact_at_any_magnitude(scale, shift):
    rng = np.random.default_rng(5)
    model, points = rng.normal(size=(700, 6)) * scale + shift, rng.normal(size=(300, 6)) * scale + shift
    model[650:] = model[:50]  # the first of equal centroids wins
    points[:20] = model[650:670]
    dist = sum((points[:, j:j + 1] - model[None, :, j]) ** 2 for j in range(6))
    row, best, sq_dist = NearestSearch(model).find(points)
    assert row.tolist() == list(range(300)) and best.tolist() == dist.argmin(axis=1).tolist() and sq_dist.tolist() == dist.min(axis=1).tolist()
    again, same, _ = NearestSearch(model).find(points, dist.min(axis=1))  # a known distance that is reached leaves nothing out
    assert again.tolist() == row.tolist() and same.tolist() == best.tolist()


def test_points_visit_a_region_once_however_many_cells_it_has():
    rng = np.random.default_rng(6)
    pivots, sizes = rng.normal(size=(200, 4)), rng.integers(0, 50, 200)
    region = _regions(pivots, sizes, 1000)
    assert np.bincount(region, sizes).max() <= 1000 and len(set(region)) <= 16
    rows = pa.RecordBatch.from_pydict({"id": [1, 2], "x": pivots[:2].tolist(), "cell": pa.array([0, 1], pa.int32()), "sq_dist": [100.0, 100.0]})
    visits = [cells for batch in _open_regions(pivots, np.ones(200), region)([rows]) for cells in batch.column("cells").to_pylist()]
    assert visits == [sorted(set(region.tolist()))] * 2  # every cell is near enough


def test_without_centroids_or_points(spark):
    some, none = frame(spark, np.ones((2, 3))), frame(spark, np.ones((1, 3))).limit(0)
    assert sorted(map(tuple, nearest_of_many(some, none).collect())) == [(0, None, None), (1, None, None)]
    assert nearest_of_many(none, some).collect() == []


@pytest.mark.parametrize("tables", ["sf0001", "odd_dir"])
def test_job_equals_reference_sql(spark, tables, request):
    from tests.helpers import duck_connection
    folder, columns = request.getfixturevalue(tables), ["point_id", "centroid_id", "sq_dist"]
    expected = duck_rows(duck_connection(folder), large_models.ASSIGN_LARGE_MODEL_SQL, columns)
    assert_same_bag(spark_rows(large_models.assign_large_model_job(spark, folder), columns), expected)
