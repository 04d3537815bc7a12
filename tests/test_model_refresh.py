import numpy as np
import pytest

from orrery.functions.vectors import feature_columns
from orrery.plans.model_refresh import model_refresh_job, refresh_model
from orrery.plans.vectors import TUPLE_MODEL, VALID_SQL, saved_model
from orrery.sources.models import parse_model_lines, read_model_files
from orrery.sources.versions import current_folder
from tests.brute_kmeans import lloyd, nearest


def frame(spark, x):
    return spark.createDataFrame([tuple(map(float, row)) for row in x], ", ".join(f"{c} double" for c in feature_columns(2)))


def published(spark, path):
    return [r["centroid"] for r in parse_model_lines(read_model_files(spark, current_folder(spark, path))).orderBy("cluster_id").collect()]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_both_models_match_a_brute_force_refit(spark, tables, request):
    folder, con = (request.getfixturevalue(f) for f in (("sf001", "duck_sf001") if tables == "sf001" else ("odd_dir", "duck_odd")))
    train, test = (np.array([r[0] for r in con.sql(f"SELECT features FROM ({VALID_SQL}) WHERE loaded_at {when} '2026-03-01 00:00:00+00'").fetchall()])
                   for when in ("<", ">="))
    saved = np.array(saved_model(spark, folder, TUPLE_MODEL))
    refit = lloyd(train, saved)[0] if len(train) else saved
    expected = {name: nearest(test, model)[1].mean() for name, model in (("saved", saved), ("refit", refit))}
    found = {r["model"]: r for r in model_refresh_job(spark, folder).collect()}
    assert {name: r["mean_sq_dist"] for name, r in found.items()} == pytest.approx(expected, rel=1e-9)
    assert found["refit"]["chosen"] == (expected["refit"] < expected["saved"]) != found["saved"]["chosen"]


def test_the_better_model_is_published_with_its_cluster_ids(spark, tmp_path):
    saved, path = [[9.0, 9.0], [0.0, 0.0], [500.0, 500.0]], str(tmp_path / "model")
    train = [[10, 12], [12, 10], [1, 1], [3, 1]]
    error = refresh_model(frame(spark, train), frame(spark, [[11, 11], [2, 2]]), saved, path)
    assert list(error.items()) == [("refit", 0.5), ("saved", 8.0)]
    assert published(spark, path) == [[11.0, 11.0], [2.0, 1.0], [500.0, 500.0]]  # a cluster without points stays
    error = refresh_model(frame(spark, train), frame(spark, [[0, 0]]), saved, path)
    assert list(error) == ["saved", "refit"] and published(spark, path) == saved


@pytest.mark.parametrize("train,test", [([], [[1, 1]]), ([[1, 1]], []), ([], [])])
def test_without_points_the_saved_model_stays(spark, tmp_path, train, test):
    saved, path = [[0.0, 0.0], [5.0, 5.0]], str(tmp_path / "model")
    error = refresh_model(frame(spark, train), frame(spark, test), saved, path)
    assert next(iter(error)) == "saved" and published(spark, path) == saved
    assert list(error.values()) == ([2.0, 2.0] if test else [None, None])
