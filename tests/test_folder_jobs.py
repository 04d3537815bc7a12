"""k-means over plain text folders, replayed runs and compared fits, against brute-force NumPy versions."""

import hashlib
from collections import Counter

import numpy as np

from orrery.plans.clustering import K, kmeans_compare_job, kmeans_sample
from orrery.plans.jobs import run_partition_kmeans, run_sample_kmeans
from orrery.plans.saved_runs import audit_run, replay_run
from orrery.sources.models import read_model_files
from tests.brute_kmeans import lloyd, nearest


def line_hash(line: str) -> int:
    return int(hashlib.md5(f"42:{line}".encode()).hexdigest()[:8], 16)


def write_lines(folder) -> list[str]:
    """Two text files with every line ending, equal lines and lines to reject; returns the lines to keep."""
    rng = np.random.default_rng(5)
    lines = [",".join(f"{v:.1f}" for v in rng.normal(3 * (i % 3), 1, 4)) + f",kind {i % 3}" for i in range(120)]
    lines += lines[:10] * 3
    folder.mkdir()
    (folder / "a.txt").write_bytes("\r\n".join([*lines[:70], "", "1,2,3,x", "1,2,3,NaN,l", "1,2,3,4,"]).encode())
    (folder / "b.txt").write_bytes(("\r".join(lines[70:90]) + "\n" + "\n".join(lines[90:])).encode())
    return lines


def coordinates(lines: list[str]) -> np.ndarray:
    return np.array([[float(v) for v in line.split(",")[:4]] for line in lines])


def test_partition_kmeans_of_a_text_folder(spark, tmp_path):
    lines = write_lines(tmp_path / "in")
    x, out = coordinates(lines), tmp_path / "out"
    steps = run_partition_kmeans(spark, str(tmp_path / "in"), str(out), 3, 4, text=True, on_empty="zero")
    group = np.array([line_hash(line) % 3 for line in lines])
    seeds = np.array([x[group == i].mean(axis=0) for i in range(3)])
    expected, last, _, history, assigned = lloyd(x, seeds, stop="max_shift")
    assert steps[-1].iteration == last
    np.testing.assert_allclose([s.centroids for s in steps], history, rtol=1e-9)
    assert steps[-1].stats.size == np.bincount(assigned[-1], minlength=3).tolist()
    # Every step is on disk: its centroids, and one assignment line per point.
    written = spark.read.text(f"{out}/iteration{last}").collect()
    assert Counter(r["value"] for r in written) == Counter(f"{c + 1},\t{line}" for c, line in zip(assigned[-1], lines))
    models = [r["value"].split(",") for r in read_model_files(spark, f"{out}/centroid{last}").orderBy("line_no").collect()]
    np.testing.assert_allclose([[float(v) for v in m[:4]] for m in models], expected, rtol=1e-9)


def test_sample_kmeans_of_a_text_folder_seeds_with_different_lines(spark, tmp_path):
    lines = write_lines(tmp_path / "in")
    fit, final = run_sample_kmeans(spark, str(tmp_path / "in"), str(tmp_path / "out"), 3, 4, text=True)
    seeds = coordinates(sorted(set(lines), key=lambda line: (line_hash(line), line))[:3])
    expected, steps, *_ = lloyd(coordinates(lines), seeds)
    assert fit.steps == steps
    np.testing.assert_allclose(fit.centroids, expected, rtol=1e-9)
    assert final.size == np.bincount(nearest(coordinates(lines), expected)[0], minlength=3).tolist()
    text = [r["value"] for r in read_model_files(spark, str(tmp_path / "out" / "centroids")).orderBy("line_no").collect()]
    assert text == ["(" + ", ".join(map(str, c)) + ")" for c in fit.centroids]


def test_a_written_run_replays_without_gaps_and_passes_its_audit(spark, tmp_path):
    write_lines(tmp_path / "in")
    out = tmp_path / "run"
    steps = run_partition_kmeans(spark, str(tmp_path / "in"), str(out), 3, 4, text=True)
    models, saved = [], []
    for s in steps:
        for i, row in enumerate(read_model_files(spark, f"{out}/centroid{s.iteration}").orderBy("line_no").collect()):
            models.append((f"run/centroid{s.iteration}", i + 1, row["value"]))
        for i, row in enumerate(spark.read.text(f"{out}/iteration{s.iteration}").collect()):
            saved.append((f"run/iteration{s.iteration}/part-0", i + 1, row["value"]))
    saved.append(("run/iteration1/part-0", 10_000, "9,\t1,2,3,4,no such cluster"))
    ddl = "file_path string, line_no int, value string"
    model_lines, assignment_lines = spark.createDataFrame(models, ddl), spark.createDataFrame(saved, ddl)
    replayed = replay_run(model_lines, assignment_lines, "run", 4).collect()
    assert max(r["step"] for r in replayed) == steps[-1].iteration
    assert all(r["saved_gap"] < 1e-9 for r in replayed)
    report, left_out = audit_run(model_lines, assignment_lines, "run", 3, 4)
    for r in report.collect():
        assert r["size"] == steps[r["iteration"]].stats.size[r["cluster_id"]]
        assert r["mean_gap"] < 1e-9 and not r["misplaced"] and r["unlisted_labels"] == []
    assert [r["line_no"] for r in left_out.collect()] == [10_000]


def test_compared_fits_share_every_point_once(spark, sf0001):
    pairs = kmeans_compare_job(spark, sf0001).collect()
    sizes = {r["cluster_id"]: r["size"] for r in kmeans_sample(spark, sf0001).collect()}
    shared = Counter()
    for r in pairs:
        assert 0 <= r["cluster_a"] < K and r["points"] > 0
        shared[r["cluster_b"]] += r["points"]
    assert shared == Counter({c: n for c, n in sizes.items() if n})
