"""Whole k-means batch jobs over raw point lines: parse and set aside bad lines, seed, iterate, and write each
step's model and assignment as text, as a MapReduce-style clustering run does.

Arguments are paths and sizes; the registered queries call them on a table folder and a fresh output folder.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.operators import clustering as CL
from orrery.operators import points as P
from orrery.operators import vectors as V
from orrery.plans.kmeans import Fit, final_stats, lloyd, model_frame, persist_points
from orrery.session import scratch_path
from orrery.sources import assignments as A
from orrery.sources.local import small_frame
from orrery.sources.models import write_centroids
from orrery.sources.tables import table_path

SEED = 42
K = 3
D = 4
MAX_ITER = 100


@dataclass
class RunStep:
    iteration: int
    centroids: list[list[float]]
    stats: CL.ClusterStats
    shifts: list[float] | None
    sse: list[float] = field(default_factory=list)


def read_point_lines(spark: SparkSession, input_path: str, text: bool = False) -> DataFrame:
    """Point lines as ``line_id, value``: a Parquet table, or with ``text`` a folder of plain text files.

    Lines of text files have no ids of their own, so the line itself is its id: it is what seeding hashes, and equal lines,
    which share it, stay separate points.
    """
    if not text:
        return spark.read.parquet(input_path).select("line_id", "value")
    lines = spark.read.option("recursiveFileLookup", "true").text(input_path)
    return lines.select(F.col("value").alias("line_id"), "value")


def load_points(spark: SparkSession, input_path: str, output_path: str, d: int, with_label: bool = True,
                text: bool = False) -> DataFrame:
    """Read point lines, write rejected lines with their reason under ``rejected/``, and
    return the accepted points as ``line_id, [label,] _f0 .. _f{d-1}, fields`` (``fields`` as written)."""
    lines = read_point_lines(spark, input_path, text)
    rejected, accepted = P.split_accepted(lines, d)
    rejected.select("line_id", "value", "reason").write.parquet(f"{output_path}/rejected")
    keep = ("line_id", "label", "fields") if with_label else ("line_id", "fields")
    accepted = accepted.withColumn("fields", P.line_fields(F.col("value")))
    return V.to_coordinates(accepted, d, keep=keep)


def _write_step(points: DataFrame, assigned_ids: DataFrame, step: RunStep, output_path: str) -> None:
    model = model_frame(points.sparkSession, step.centroids, {"labels": step.stats.labels}, {"labels": "array<string>"})
    write_centroids(model, f"{output_path}/centroid{step.iteration}", "csv")
    A.write_assignments(assigned_ids, f"{output_path}/iteration{step.iteration}")


def run_partition_kmeans(spark: SparkSession, input_path: str, output_path: str, k: int = K, d: int = D,
                         max_iter: int = MAX_ITER, tol: float | None = None, seed: int = SEED, text: bool = False,
                         on_empty: str = "keep") -> list[RunStep]:
    """Partition-seeded k-means with the max-shift stop rule, writing ``centroid<i>`` and ``iteration<i>/`` for
    every step ``i`` (step 0 is the seeding) under ``output_path``; returns every step's model and statistics. With
    ``text``, the input is a folder of plain text files. A cluster without points keeps its centroid or, with
    ``on_empty='zero'``, moves to the origin.

    Step ``i`` assigns points to the step ``i-1`` centroids; its statistics (sizes, sums, squares, label sets)
    are one partial-then-final aggregate of ``k`` rows, so only ``k`` small rows per step reach the driver. The
    assignment is kept until it is written, so every point is scored once a step.
    """
    tol = 0.01 * math.sqrt(k * d) if tol is None else tol
    points = persist_points(load_points(spark, input_path, output_path, d, text=text))
    try:
        grouped = CL.random_partition(points, k, "line_id", seed).withColumn("sq_dist", F.lit(0.0))
        stats = CL.cluster_stats(grouped, k, d, with_sq=True, label_col="label")
        centroids = stats.means(None, "zero")
        steps = [RunStep(0, centroids, stats, None, stats.sse_to(centroids))]
        _write_step(points, grouped, steps[0], output_path)
        for i in range(1, max_iter + 1):
            assigned = CL.assign_clusters(points, centroids, d).persist()
            stats = CL.cluster_stats(assigned, k, d, with_sq=True, label_col="label")
            new = stats.means(centroids, on_empty)
            moved = [math.sqrt(x) for x in CL.shifts(centroids, new)]
            steps.append(RunStep(i, new, stats, moved, stats.sse_to(new)))
            _write_step(points, assigned, steps[-1], output_path)
            assigned.unpersist()
            centroids = new
            if max(moved) <= tol:
                break
        return steps
    finally:
        points.unpersist()


def _job_output(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, name)


def last_step(spark: SparkSession, steps: list[RunStep]) -> DataFrame:
    """``cluster_id, centroid, size, labels, steps`` of a partition-seeded run's last step."""
    last = steps[-1]
    return model_frame(spark, last.centroids,
                       {"size": last.stats.size, "labels": last.stats.labels, "steps": [last.iteration] * len(last.centroids)},
                       {"size": "bigint", "labels": "array<string>", "steps": "int"})


def kmeans_partition_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partition-seeded k-means (k = 3) of the point lines, with every step written as text:
    ``cluster_id, centroid, size, labels, steps`` of the last step."""
    steps = run_partition_kmeans(spark, table_path(tables_dir, "point_lines"), _job_output(spark, "partition-job"))
    return last_step(spark, steps)


HISTORY_DDL = ("iteration int, cluster_id int, centroid array<double>, size bigint, labels array<string>, "
               "shift double, sse double")


def kmeans_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per step and cluster of the partition-seeded run: ``iteration, cluster_id, centroid, size, labels, shift,
    sse``; stored as a Parquet table with one partition folder per iteration and read back."""
    out = _job_output(spark, "partition-history")
    steps = run_partition_kmeans(spark, table_path(tables_dir, "point_lines"), out)
    rows = [(s.iteration, c, [float(x) for x in s.centroids[c]], s.stats.size[c], s.stats.labels[c],
             None if s.shifts is None else s.shifts[c], float(s.sse[c]))
            for s in steps for c in range(K)]
    history = small_frame(spark, rows, HISTORY_DDL)
    history.repartition("iteration").write.partitionBy("iteration").parquet(f"{out}/history")
    stored = spark.read.parquet(f"{out}/history")
    return stored.select(*[f.split()[0] for f in HISTORY_DDL.split(", ")])


def run_sample_kmeans(spark: SparkSession, input_path: str, output_path: str, k: int = K, d: int = D,
                      max_iter: int = MAX_ITER, seed: int = SEED, text: bool = False) -> tuple[Fit, CL.ClusterStats]:
    """Sample-seeded k-means with the total-shift stop rule over point lines (labels dropped); writes the final
    centroids as one text file of ``(x1, ..., xd)`` lines in cluster order under ``output_path/centroids``. With ``text``,
    the input is a folder of plain text files, and the seeds are different lines."""
    points = persist_points(load_points(spark, input_path, output_path, d, with_label=False, text=text).drop("fields"))
    try:
        seeds = CL.sample_seeds(points.distinct() if text else points, k, d, "line_id", seed)
        fit = Fit("fit", seeds, stop="total_shift")
        lloyd(points, [fit], d, max_iter=max_iter)
        final = final_stats(points, [fit], d)[0]
    finally:
        points.unpersist()
    write_centroids(model_frame(spark, fit.centroids), f"{output_path}/centroids", "tuple", single_file=True)
    return fit, final


def kmeans_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample-seeded k-means (k = 3) of the point lines: ``cluster_id, centroid, size, steps``."""
    return sized_model(spark, *run_sample_kmeans(spark, table_path(tables_dir, "point_lines"), _job_output(spark, "sample-job")))


def sized_model(spark: SparkSession, fit: Fit, final: CL.ClusterStats) -> DataFrame:
    """``cluster_id, centroid, size, steps`` of a fit."""
    return model_frame(spark, fit.centroids, {"size": final.size, "steps": [fit.steps] * fit.k},
                       {"size": "bigint", "steps": "int"})
