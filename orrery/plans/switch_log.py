"""The history of a k-means run as a log of the points that changed cluster, instead of one full assignment per step."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions.vectors import feature_columns
from orrery.operators.clustering import check_model_size, nearest_rows, random_partition
from orrery.plans.clustering import partition_seeds
from orrery.plans.jobs import D, K, MAX_ITER, SEED, load_points
from orrery.plans.kmeans import Fit, lloyd, persist_points
from orrery.session import map_batches, scratch_path
from orrery.sources.tables import table_path


def switches(points: DataFrame, id_col: str, models: list[list[list[float]]], d: int) -> DataFrame:
    """``iteration``, the id, ``from_cluster`` and ``to_cluster`` of every change of cluster in a run.

    ``points`` has the coordinates and ``cluster_id``, its cluster at step 0. Step ``i`` takes a point to the nearest centroid of
    ``models[i - 1]``. All steps are worked out in one pass, and rows leave it only where a cluster changes.
    """
    check_model_size(sum(len(model) * d for model in models))
    kind = points.schema[id_col].dataType.simpleString()

    def follow(batches):
        for batch in batches:
            x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in feature_columns(d)])
            now = batch.column("cluster_id").to_numpy()
            yield changed(batch, 0, np.arange(len(x)), None, now)
            for i, model in enumerate(models, 1):
                before, now = now, nearest_rows(x, np.array(model))[0].astype(np.int32)
                moved = np.flatnonzero(now != before)
                yield changed(batch, i, moved, before[moved], now[moved])

    def changed(batch, step, rows, before, now):
        left = pa.nulls(len(rows), pa.int32()) if before is None else pa.array(before, pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), step, np.int32)), batch.column(id_col).take(pa.array(rows)), left, pa.array(now, pa.int32())],
                                          ["iteration", id_col, "from_cluster", "to_cluster"])

    return map_batches(points.select(id_col, "cluster_id", *feature_columns(d)), follow, f"iteration int, {id_col} {kind}, from_cluster int, to_cluster int")


def assignment_at(log: DataFrame, id_col: str, step: int) -> DataFrame:
    """The id and ``cluster_id`` of every point after ``step``, rebuilt from the log."""
    return log.where(F.col("iteration") <= step).groupBy(id_col).agg(F.max_by("to_cluster", "iteration").alias("cluster_id"))


def kmeans_switch_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of a partition-seeded run over the point lines, stored and read back: ``iteration, line_id, from_cluster, to_cluster``."""
    out = scratch_path(spark, "switch-log")
    points = persist_points(load_points(spark, table_path(tables_dir, "point_lines"), out, D, with_label=False).drop("fields"))
    try:
        fit = Fit("logged", partition_seeds(points, K, D, "line_id", SEED)[0], stop="max_shift")
        lloyd(points, [fit], D, max_iter=MAX_ITER)
        switches(random_partition(points, K, "line_id", SEED), "line_id", fit.history[:-1], D).write.parquet(f"{out}/log")
    finally:
        points.unpersist()
    return spark.read.parquet(f"{out}/log")
