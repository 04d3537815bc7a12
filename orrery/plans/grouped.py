"""One k-means fit for every group of a table, for any number of groups of any size.

Models stay in a table of their own, ``k`` rows per group. Each step brings a group's points and its model together by key.
Large groups are cut into parts of bounded size first, so neither a huge group nor a huge number of groups ends up in one
task or with the Spark driver, which only asks whether any group still moves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orrery.functions.hashing import seeded_hash
from orrery.functions.vectors import feature_columns
from orrery.operators.clustering import nearest_rows
from orrery.plans.kmeans import DEFAULT_TOTAL_TOL
from orrery.session import checkpoint_dir, ship_package

PART_ROWS = 100_000  # points that one task takes at a time


def _part_sums(d: int):
    """Sums of one part's points by nearest centroid. A part whose group has no model here gives no rows."""
    schema = pa.schema([("part_of", pa.string()), ("cluster_id", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.float64()))])

    def run(points: pa.Table, model: pa.Table) -> pa.Table:
        if points.num_rows == 0 or model.num_rows == 0:
            return schema.empty_table()
        order = np.argsort(model["cluster_id"].to_numpy())
        centroids = np.array(model["centroid"].to_pylist(), dtype=float)[order]
        x = np.column_stack([points[c].to_numpy() for c in feature_columns(d)])
        best, _ = nearest_rows(x, centroids)
        n = np.bincount(best, minlength=len(centroids))
        sums = np.column_stack([np.bincount(best, weights=x[:, j], minlength=len(centroids)) for j in range(d)])
        return pa.Table.from_pydict({"part_of": [model["part_of"][0].as_py()] * len(n), "cluster_id": range(len(n)),
                                     "n": n, "sums": sums.tolist()}, schema=schema)
    return run


def fit_groups(points: DataFrame, group_col: str, id_col: str, k: int, d: int, seed: int = 42, max_iter: int = 100,
               tol: float = DEFAULT_TOTAL_TOL, part_rows: int = PART_ROWS) -> DataFrame:
    """Sample-seeded k-means of each group: ``group, cluster_id, centroid, size, steps``.

    A group's seeds are its ``k`` points with the smallest seeded hash. It stops after the first step in which its centroids'
    summed squared movement is at most ``tol``. Groups of fewer than ``k`` points, and points without a group, have no rows.
    """
    spark = points.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    coords = feature_columns(d)
    points = points.withColumnRenamed(group_col, "part_of")
    parts = (points.groupBy("part_of").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
             .select("part_of", F.ceil(F.col("n") / part_rows).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64(id_col), F.col("parts")).cast("int").alias("part")
    rows = (points.join(parts, "part_of").select("part_of", part, "parts", id_col, *coords)
            .repartition("part_of", "part").sortWithinPartitions("part_of", "part").persist(StorageLevel.MEMORY_AND_DISK))

    def sums(models: DataFrame) -> DataFrame:
        spread = models.select("part_of", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "cluster_id", "centroid")
        found = (rows.select("part_of", "part", *coords).groupBy("part_of", "part").cogroup(spread.groupBy("part_of", "part"))
                 .applyInArrow(_part_sums(d), "part_of string, cluster_id int, n bigint, sums array<double>"))
        return found.groupBy("part_of", "cluster_id").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", j)) for j in range(d)]).alias("sums"))

    place = F.row_number().over(Window.partitionBy("part_of").orderBy(seeded_hash(id_col, seed), id_col))
    models = (rows.withColumn("place", place).where(F.col("place") <= k)
              .select("part_of", (F.col("place") - 1).alias("cluster_id"), F.array(*coords).alias("centroid"), "parts",
                      F.lit(0).alias("steps"), F.lit(True).alias("moving")).checkpoint())
    mean = F.when(F.col("n") > 0, F.transform("sums", lambda s: s / F.col("n"))).otherwise(F.col("centroid"))
    moved = F.aggregate(F.zip_with("centroid", "mean", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)
    whole_group = Window.partitionBy("part_of")
    # Sums are merged with the models by a shuffle: broadcast joins would collect them with the Spark driver in every step.
    try:
        for _ in range(max_iter):
            active = models.where("moving")
            if active.isEmpty():
                break
            stepped = active.join(sums(active).hint("merge"), ["part_of", "cluster_id"], "left").withColumn("mean", mean).select(
                "part_of", "cluster_id", F.col("mean").alias("centroid"), "parts", (F.col("steps") + 1).alias("steps"),
                (F.sum(moved).over(whole_group) > tol).alias("moving"))
            models = stepped.union(models.where("NOT moving")).checkpoint()
        fitted = models.join(sums(models).hint("merge"), ["part_of", "cluster_id"], "left").select(
            F.col("part_of").alias(group_col), "cluster_id", "centroid", F.coalesce("n", F.lit(0)).cast("bigint").alias("size"), "steps")
        return fitted.checkpoint()
    finally:
        rows.unpersist()
