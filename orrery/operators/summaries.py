"""Small weighted summaries of large point sets, good enough to cluster from.

A summary holds a bounded number of the points themselves. Half of a point's chance to be chosen is the same for all, the other half
grows with its squared distance from the mean, so outlying groups are not missed. Weights make up for the points left out: sums over a
summary, such as the squared error of any centroids, match those over all points on average.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orrery.functions.hashing import seeded_hash
from orrery.operators.clustering import nearest_rows
from orrery.session import ship_package

SUMMARY_ROWS = 5000


def summarise(points: DataFrame, group: str, d: int, most_rows: int = SUMMARY_ROWS, seed: int = 42) -> DataFrame:
    """A summary of each group's points: ``group``, ``x`` and ``weight``, at most ``most_rows`` rows for a group of any size.

    ``points`` has the group, an ``id`` and the coordinates ``x``. A group that is no larger is kept as it is, with weights of one.
    Choices depend on the ids alone, so they are the same on every run. Tasks send only their own best candidates.
    """
    totals = points.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.array(*[F.avg(F.get("x", j)) for j in range(d)]).alias("mean"),
                                       *[F.var_pop(F.get("x", j)).alias(f"_v{j}") for j in range(d)])
    totals = totals.select(group, "n", "mean", sum(F.col(f"_v{j}") for j in range(d)).alias("spread"))
    away = F.aggregate(F.zip_with("x", "mean", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v)
    share = (1 + F.when(F.col("spread") > 0, away / F.col("spread")).otherwise(1.0)) / (2 * F.col("n"))
    luck = (seeded_hash("id", seed) + 0.5) / 2.0**32
    ranked = (points.join(totals, group).select(group, "id", "x", share.alias("share")).withColumn("priority", F.col("share") / luck)
              .withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(F.desc("priority"), "id", "x"))).where(F.col("rank") <= most_rows + 1))
    bar = F.max(F.when(F.col("rank") == most_rows + 1, F.col("priority"))).over(Window.partitionBy(group))  # the first one left out
    weighted = ranked.withColumn("bar", bar).where(F.col("rank") <= most_rows)
    return weighted.select(group, "x", F.greatest(F.lit(1.0), F.coalesce(F.col("bar") / F.col("share"), F.lit(1.0))).alias("weight"))


def weighted_kmeans(x: np.ndarray, weight: np.ndarray, centroids: np.ndarray, most_steps: int = 1000) -> np.ndarray:
    """Move each centroid to the weighted mean of the points nearest to it until none moves; an empty cluster keeps its centroid."""
    for _ in range(most_steps):
        best = nearest_rows(x, centroids)[0]
        total = np.bincount(best, weight, minlength=len(centroids))
        sums = np.column_stack([np.bincount(best, weight * column, minlength=len(centroids)) for column in x.T])
        moved = np.where(total[:, None] > 0, sums / np.maximum(total, 1e-300)[:, None], centroids)
        if (moved == centroids).all():
            break
        centroids = moved
    return centroids


def cluster_summaries(summaries: DataFrame, period: str, start: Sequence[Sequence[float]]) -> DataFrame:
    """k-means of each ``period`` of ``summaries`` from the centroids ``start``: the period, ``cluster_id`` and ``centroid``.

    A period's summaries are of bounded size each, so one task fits a period in memory, and periods are fitted side by side.
    """
    ship_package(summaries.sparkSession)
    return summaries.select(period, "x", "weight").groupBy(period).applyInArrow(
        _fit(period, np.array(start, float)), f"{period} {summaries.schema[period].dataType.simpleString()}, cluster_id int, centroid array<double>")


def _fit(period: str, start: np.ndarray) -> Callable:
    def fit(rows: pa.Table) -> pa.Table:
        x = rows["x"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        found = weighted_kmeans(x, rows["weight"].to_numpy(), start)
        return pa.table({period: pa.array([rows[period][0].as_py()] * len(found), rows.schema.field(period).type),
                         "cluster_id": pa.array(range(len(found)), pa.int32()), "centroid": pa.array(found.tolist(), pa.list_(pa.float64()))})
    return fit
