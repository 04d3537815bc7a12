"""k-means building blocks: seeding, nearest-centroid assignment, per-cluster statistics and centroid shifts.

Points carry their coordinates as scalar columns ``_f0 .. _f{d-1}`` (see ``to_coordinates``). A model is a small
list of ``k`` centroids held by the Spark driver; it is shipped to every task, so assignment needs neither a join
nor a shuffle, and per-cluster sums are a partial-then-final aggregate producing ``k`` rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from orrery.functions.hashing import seeded_hash
from orrery.functions.vectors import feature_columns, sq_dist_to
from orrery.session import map_batches

Model = list[list[float]]

# Centroids travel to every task with the function that scores a batch; beyond this many numbers (8 bytes each)
# a model is refused, which bounds what each task receives.
MAX_MODEL_NUMBERS = 2_000_000


def nearest_rows(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centroid of every row of ``x`` and the squared distance to it.

    Distances are summed coordinate by coordinate, and ``argmin`` keeps the first minimum, so an exact tie goes
    to the lower cluster id.
    """
    dist = sq_distances(x, centroids)
    best = dist.argmin(axis=1)
    return best, dist[np.arange(len(x)), best]


def sq_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The squared distance of every row of ``x`` to every centroid, summed coordinate by coordinate."""
    dist = np.zeros((len(x), len(centroids)))
    for j in range(x.shape[1]):
        diff = x[:, j:j + 1] - centroids[None, :, j]
        dist += diff * diff
    return dist


def check_model_size(numbers: int) -> None:
    """Refuse models whose centroids would not fit comfortably in every task's memory."""
    if numbers > MAX_MODEL_NUMBERS:
        raise ValueError(f"{numbers} centroid values exceed the limit of {MAX_MODEL_NUMBERS} per pass")


def _assign_batches(centroids: np.ndarray, coord_names: list[str], valid_col: str | None):
    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in coord_names])
            x = x.astype(np.float64)
            if valid_col is None:
                best, dist = nearest_rows(x, centroids)
                ids, dists = pa.array(best.astype(np.int32)), pa.array(dist)
            else:
                valid = batch.column(valid_col).fill_null(False).to_numpy(zero_copy_only=False).astype(bool)
                best = np.zeros(len(x), dtype=np.int32)
                dist = np.zeros(len(x))
                if valid.any():
                    b, dv = nearest_rows(x[valid], centroids)
                    best[valid], dist[valid] = b, dv
                ids, dists = pa.array(best, mask=~valid), pa.array(dist, mask=~valid)
            yield pa.RecordBatch.from_arrays(list(batch.columns) + [ids, dists],
                                             names=list(batch.schema.names) + ["cluster_id", "sq_dist"])
    return run


def assign_clusters(points: DataFrame, centroids: Sequence[Sequence[float]], d: int | None = None,
                    valid_col: str | None = None) -> DataFrame:
    """Add ``cluster_id`` (nearest centroid, ties to the lower id) and ``sq_dist`` (its squared distance).

    The model travels to each task with the function (its size is checked); every task scores its own Arrow
    batches with NumPy, so the join is a map-only stage with no shuffle. With ``valid_col``, rows where that
    boolean column is not true get null ``cluster_id`` and ``sq_dist`` (their coordinates are not read).
    """
    d = d or len(centroids[0])
    model = np.asarray(centroids, dtype=np.float64)
    if model.ndim != 2 or model.shape[1] != d or len(model) == 0:
        raise ValueError(f"a model needs at least one centroid of {d} values")
    check_model_size(model.size)
    nullable = valid_col is not None
    schema = StructType(points.schema.fields + [StructField("cluster_id", IntegerType(), nullable),
                                                StructField("sq_dist", DoubleType(), nullable)])
    return map_batches(points, _assign_batches(model, feature_columns(d), valid_col), schema)


def random_partition(points: DataFrame, k: int, id_col: str, seed: int = 42) -> DataFrame:
    """Add ``cluster_id = h(id) mod k`` where ``h`` is the seeded md5 hash: a repeatable random partition."""
    return points.withColumn("cluster_id", F.pmod(seeded_hash(F.col(id_col), seed), F.lit(k)).cast("int"))


def sample_rows(points: DataFrame, k: int, id_col: str, seed: int = 42) -> DataFrame:
    """The ``k`` rows with the smallest seeded hash, ties to the smaller id, with ``cluster_id`` 0..k-1 in that
    order. Planned as a per-task top-k and one merge of ``k`` rows per task."""
    h = seeded_hash(F.col(id_col), seed)
    top = points.withColumn("_h", h).orderBy("_h", id_col).limit(k)
    ranked = top.withColumn("cluster_id", (F.row_number().over(Window.orderBy("_h", id_col)) - 1).cast("int"))
    return ranked.drop("_h")


def sample_seeds(points: DataFrame, k: int, d: int, id_col: str, seed: int = 42) -> Model:
    """Centroids of sample seeding, collected to the driver (``k`` rows)."""
    rows = sample_rows(points.select(id_col, *feature_columns(d)), k, id_col, seed).orderBy("cluster_id").collect()
    if len(rows) < k:
        raise ValueError(f"cannot draw {k} seeds from {len(rows)} points")
    return [[float(r[c]) for c in feature_columns(d)] for r in rows]


@dataclass
class ClusterStats:
    """Per-cluster sums of one assignment: sizes, coordinate sums, squared sums, assigned squared error and,
    when asked for, the sorted distinct non-null labels."""

    size: list[int]
    sums: list[list[float]]
    sq_sums: list[list[float]]
    sse: list[float]
    labels: list[list[str]] | None = None

    def means(self, previous: Model | None, on_empty: str = "keep") -> Model:
        """New centroids: each cluster's mean; an empty cluster keeps ``previous`` (``'keep'``), moves to the
        origin (``'zero'``, also when there is no previous model) or raises (``'error'``)."""
        out = []
        for i, n in enumerate(self.size):
            if n > 0:
                out.append([s / n for s in self.sums[i]])
            elif on_empty == "error":
                raise ValueError(f"cluster {i} has no points")
            elif on_empty == "zero" or previous is None:
                out.append([0.0] * len(self.sums[i]))
            else:
                out.append(list(previous[i]))
        return out

    def sse_to(self, centroids: Model) -> list[float]:
        """Squared error of each cluster's points to the given centroids, from the per-cluster sums."""
        out = []
        for i, n in enumerate(self.size):
            if n == 0:
                out.append(0.0)
                continue
            c = centroids[i]
            total = sum(q - 2.0 * c[j] * s + n * c[j] * c[j]
                        for j, (s, q) in enumerate(zip(self.sums[i], self.sq_sums[i])))
            out.append(max(total, 0.0))
        return out


def stats_columns(d: int, with_sq: bool = False, label_col: str | None = None) -> list[Column]:
    cols = [F.count(F.lit(1)).alias("_n"), F.sum("sq_dist").alias("_sse")]
    cols += [F.sum(c).alias(f"_s{j}") for j, c in enumerate(feature_columns(d))]
    if with_sq:
        cols += [F.sum(F.col(c) * F.col(c)).alias(f"_q{j}") for j, c in enumerate(feature_columns(d))]
    if label_col:
        cols.append(F.array_sort(F.collect_set(label_col)).alias("_labels"))
    return cols


def stats_from_rows(rows, k: int, d: int, with_sq: bool = False, with_labels: bool = False) -> ClusterStats:
    size, sums, sq, sse = [0] * k, [[0.0] * d for _ in range(k)], [[0.0] * d for _ in range(k)], [0.0] * k
    labels = [[] for _ in range(k)] if with_labels else None
    for r in rows:
        i = int(r["cluster_id"])
        size[i] = int(r["_n"])
        sse[i] = float(r["_sse"] or 0.0)
        sums[i] = [float(r[f"_s{j}"]) for j in range(d)]
        if with_sq:
            sq[i] = [float(r[f"_q{j}"]) for j in range(d)]
        if with_labels:
            labels[i] = list(r["_labels"] or [])
    return ClusterStats(size, sums, sq, sse, labels)


def cluster_stats(assigned: DataFrame, k: int, d: int, with_sq: bool = False,
                  label_col: str | None = None) -> ClusterStats:
    """Collect the ``k`` per-cluster rows of an assignment (the only data that reaches the driver)."""
    rows = assigned.groupBy("cluster_id").agg(*stats_columns(d, with_sq, label_col)).collect()
    return stats_from_rows(rows, k, d, with_sq, label_col is not None)


def shifts(old: Model, new: Model) -> list[float]:
    """Squared Euclidean movement of each centroid."""
    return [sum((a - b) * (a - b) for a, b in zip(o, n, strict=True)) for o, n in zip(old, new, strict=True)]


def max_shift_threshold(k: int, d: int, factor: float = 0.01) -> float:
    """The max-shift stop threshold ``factor * sqrt(k * d)``."""
    return factor * math.sqrt(k * d)


def centroid_shift(old: DataFrame, new: DataFrame, k: int, d: int, max_tol: float | None = None,
                   total_tol: float = 1e-6) -> DataFrame:
    """Join two models on ``cluster_id``: ``shift``, ``sq_shift`` and whether each stop rule holds.

    ``old`` and ``new`` carry ``cluster_id`` and ``centroid`` arrays. The flags are window-free global aggregates
    over ``k`` rows, joined back as a single-row broadcast.
    """
    max_tol = max_shift_threshold(k, d) if max_tol is None else max_tol
    o = old.select("cluster_id", F.col("centroid").alias("_old"))
    n = new.select("cluster_id", F.col("centroid").alias("_new"))
    sq = sq_dist_to([F.get(F.col("_old"), j) for j in range(d)], [F.get(F.col("_new"), j) for j in range(d)])
    moved = o.join(n, "cluster_id").select("cluster_id", sq.alias("sq_shift"))
    moved = moved.select("cluster_id", F.sqrt("sq_shift").alias("shift"), "sq_shift")
    everything = Window.partitionBy()
    return moved.select("cluster_id", "shift", "sq_shift",
                        (F.max("shift").over(everything) <= F.lit(max_tol)).alias("max_rule_met"),
                        (F.sum("sq_shift").over(everything) <= F.lit(total_tol)).alias("total_rule_met"))
