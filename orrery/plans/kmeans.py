"""The k-means loop (Lloyd's algorithm) with a choice of seeding and stop rule, for one or many fits at once.

Each step is one Spark job over the persisted points: every task assigns its points to the nearest centroid
and adds them up per cluster, executors merge these sums, and only ``k * d`` sums per fit reach the driver,
which applies the stop rule. Points never leave the executors.

Several fits over the same points (different ``k`` or different seeds) share each pass, evaluated side by side.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions.vectors import feature_columns
from orrery.operators.clustering import (ClusterStats, Model, check_model_size, max_shift_threshold, nearest_rows,
                                         shifts)
from orrery.session import checkpoint_dir, map_batches
from orrery.sources.local import small_frame

STOP_RULES = ("total_shift", "max_shift")
DEFAULT_TOTAL_TOL = 1e-6
PART_BYTES = 128 << 20


@dataclass
class StepTrace:
    step: int
    total_sq_shift: float
    max_shift: float
    sse: float
    empty: int
    sizes: list[int]


@dataclass
class Fit:
    """State of one k-means run: current centroids, history of centroids per step (step 0 = seeds), traces."""

    key: Hashable
    centroids: Model
    stop: str = "total_shift"
    tol: float | None = None
    steps: int = 0
    converged: bool = False
    history: list[Model] = field(default_factory=list)
    trace: list[StepTrace] = field(default_factory=list)
    step_stats: list[ClusterStats] = field(default_factory=list)

    def __post_init__(self):
        if self.stop not in STOP_RULES:
            raise ValueError(f"stop must be one of {STOP_RULES}")
        if not self.history:
            self.history = [[list(c) for c in self.centroids]]

    @property
    def k(self) -> int:
        return len(self.centroids)

    @property
    def d(self) -> int:
        return len(self.centroids[0])

    def threshold(self) -> float:
        if self.tol is not None:
            return self.tol
        return DEFAULT_TOTAL_TOL if self.stop == "total_shift" else max_shift_threshold(self.k, self.d)

    def rule_met(self, sq: list[float]) -> bool:
        if self.stop == "total_shift":
            return sum(sq) <= self.threshold()
        return max(math.sqrt(x) for x in sq) <= self.threshold()


def persist_points(points: DataFrame, durable: bool | None = None) -> DataFrame:
    """Keep the point table for the loop.

    The table is written once to the shared checkpoint folder (cutting its lineage, so a lost executor re-reads
    files instead of re-running the de-duplication) and then cached in memory with spill to disk.
    """
    spark = points.sparkSession
    if durable is None:
        durable = True
    if durable:
        checkpoint_dir(spark)
        points = points.checkpoint(eager=True)
    return points.persist(StorageLevel.MEMORY_AND_DISK)


def gathered(points: DataFrame, d: int) -> DataFrame:
    """``points`` without partitions that are too small to be worth a task in every step.

    What is left are at least as many as the cluster has cores, and more where a partition would exceed ``PART_BYTES``.
    """
    needed = math.ceil(points.count() * d * 8 / PART_BYTES)
    return points.coalesce(max(needed, points.sparkSession.sparkContext.defaultParallelism))


def point_blocks(points: DataFrame, d: int) -> RDD:
    """The coordinates of ``points`` as matrices of 64-bit numbers, one for each Arrow batch, for passes that repeat many times."""
    def pack(batches):
        for batch in batches:
            x = np.column_stack([batch.column(j).to_numpy(zero_copy_only=False) for j in range(d)]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary())], ["block"])

    return map_batches(points.select(*feature_columns(d)), pack, "block binary").rdd.map(lambda row: bytes(row["block"]))


def _block_sums(models: list[np.ndarray], d: int, with_sq: bool):
    """Per-task function of one k-means pass: a line for every cluster of every fit, with its number of points, their squared error,
    their coordinate sums and, if wanted, the sums of squares.

    Nearest centroids come from ``nearest_rows``, the same kernel that ``assign_clusters`` uses, so a fit and a
    later scoring with its model agree exactly.
    """
    def add(blocks):
        total = np.zeros((sum(map(len, models)), 2 + d * (1 + with_sq)))
        for block in blocks:
            x = np.frombuffer(block).reshape(-1, d)
            at = 0
            for centroids in models:
                k = len(centroids)
                best, dist = nearest_rows(x, centroids)
                columns = [None, dist, *x.T, *((x * x).T if with_sq else ())]
                total[at:at + k] += np.column_stack([np.bincount(best, weights=c, minlength=k) for c in columns])
                at += k
        yield total
    return add


def pass_stats(blocks: RDD, fits: Sequence[Fit], d: int, with_sq: bool = False) -> list[ClusterStats]:
    """One Spark job: per-cluster statistics of every fit's assignment against its current centroids.

    Each task adds up its own points, executors add up the tasks' sums along a tree, and one line for each cluster reaches the
    driver. A pass has no query plan, which would take longer to make than most passes take to run.
    """
    check_model_size(sum(f.k * f.d for f in fits))
    add = _block_sums([np.asarray(f.centroids, dtype=np.float64) for f in fits], d, with_sq)
    nothing = np.zeros((sum(f.k for f in fits), 2 + d * (1 + with_sq)))  # also the sums of a table without partitions
    total = blocks.mapPartitions(add).treeAggregate(nothing, operator.add, operator.add)
    stats, at = [], 0
    for f in fits:
        lines = total[at:at + f.k]
        squares = lines[:, 2 + d:] if with_sq else np.zeros((f.k, d))
        stats.append(ClusterStats(lines[:, 0].astype(int).tolist(), lines[:, 2:2 + d].tolist(), squares.tolist(), lines[:, 1].tolist()))
        at += f.k
    return stats


def lloyd(points: DataFrame, fits: Sequence[Fit], d: int, max_iter: int = 100, on_empty: str = "keep",
          with_sq: bool = False) -> list[Fit]:
    """Run every fit until its stop rule holds or ``max_iter`` steps have run; converged fits stop taking part.

    Step ``i`` assigns points to the step ``i-1`` centroids and moves each centroid to the mean of its points.
    ``fit.step_stats[i-1]`` keeps the statistics of step ``i``'s assignment.
    """
    active = list(fits) if max_iter > 0 else []
    blocks = point_blocks(gathered(points, d), d).persist(StorageLevel.MEMORY_AND_DISK)
    step = 0
    while active and step < max_iter:
        step += 1
        stats = pass_stats(blocks, active, d, with_sq)
        for f, st in zip(active, stats):
            new = st.means(f.centroids, on_empty)
            sq = shifts(f.centroids, new)
            f.trace.append(StepTrace(step, sum(sq), math.sqrt(max(sq)), sum(st.sse),
                                     sum(1 for n in st.size if n == 0), list(st.size)))
            f.step_stats.append(st)
            f.centroids = new
            f.history.append([list(c) for c in new])
            f.steps = step
            f.converged = f.rule_met(sq)
        active = [f for f in active if not f.converged]
    blocks.unpersist()
    return list(fits)


def final_stats(points: DataFrame, fits: Sequence[Fit], d: int, with_sq: bool = False) -> list[ClusterStats]:
    """Sizes and squared error of the points nearest each fit's final centroids (one more pass)."""
    return pass_stats(point_blocks(points, d), fits, d, with_sq)


def model_frame(spark: SparkSession, centroids: Model, extra: dict[str, Sequence] | None = None,
                extra_types: dict[str, str] | None = None) -> DataFrame:
    """A ``cluster_id, centroid, *extra`` DataFrame of a fitted model (``k`` rows built on the driver)."""
    extra = extra or {}
    extra_types = extra_types or {}
    names = list(extra)
    rows = [tuple([i, [float(x) for x in c]] + [extra[n][i] for n in names]) for i, c in enumerate(centroids)]
    schema = ", ".join(["cluster_id int", "centroid array<double>"] + [f"{n} {extra_types[n]}" for n in names])
    return small_frame(spark, rows, schema)


def fit_auto(points: DataFrame, k: int, d: int, seed: int = 42, max_iter: int = 300) -> Fit:
    """k-means with spread-out seeding: MLlib's k-means|| seeding and steps, then Lloyd steps from its centres
    until the centroids stop moving (at most ``max_iter`` steps in all).

    The closing steps make the result a fixed point: every centroid is the mean of the points nearest to it, but
    for the last digits, which vary with the order in which tasks' sums are added. ``steps`` counts MLlib's steps plus ours.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vectors = points.select(array_to_vector(F.array(*[F.col(c) for c in feature_columns(d)])).alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, initMode="k-means||", featuresCol="features").fit(vectors)
    centres = [[float(x) for x in c] for c in model.clusterCenters()]
    if len(centres) < k:
        raise ValueError(f"spread-out seeding found only {len(centres)} distinct centres for k = {k}")
    mllib_steps = int(model.summary.numIter)
    fit = Fit("auto", centres, stop="total_shift", tol=1e-24 * max(1.0, sum(x * x for c in centres for x in c)))
    lloyd(points, [fit], d, max_iter=max(max_iter - mllib_steps, 1))
    fit.steps += mllib_steps
    return fit
