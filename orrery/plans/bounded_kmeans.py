"""k-means that skips most distances: each point keeps bounds of its distances from one step to the next.

A point remembers an upper bound of the distance to its own centroid and a lower bound to all others. When centroids move, the
bounds give way by as much. While the upper one stays below the lower one, the point cannot have changed cluster, and no distance is
computed. Assignments, centroids and steps are the same as without bounds.
"""

from __future__ import annotations

import operator

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from orrery.operators.clustering import check_model_size, sample_seeds, shifts, sq_distances
from orrery.plans.clustering import K, MAX_ITER, SEED
from orrery.plans.kmeans import Fit, gathered, persist_points, point_blocks
from orrery.plans.vectors import D, current_valid_points
from orrery.session import checkpoint_dir
from orrery.sources.local import small_frame

MARGIN = 1e-9  # relative; covers the rounding of bounds
CHECKPOINT_STEPS = 10


def _first_bounds(d: int):
    def begin(block: bytes) -> tuple:
        x = np.frombuffer(block).reshape(-1, d)
        return x, np.zeros(len(x), np.int64), np.full(len(x), np.inf), np.zeros(len(x)), 0
    return begin


def _next_bounds(centroids: np.ndarray, moved: np.ndarray):
    """Per-block function of one step: ``moved`` is how far each centroid has gone since the bounds were set."""
    k = len(centroids)
    farthest = np.array([np.delete(moved, c).max(initial=0) for c in range(k)])  # of all centroids but one
    apart = np.sqrt(sq_distances(centroids, centroids)) + np.diag(np.full(k, np.inf))
    half = apart.min(axis=1) / 2  # nearer than this to its own centroid, a point is nearest to no other

    def step(state: tuple) -> tuple:
        x, best, upper, lower, _ = state
        upper, lower, best = upper + moved[best], lower - farthest[best], best.copy()
        unsure = np.flatnonzero(~(upper * (1 + MARGIN) < np.maximum(lower, half[best]) * (1 - MARGIN)))
        if known := bool(np.isfinite(upper).all()):  # a look at the own centroid settles many
            upper[unsure] = np.sqrt(((x[unsure] - centroids[best[unsure]]) ** 2).sum(axis=1))
        rest = unsure[~(upper[unsure] * (1 + MARGIN) < np.maximum(lower, half[best])[unsure] * (1 - MARGIN))]
        dist = sq_distances(x[rest], centroids)
        best[rest] = dist.argmin(axis=1)
        upper[rest] = np.sqrt(dist[np.arange(len(rest)), best[rest]])
        dist[np.arange(len(rest)), best[rest]] = np.inf
        lower[rest] = np.sqrt(dist.min(axis=1, initial=np.inf))
        return x, best, upper, lower, len(unsure) * known + len(rest) * k

    return step


def _block_totals(k: int):
    def add(state: tuple) -> np.ndarray:
        x, best, _, _, computed = state
        sums = np.column_stack([np.bincount(best, weights=column, minlength=k) for column in (None, *x.T)])
        return np.vstack([sums, np.full(sums.shape[1], computed)])
    return add


def bounded_lloyd(points: DataFrame, fit: Fit, max_iter: int = MAX_ITER) -> list[float]:
    """Run ``fit`` until its stop rule holds or ``max_iter`` steps have run; returns the share of distances skipped in each step.

    The bounds are stored on the executors beside the points, and every few steps in the shared checkpoint folder.
    """
    checkpoint_dir(points.sparkSession)
    k, d, skipped = fit.k, fit.d, []
    check_model_size(k * d)
    state = point_blocks(gathered(points, d), d).map(_first_bounds(d)).persist(StorageLevel.MEMORY_AND_DISK)
    moved = np.zeros(k)
    while not fit.converged and fit.steps < max_iter:
        before, state = state, state.map(_next_bounds(np.array(fit.centroids, float), moved)).persist(StorageLevel.MEMORY_AND_DISK)
        if fit.steps % CHECKPOINT_STEPS == CHECKPOINT_STEPS - 1:
            state.checkpoint()
        total = state.map(_block_totals(k)).treeAggregate(0, operator.add, operator.add)
        before.unpersist()
        size = total[:k, 0]
        new = np.where(size[:, None] > 0, total[:k, 1:] / np.maximum(size, 1)[:, None], fit.centroids)
        sq = shifts(fit.centroids, new.tolist())
        skipped.append(1 - float(total[k, 0]) / max(size.sum() * k, 1))
        moved, fit.centroids, fit.steps = np.sqrt(sq), new.tolist(), fit.steps + 1
        fit.history.append(fit.centroids)
        fit.converged = fit.rule_met(sq)
    state.unpersist()
    return skipped


def kmeans_skipped_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample-seeded k-means (k = 12) of the current valid vectors with distance bounds: ``step, skipped``, the share of point-to-centroid
    distances that each step did without."""
    points = persist_points(current_valid_points(spark, tables_dir, keep=()))
    try:
        skipped = bounded_lloyd(points, Fit("bounded", sample_seeds(points, K, D, "point_id", SEED)))
    finally:
        points.unpersist()
    return small_frame(spark, list(enumerate(skipped, 1)), "step int, skipped double")
