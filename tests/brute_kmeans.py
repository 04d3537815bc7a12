"""A plain NumPy k-means, written straight from the rules the jobs state, to check the Spark jobs against."""

import hashlib
import math

import numpy as np


def seeded_hash(i: int, seed: int = 42) -> int:
    return int(hashlib.md5(f"{seed}:{i}".encode()).hexdigest()[:8], 16)


def nearest(x: np.ndarray, c: np.ndarray):
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    best = d.argmin(axis=1)
    return best, d[np.arange(len(x)), best]


def step(x, c):
    best, _ = nearest(x, c)
    new = c.copy()
    sizes = np.bincount(best, minlength=len(c))
    for i in range(len(c)):
        if sizes[i]:
            new[i] = x[best == i].mean(axis=0)
    return new, best, sizes


def lloyd(x, seeds, stop="total_shift", tol=None, max_iter=100):
    """Returns (centroids, steps, converged, history of centroids, assignments per step)."""
    c = np.array(seeds, dtype=float)
    k, d = c.shape
    if tol is None:
        tol = 1e-6 if stop == "total_shift" else 0.01 * math.sqrt(k * d)
    history, assignments = [c], []
    for s in range(1, max_iter + 1):
        new, best, _ = step(x, c)
        sq = ((new - c) ** 2).sum(axis=1)
        history.append(new)
        assignments.append(best)
        c = new
        met = sq.sum() <= tol if stop == "total_shift" else math.sqrt(sq.max()) <= tol
        if met:
            return c, s, True, history, assignments
    return c, max_iter, False, history, assignments


def sample_seed_ids(ids, k, seed=42):
    return sorted(ids, key=lambda i: (seeded_hash(i, seed), i))[:k]
