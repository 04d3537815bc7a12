"""Exact nearest centroids for models of any size: no task, and not the Spark driver, ever holds the whole model.

Centroids are grouped around pivots, which are centroids themselves. A point first searches the cell of its nearest pivot. The
distance found there, with the triangle inequality, rules out every cell that lies too far away. Neighbouring cells form regions of
bounded size, and a point visits each region with a cell that is left once. In a region, matrix products in single precision rule
out most centroids; the others are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.functions.hashing import seeded_hash
from orrery.operators.clustering import check_model_size
from orrery.session import checkpoint_dir, map_batches

MOST_PIVOTS = 2048  # known to every task
PART_ROWS = 65_536  # centroids that one task holds at a time, about
VISITS = 100_000  # points that search the same centroids in one task, about
BLOCK = 64  # centroids that are ruled out together


class NearestSearch:
    """Exact nearest rows of a table of centroids.

    Squared distances are first estimated by matrix products in single precision. Only blocks of centroids whose estimate comes
    within its rounding error of the least one are compared in double precision, summed coordinate by coordinate.
    """

    def __init__(self, centroids: np.ndarray):
        n, d = centroids.shape
        self.blocks = centroids[np.minimum(np.arange(-(-n // BLOCK) * BLOCK), n - 1)].reshape(-1, BLOCK, d)  # the last row fills up
        self.last = n - 1
        with np.errstate(all="ignore"):  # beyond single precision nothing is ruled out
            self.middle = centroids.mean(axis=0)
            near = self.blocks.reshape(-1, d) - self.middle
            squares = (near * near).sum(axis=1)
            self.longest = np.sqrt(squares.max())
            self.table = np.column_stack([-2 * near, squares]).astype(np.float32)

    def _open_blocks(self, x: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        with np.errstate(all="ignore"):
            near = x - self.middle
            squares = (near * near).sum(axis=1)
            size = (np.sqrt(squares) + self.longest) ** 2
            error = np.where(size < 1e37, (x.shape[1] + 8) * 2.0 ** -23 * size + 1e-35, np.inf)
            side = np.column_stack([near, np.ones(len(x))]).astype(np.float32).T
            least = np.empty((len(self.blocks), len(x)), np.float32)
            estimates = np.empty((8 * BLOCK, len(x)), np.float32)
            for at in range(0, len(self.blocks), 8):
                rows = self.table[at * BLOCK:(at + 8) * BLOCK]
                some = np.matmul(rows, side, out=estimates[:len(rows)])
                some.reshape(-1, BLOCK, len(x)).min(axis=1, out=least[at:at + 8])
            return np.nonzero(~(least > np.minimum(least.min(axis=0), known - squares) + 2 * error).T)

    def find(self, x: np.ndarray, known: np.ndarray | float = np.inf) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``row, best, sq_dist``: the nearest centroid of the rows of ``x``, the first of equally near ones. Rows for which
        none can be as near as the squared distance ``known`` may be left out."""
        row, block = self._open_blocks(x, known)
        best, sq_dist = np.empty(len(row), np.int64), np.empty(len(row))
        for at in range(0, len(row), 256):
            points, centroids = x[row[at:at + 256]], self.blocks[block[at:at + 256]]
            dist = np.zeros(centroids.shape[:2])
            for j in range(x.shape[1]):
                diff = points[:, j:j + 1] - centroids[:, :, j]
                dist += diff * diff
            first = dist.argmin(axis=1)
            best[at:at + 256] = np.minimum(block[at:at + 256] * BLOCK + first, self.last)
            sq_dist[at:at + 256] = dist[np.arange(len(dist)), first]
        order = np.lexsort((best, sq_dist, row))
        order = order[np.r_[True, np.diff(row[order]) > 0]] if len(order) else order
        return row[order], best[order], sq_dist[order]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _home_cells(pivots: np.ndarray) -> Callable:
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NearestSearch(pivots)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                some = batch.slice(at, 1024)
                _, cell, sq_dist = search.find(_matrix(some))
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(cell.astype(np.int32)), pa.array(np.sqrt(sq_dist))], [*some.schema.names, "cell", "reach"])
    return find


def _regions(pivots: np.ndarray, sizes: np.ndarray, most_rows: int) -> np.ndarray:
    """The region of every cell. Cells are halved along their widest coordinate until a region has ``most_rows`` centroids or one cell."""
    region, count, todo = np.zeros(len(pivots), int), 0, [np.arange(len(pivots))]
    while todo:
        cells = todo.pop()
        if len(cells) > 1 and sizes[cells].sum() > most_rows:
            cells = cells[pivots[cells, pivots[cells].std(axis=0).argmax()].argsort(kind="stable")]
            before = np.cumsum(sizes[cells])
            cut = min(max(int(np.searchsorted(before, before[-1] / 2)), 1), len(cells) - 1)
            todo += [cells[:cut], cells[cut:]]
        else:
            region[cells], count = count, count + 1
    return region


def _open_regions(pivots: np.ndarray, radius: np.ndarray, region: np.ndarray) -> Callable:
    """The regions with a cell, other than the home cell, that may hold a centroid as near as the one found there."""
    order = np.argsort(region, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(region[order]) > 0])

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                some = batch.slice(at, 1024)
                x, home = _matrix(some), some.column("cell").to_numpy()
                dist = np.sqrt(sum((x[:, j:j + 1] - pivots[None, :, j]) ** 2 for j in range(x.shape[1])))
                found = np.sqrt(some.column("sq_dist").to_numpy())
                near = dist - radius <= found[:, None] + 1e-9 * (dist + radius)  # the margin covers rounding
                near[np.arange(len(x)), home] = False
                row, group = np.nonzero(np.logical_or.reduceat(near[:, order], starts, axis=1))
                groups = pa.ListArray.from_arrays(np.searchsorted(row, np.arange(len(x) + 1)).astype(np.int32), pa.array(group.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([some.column("id"), some.column("x"), some.column("sq_dist"), groups], ["id", "x", "known", "cells"])
    return find


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by group, a group's centroids before its points: the nearest centroid of its group for every point, unless it is
    farther than the distance known already."""
    group, held, ids, search = None, [], None, None
    for batch in batches:
        groups, is_point = batch.column("group").to_numpy(), batch.column("is_point").to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.r_[True, (groups[1:] != groups[:-1]) | (is_point[1:] != is_point[:-1])]) if len(groups) else []
        for start, end in zip(starts, [*starts[1:], len(groups)]):
            run = batch.slice(start, end - start)
            if groups[start] != group:
                group, held, search = groups[start], [], None
            if not is_point[start]:
                held.append(run)
                continue
            if search is None and held:
                search, ids = NearestSearch(np.concatenate([_matrix(b) for b in held])), np.concatenate([b.column("id").to_numpy() for b in held])
                held = []
            if search:
                for at in range(0, run.num_rows, 1024):
                    some = run.slice(at, 1024)
                    row, best, sq_dist = search.find(_matrix(some), some.column("known").to_numpy())
                    yield pa.RecordBatch.from_arrays([some.column("id").take(pa.array(row)), pa.array(ids[best]), pa.array(sq_dist)], ["id", "centroid_id", "sq_dist"])


def nearest_of_many(points: DataFrame, model: DataFrame, most_pivots: int = MOST_PIVOTS, part_rows: int = PART_ROWS, visits: int = VISITS) -> DataFrame:
    """The exact nearest centroid of every point: ``id``, ``centroid_id``, ``sq_dist``. Ties go to the smaller id.

    ``points`` and ``model`` have a unique long ``id`` and the coordinates ``x``, an array of finite doubles, as long in every row.
    Without centroids both results are null. Equal centroids but the first can never win and are dropped. Large cells are cut into
    parts, and the visitors of a popular cell are spread over several tasks, each with a copy of its centroids.
    """
    spark = points.sparkSession
    checkpoint_dir(spark)
    model = model.groupBy("x").agg(F.min("id").alias("id")).select("id", "x").checkpoint()
    n = model.count()
    if not n:
        return points.select("id", F.lit(None).cast("long").alias("centroid_id"), F.lit(None).cast("double").alias("sq_dist"))
    some = model.orderBy(seeded_hash("id"), "id").limit(min(math.isqrt(n - 1) + 1, most_pivots)).collect()
    pivots = np.array([row["x"] for row in some], float)
    check_model_size(pivots.size)
    model = map_batches(model, _home_cells(pivots), "id long, x array<double>, cell int, reach double").checkpoint()
    found = {row["cell"]: row for row in model.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("reach").alias("reach")).collect()}
    radius = np.array([found[c]["reach"] if c in found else -np.inf for c in range(len(pivots))])
    sizes = np.array([found[c]["n"] if c in found else 0 for c in range(len(pivots))])
    region = _regions(pivots, sizes, part_rows)
    number = lambda numbers, cell: F.get(F.lit([int(i) for i in numbers]), cell)

    def visit(visitors: DataFrame, model: DataFrame, sizes: np.ndarray) -> DataFrame:
        """The nearest centroid of each visitor (``id``, ``x``, ``known``, ``cells``) within each of its cells."""
        visitors = visitors.checkpoint().withColumn("cell", F.explode("cells"))
        found = {row["cell"]: row["count"] for row in visitors.groupBy("cell").count().collect()}  # one row a pivot at most
        parts = -(-sizes // part_rows)
        copies = [-(-found.get(c, 0) // visits) for c in range(len(sizes))]
        every = lambda numbers: F.explode(F.filter(F.sequence(F.lit(0), number(numbers, F.col("cell"))), lambda i: i < number(numbers, F.col("cell"))))
        one = lambda numbers: F.pmod(F.xxhash64("id"), F.greatest(number(numbers, F.col("cell")), F.lit(1))).cast("int")
        both = (model.select("id", "x", F.lit(None).cast("double").alias("known"), "cell", F.lit(False).alias("is_point"), one(parts).alias("part"), every(copies).alias("copy"))
                .union(visitors.select("id", "x", "known", "cell", F.lit(True).alias("is_point"), every(parts).alias("part"), one(copies).alias("copy"))))
        grouped = both.select(F.xxhash64("cell", "part", "copy").alias("group"), "is_point", "id", "x", "known")
        return map_batches(grouped.repartition("group").sortWithinPartitions("group", "is_point", "id"), _search, "id long, centroid_id long, sq_dist double")

    best = F.min(F.struct("sq_dist", "centroid_id")).alias("best")
    at_home = map_batches(points.select("id", "x"), _home_cells(pivots), "id long, x array<double>, cell int, reach double").checkpoint()
    homes = at_home.select("id", "x", F.lit(float("inf")).alias("known"), F.array("cell").alias("cells"))
    first = visit(homes, model, sizes).groupBy("id").agg(best).select("id", "best.*").checkpoint()
    others = map_batches(at_home.join(first, "id").select("id", "x", "cell", "sq_dist"), _open_regions(pivots, radius, region),
                         "id long, x array<double>, known double, cells array<int>")
    again = visit(others, model.withColumn("cell", number(region, F.col("cell"))), np.bincount(region, sizes).astype(int))
    return first.unionByName(again).groupBy("id").agg(best).select("id", "best.centroid_id", "best.sq_dist")
