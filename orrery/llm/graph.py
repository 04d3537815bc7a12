"""Linking rows that share a bucket, and finding the components that links form.

Both work on any number of rows: a bucket is dealt out in blocks of bounded size, and components are found by joins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.session import checkpoint_dir

BLOCK_ROWS = 4096
SMALL = 16


def keep(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared checkpoint folder, so that a lost executor costs no recomputation."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def deal_buckets(members: DataFrame, block_rows: int = BLOCK_ROWS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Deal buckets to groups of at most about ``2 * block_rows`` rows in which every two members of a bucket meet.

    ``members`` has the columns ``bucket`` and ``id``. Buckets of one row are left out. A larger bucket is cut into
    blocks, and each pair of blocks (and each block by itself) is one group. Returns ``id``, ``bucket`` (a long that
    names the group), ``half`` (0, or 1 for the rows of the second block of a pair) and the columns ``carry``.
    """
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block_rows).cast("int")
    dealt = (members.join(sizes, "bucket")
             .withColumn("blocks", blocks)
             .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .select("id", "bucket", "own", *carry, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")))
    return dealt.select(
        "id", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"),
        (F.col("own") > F.col("other")).cast("int").alias("half"), *carry)


def whole_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``bucket`` into tables that never cut a bucket."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        buckets = batch.column("bucket").to_numpy()
        cut = int(np.searchsorted(buckets, buckets[-1]))
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def linked_rows(bucket: np.ndarray, near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of row numbers that ``near`` accepts, enough to connect all rows that accepted pairs of a bucket connect.

    Small buckets compare every pair. In a larger one a row that is already linked starts no comparisons unless it
    lies outside the largest component, so a dense bucket of ``n`` rows gives about ``n`` pairs, not ``n * n``.
    """
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    sizes = np.diff(np.r_[starts, len(bucket)])
    size, place = np.repeat(sizes, sizes), np.arange(len(bucket)) - np.repeat(starts, sizes)
    left, right = [], []
    rows, shift = np.flatnonzero(size <= SMALL), 1
    while len(rows := rows[place[rows] + shift < size[rows]]):
        ok = near(rows, rows + shift)
        left.append(rows[ok])
        right.append(rows[ok] + shift)
        shift += 1
    for start, n in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
        for one, others in _spanning(int(start), int(n), near):
            left.append(np.full(len(others), one))
            right.append(others)
    none = np.empty(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _spanning(start: int, n: int, near) -> Iterator[tuple[int, np.ndarray]]:
    rows, group = np.arange(start, start + n), np.full(n, -1)

    def join(i: int, against: np.ndarray) -> np.ndarray:
        hits = against[near(np.full(len(against), start + i), rows[against])]
        hits = hits[hits != i]
        met = np.unique(group[np.r_[hits, i]])
        group[np.isin(group, met[met >= 0])] = i
        group[hits] = group[i] = i
        return rows[hits]

    leaders = np.zeros(n, bool)
    for i in range(n):
        if group[i] < 0:
            leaders[i] = True
            yield start + i, join(i, np.arange(n))
    names, counts = np.unique(group, return_counts=True)
    for i in np.flatnonzero(~leaders & (group != names[counts.argmax()])):
        if len(found := join(i, np.flatnonzero(group != group[i]))):
            yield start + i, found


def with_group_row(rows: DataFrame, groups: DataFrame, key: str, share: int = 1000) -> DataFrame:
    """``rows`` with the one row that ``groups`` holds for each ``key``; its column ``n`` tells how many rows have that key.

    Keys of more than one in ``share`` of all rows are fewer than ``share``, so their rows of ``groups`` go to every task, and no
    task gets all rows of a large group. The other keys are joined by a shuffle.
    """
    groups = keep(groups)
    total = groups.agg(F.sum("n")).first()[0] or 0
    hot = F.broadcast(groups.where(F.col("n") * share > total))
    rest = rows.join(hot.select(key), key, "left_anti").join(groups.where(F.col("n") * share <= total), key)
    return rows.join(hot, key).unionByName(rest)


def components(links: DataFrame) -> DataFrame:
    """The connected components of ``links`` (longs ``a`` and ``b``): ``id`` and ``component``, its smallest id.

    Each pass hangs the larger neighbours of every id on its smallest neighbour, then the smaller ones, until each id
    hangs directly on the smallest of its component. The passes grow with the logarithm of the longest path.
    """
    tree = keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = tree.union(tree.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("top"), F.count(F.lit(1)).alias("n"))
        large = keep(with_group_row(both.where("b > a"), least, "a").select(F.col("b").alias("a"), F.col("top").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("top"), F.count(F.lit(1)).alias("n"))
        small = with_group_row(large, least, "a").where("b <> top").select(F.col("b").alias("a"), F.col("top").alias("b"))
        tree = keep(small.union(least.select("a", "top")).distinct())
        now = tuple(tree.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    return tree.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        tree.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
