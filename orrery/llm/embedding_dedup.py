"""Near duplicates among embeddings: Euclidean p-stable hashing finds candidates, exact cosines confirm them.

A vector of length one is projected on random normal directions, shifted, and cut into cells of fixed width; the cells
of several directions together name a bucket. Close vectors share a bucket in at least one of several tables with high
probability, far ones rarely. The directions per table grow with the logarithm of the number of vectors, so chance
meetings stay in proportion to it, and the number of tables follows from the wanted recall.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.llm.graph import components, deal_buckets, keep, linked_rows, whole_buckets, with_group_row
from orrery.session import map_batches

CELL_WIDTH = 1.5


def same_cell(distance: float, width: float = CELL_WIDTH) -> float:
    """The probability that two points at this distance fall in the same cell of one random direction."""
    t = width / distance
    return math.erf(t / math.sqrt(2)) - math.sqrt(2 / math.pi) / t * (1 - math.exp(-t * t / 2))


def table_sizes(rows: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """Directions per table and number of tables, for pairs that are only just near enough."""
    directions = max(4, math.ceil(math.log(max(rows, 2)) / -math.log(same_cell(math.sqrt(2)))))
    hit = same_cell(math.sqrt(2 - 2 * min_cosine)) ** directions
    return directions, math.ceil(math.log(1 - recall) / math.log(1 - hit))


def _matrices(column: pa.ChunkedArray | pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of a list column by their dimension: row numbers, and a matrix of normalised rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        x = values[np.repeat(sizes == size, sizes)].reshape(len(rows), size)
        x = x / np.abs(x).max(axis=1, keepdims=True)
        yield rows, x / np.linalg.norm(x, axis=1, keepdims=True)


def _buckets(directions: int, tables: int) -> Callable:
    """Name each vector's bucket in every table."""

    def name(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in _matrices(batch.column("vector")):
                rng = np.random.default_rng(x.shape[1])
                planes, shift = rng.normal(size=(x.shape[1], directions * tables)), rng.uniform(0, CELL_WIDTH, directions * tables)
                odd = rng.integers(1, 2**63, directions, np.uint64) | np.uint64(1)
                for part in range(0, len(x), 1024):
                    cells = np.floor((x[part:part + 1024] @ planes + shift) / CELL_WIDTH).astype(np.int64).view(np.uint64)
                    bucket = (cells.reshape(-1, tables, directions) * odd).sum(axis=2, dtype=np.uint64)
                    bucket ^= bucket >> np.uint64(29)
                    bucket = bucket * np.uint64(0x9E3779B97F4A7C15) + np.arange(tables, dtype=np.uint64) * np.uint64(0xC4CEB9FE1A85EC53)
                    ids = batch.column("id").to_numpy()[rows[part:part + 1024]]
                    yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, tables)), pa.array(bucket.ravel().view(np.int64))], ["id", "bucket"])

    return name


def _links(min_cosine: float) -> Callable:
    """Connect the vectors of each bucket whose cosine is high enough."""

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches):
            bucket, ids = table["bucket"].to_numpy(), table["id"].to_numpy()
            for rows, x in _matrices(table["vector"]):
                i, j = linked_rows(bucket[rows], lambda i, j: np.einsum("ij,ij->i", x[i], x[j]) >= min_cosine)
                yield pa.RecordBatch.from_arrays([pa.array(ids[rows[i]]), pa.array(ids[rows[j]])], ["a", "b"])

    return link


def _counts(min_cosine: float) -> Callable:
    """Count each vector's near vectors within its group, or in the other half of a group of two blocks."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches):
            bucket, half, ids = (table[c].to_numpy() for c in ("bucket", "half", "id"))
            found = np.zeros(len(ids), np.int64)
            for rows, x in _matrices(table["vector"]):
                starts = np.flatnonzero(np.r_[True, bucket[rows][1:] != bucket[rows][:-1]])
                for start, end in zip(starts, [*starts[1:], len(rows)]):
                    side = half[rows[start:end]]
                    first, second = (np.flatnonzero(side == s) + start for s in (0, 1))
                    against = second if len(second) else first
                    for part in range(0, len(first), 256):
                        some = first[part:part + 256]
                        near = x[some] @ x[against].T >= min_cosine
                        found[rows[some]] += near.sum(axis=1)
                        found[rows[second]] += near.sum(axis=0) if len(second) else 0
                    if not len(second):
                        found[rows[first]] -= np.einsum("ij,ij->i", x[first], x[first]) >= min_cosine
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found)], ["id", "n"])

    return count


def embedding_duplicates(vectors: DataFrame, min_cosine: float = 0.95, recall: float = 0.97) -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine``, and group those that links connect.

    ``vectors`` needs ``vec_id`` and ``embedding``. Returns a row for each row: ``vec_id``, ``n_links`` (other rows
    linked directly), ``component_id`` (the smallest ``vec_id`` of the group) and ``kept``, true for one row of each
    group. A vector that is null, empty or zero, or that holds a null, NaN or infinity, links with nothing, and
    vectors of different dimensions never link. ``recall`` is the chance that a pair just at ``min_cosine`` meets;
    nearer pairs meet more often. Within a group every pair is compared, so its counts are exact.
    """
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable &= F.exists("embedding", lambda v: v != 0)
    rows = keep(vectors.select(F.monotonically_increasing_id().alias("id"), F.col("vec_id").cast("long"),
                               F.when(usable, F.col("embedding")).alias("vector")))
    good = rows.where("vector IS NOT NULL").select("id", "vector")
    directions, tables = table_sizes(good.count(), min_cosine, recall)

    def meet(members: DataFrame) -> DataFrame:
        return deal_buckets(members).join(good, "id").repartition("bucket").sortWithinPartitions("bucket")

    members = map_batches(good, _buckets(directions, tables), "id long, bucket long")
    linked = components(map_batches(meet(members).select("id", "bucket", "vector"), _links(min_cosine), "a long, b long"))
    counts = (map_batches(meet(linked.select("id", F.col("component").alias("bucket"))), _counts(min_cosine), "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n_links")))
    first = F.min(F.struct(F.col("vec_id").isNull().alias("unnamed"), "vec_id", "id")).alias("first")
    groups = rows.select("id", "vec_id").join(linked, "id").groupBy("component").agg(first, F.count(F.lit(1)).alias("n"))
    found = with_group_row(linked, groups, "component").join(counts, "id")
    alone = F.col("first").isNull()
    return rows.select("id", "vec_id").join(found, "id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(alone, F.col("vec_id")).otherwise(F.col("first.vec_id")).alias("component_id"),
        (alone | (F.col("first.id") == F.col("id"))).alias("kept"))
