"""Compressing vectors to short codes: each part of a vector is replaced by its nearest entry in a codebook.

The codebooks are fitted by Lloyd's rounds over two trees, one over the vectors' parts and one over the entries. The distance
between the boxes of two nodes is bounded from both sides, so most pairs of nodes are dropped together. Where one entry is left
for a whole node, the node's stored sums join the entry at once. Only what stays uncertain is compared part by part. All numbers
are whole, so results do not depend on how the vectors are split among tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from orrery.llm.graph import keep
from orrery.session import map_batches

BLOCK_ROWS = 4096  # vectors under one tree
LEAF_ROWS = 32


class BoxTree:
    """A balanced tree over the rows of a whole-number matrix; every node knows its rows' box, sum and number.

    ``order`` sorts the rows so that each node holds a run of them. The nodes of level ``l`` are numbered from ``2**l``.
    """

    def __init__(self, rows: np.ndarray, leaf_rows: int):
        n = len(rows)
        self.depth = max(0, (-(-n // leaf_rows) - 1).bit_length())
        self.order = np.arange(n)
        for level in range(self.depth):
            for start, end in zip(*self.runs(n, level)):
                run = self.order[start:end]
                if len(run) > 1:
                    widest = np.ptp(rows[run], axis=0).argmax()
                    self.order[start:end] = run[np.argsort(rows[run, widest], kind="stable")]
        self.rows = rows[self.order]
        low, high = np.full((2 << self.depth, rows.shape[1]), np.iinfo(np.int64).max), np.full((2 << self.depth, rows.shape[1]), np.iinfo(np.int64).min)
        total = np.zeros_like(low)
        for node, (start, end) in enumerate(zip(*self.runs(n, self.depth)), 1 << self.depth):
            if end > start:
                run = self.rows[start:end]
                low[node], high[node], total[node] = run.min(axis=0), run.max(axis=0), run.sum(axis=0)
        for node in range((1 << self.depth) - 1, 0, -1):
            low[node], high[node] = np.minimum(*low[2 * node:2 * node + 2]), np.maximum(*high[2 * node:2 * node + 2])
            total[node] = total[2 * node:2 * node + 2].sum(axis=0)
        self.nodes = np.stack([low, high, total])

    @staticmethod
    def runs(n: int, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the rows of each node of a level start and end."""
        at = np.arange((1 << level) + 1) * n >> level
        return at[:-1], at[1:]

    @classmethod
    def stored(cls, order: bytes, rows: bytes, nodes: bytes) -> BoxTree:
        tree = cls.__new__(cls)
        tree.order = np.frombuffer(order, np.int64)
        tree.rows = np.frombuffer(rows, np.int64).reshape(len(tree.order), -1)
        tree.nodes = np.frombuffer(nodes, np.int64).reshape(3, -1, tree.rows.shape[1])
        tree.depth = tree.nodes.shape[1].bit_length() - 2
        return tree


def nearest_entries(tree: BoxTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of every row of ``tree``, in the tree's order; ties go to the lower index.

    Also returns the nodes that an entry took whole, and which rows had to be compared one by one.
    """
    distinct, index = np.unique(entries, axis=0, return_index=True)  # of equal entries only the first can win
    book, n = BoxTree(distinct, 1), len(tree.rows)
    (p_low, p_high, _), (e_low, e_high, _) = tree.nodes, book.nodes
    starts, ends = book.runs(len(distinct), book.depth)
    entry_of = np.full(2 << book.depth, -1)
    entry_of[(1 << book.depth) + np.flatnonzero(ends > starts)] = index[book.order]

    p, e, whole, winner, steps = np.array([1]), np.array([1]), [], np.full(n, -1), max(tree.depth, book.depth)
    for level in range(steps + 1):
        apart = np.maximum(np.maximum(e_low[e] - p_high[p], p_low[p] - e_high[e]), 0)
        across = np.maximum(e_high[e] - p_low[p], p_high[p] - e_low[e])
        first = np.flatnonzero(np.r_[True, p[1:] != p[:-1]])
        reach = np.minimum.reduceat((across * across).sum(axis=1), first)  # some entry is at most this far from all of the node
        near = (apart * apart).sum(axis=1) <= np.repeat(reach, np.diff(np.r_[first, len(p)]))
        p, e = p[near], e[near]
        if level >= book.depth:
            _, first, left = np.unique(p, return_index=True, return_counts=True)
            begin, end = tree.runs(n, min(level, tree.depth))
            for node, entry in zip(p[first[left == 1]], entry_of[e[first[left == 1]]]):
                winner[begin[node - len(begin)]:end[node - len(begin)]] = entry
                whole.append(node)
            p, e = (x[np.repeat(left > 1, left)] for x in (p, e))
        if not len(p) or level == steps:
            break
        if level < tree.depth:
            p, e = np.concatenate([2 * p, 2 * p + 1]), np.tile(e, 2)
        if level < book.depth:
            p, e = np.tile(p, 2), np.concatenate([2 * e, 2 * e + 1])
        filled = (e_low[e, 0] <= e_high[e, 0]) & (p_low[p, 0] <= p_high[p, 0])
        by_node = np.argsort(p[filled], kind="stable")
        p, e = p[filled][by_node], e[filled][by_node]
    compared = winner < 0
    for node in np.unique(p):
        some = np.sort(entry_of[e[p == node]])
        rows = slice(begin[node - len(begin)], end[node - len(begin)])
        distance = (entries[some] ** 2).sum(axis=1) - 2 * (tree.rows[rows] @ entries[some].T)
        winner[rows] = some[distance.argmin(axis=1)]
    return winner, np.array(whole, np.int64), compared


def entry_sums(tree: BoxTree, entries: np.ndarray) -> np.ndarray:
    """The number of rows nearest each entry, followed by their sum, one line for each entry."""
    winner, whole, compared = nearest_entries(tree, entries)
    sums = np.zeros_like(entries)
    np.add.at(sums, winner[compared], tree.rows[compared])
    level = np.floor(np.log2(np.maximum(whole, 1))).astype(np.int64)
    np.add.at(sums, winner[(whole - (1 << level)) * len(winner) >> level], tree.nodes[2][whole])
    return np.column_stack([np.bincount(winner, minlength=len(entries)), sums])


def _stored_trees(batch: pa.RecordBatch, parts: int) -> Iterator[list[BoxTree]]:
    for order, rows, nodes in zip(*(batch.column(c).to_pylist() for c in ("order", "rows", "nodes"))):
        yield [BoxTree.stored(*(column[part] for column in (order, rows, nodes))) for part in range(parts)]


def _plant(parts: int, fields: list[str]) -> Callable:
    """One row for each block of vectors: their ids and labels, and a tree over each part."""

    def plant(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(at, BLOCK_ROWS)
                x = block.column("vector").flatten().to_numpy().reshape(block.num_rows, parts, -1)
                trees = [BoxTree(x[:, part], LEAF_ROWS) for part in range(parts)]
                stored = [pa.array([[getattr(t, c).tobytes() for t in trees]], pa.list_(pa.binary())) for c in ("order", "rows", "nodes")]
                carried = [pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), block.column(c)) for c in fields]
                yield pa.RecordBatch.from_arrays([*carried, *stored], [*fields, "order", "rows", "nodes"])

    return plant


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """The codes of all ``vectors`` (``vec_id``, ``label``, ``embedding``), and the codebooks: parts x entries x components.

    Components are scaled and rounded down to whole numbers, and vectors are cut into ``parts`` equal parts. A part's codebook
    starts with that part of the vectors with the smallest ids (fewer than ``entries`` if there are fewer). Each round replaces an
    entry by the mean, rounded down, of the parts nearest to it; unused entries stay. Returns ``vec_id``, ``label``, ``codes`` (an
    entry number for each part) and ``error`` (the squared distance to the entries).

    Vectors that are null or empty, or that hold a null, NaN or infinity, are left out. Repeated rows count each time. All vectors
    must have the same number of components, a multiple of ``parts``. An empty table gives no rows and empty codebooks.
    """
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    scaled = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale).cast("long"))
    rows = vectors.where(usable).select(F.col("vec_id").cast("long"), "label", scaled.alias("vector"))
    blocks = keep(map_batches(rows, _plant(parts, ["vec_id", "label"]), StructType([
        *(StructField(c, ArrayType(rows.schema[c].dataType)) for c in ("vec_id", "label")),
        *StructType.fromDDL("order array<binary>, rows array<binary>, nodes array<binary>")])))
    first = [r["vector"] for r in rows.orderBy("vec_id", "vector").limit(entries).collect()]
    books = np.array(first, np.int64).reshape(len(first), parts, -1).swapaxes(0, 1) if first else np.zeros((parts, 0, 0), np.int64)

    def sums_with(books: np.ndarray) -> Callable:
        def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
            for batch in batches:
                for trees in _stored_trees(batch, parts):
                    total += [entry_sums(tree, book) for tree, book in zip(trees, books)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])
        return add

    for _ in range(rounds if first else 0):
        added = map_batches(blocks.select("order", "rows", "nodes"), sums_with(books), "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
        total = np.zeros(books.size + books.shape[0] * books.shape[1], np.int64)
        for place, value in added.collect():  # one number for each component of the codebooks
            total[place] = value
        count, sums = np.split(total.reshape(*books.shape[:2], -1), [1], axis=2)
        books = np.where(count > 0, sums // np.maximum(count, 1), books)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, trees in enumerate(_stored_trees(batch, parts)):
                codes, error = np.empty((len(trees[0].order), parts), np.int32), np.zeros(len(trees[0].order), np.int64)
                for part, (tree, book) in enumerate(zip(trees, books)):
                    winner = nearest_entries(tree, book)[0]
                    codes[tree.order, part] = winner
                    error[tree.order] += ((tree.rows - book[winner]) ** 2).sum(axis=1)
                listed = pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1, dtype=np.int32) * parts), pa.array(codes.ravel()))
                carried = [batch.slice(i, 1).column(c).flatten() for c in ("vec_id", "label")]
                yield pa.RecordBatch.from_arrays([*carried, listed, pa.array(error)], ["vec_id", "label", "codes", "error"])

    return map_batches(blocks, encode, StructType([rows.schema["vec_id"], rows.schema["label"], *StructType.fromDDL("codes array<int>, error long")])), books
