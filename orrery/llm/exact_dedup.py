"""Exact duplicates: a snapshot's binary-fuse filters screen the digests of a new batch; texts are then compared.

A snapshot never changes, so its filters are built once, one per slice of the digest space, and can be stored for later batches. A digest of the batch
that the filter of its slice rejects is certainly new and goes no further; the rest join the snapshot's digests.
Copies within the batch are grouped by themselves first, so each digest is screened once however often it occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orrery.llm.graph import keep
from orrery.session import ship_package

#: White space that does not count when texts are compared.
BLANKS = r"[\x20\x09-\x0D]+"

#: What the duplicate report must equal, as DuckDB SQL over the table ``documents``.
EXACT_GROUPS_SQL = r"""
WITH d AS (SELECT doc_id, length(coalesce(text, '')) AS n,
                  sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS text_sha256 FROM documents)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256 ORDER BY n DESC, doc_id)
"""


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Scramble 64-bit keys (multiply and shift, as usual for integer hashes)."""
    x = keys ^ np.uint64(int(seed) * 0x9E3779B97F4A7C15 % 2**64)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def _slots(hashed: np.ndarray, length: int, segments: int) -> np.ndarray:
    """The three slots of each key, in neighbouring segments of the table."""
    first = (hashed >> np.uint64(40)) % np.uint64(segments)
    within = [(hashed >> np.uint64(s)) & np.uint64(length - 1) for s in (0, 13, 26)]
    return np.stack([(first + np.uint64(i)) * np.uint64(length) + w for i, w in enumerate(within)], 1).astype(np.int64)


def build_fuse(keys: np.ndarray) -> tuple[int, int, bytes]:
    """A binary-fuse filter of distinct 64-bit keys: its seed, segment length and table of one byte per slot."""
    n = max(len(keys), 1)
    length = min(2 ** max(2, int(np.log(n) / np.log(3.33) + 2.25)), 8192)
    segments = max(1, int(np.ceil(n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 3))) / length)))
    for seed in range(1, 200):
        hashed = _mix(keys, seed)
        slots = _slots(hashed, length, segments)
        size = (segments + 2) * length
        count = np.bincount(slots.ravel(), minlength=size)
        names = np.zeros(size, np.int64)
        np.bitwise_xor.at(names, slots.ravel(), np.repeat(np.arange(len(keys)), 3))
        order, alone = [], np.flatnonzero(count == 1)
        while len(alone):
            key, first = np.unique(names[alone], return_index=True)
            order.append((key, alone[first]))
            touched = slots[key].ravel()
            np.subtract.at(count, touched, 1)
            np.bitwise_xor.at(names, touched, np.repeat(key, 3))
            touched = np.unique(touched)
            alone = touched[count[touched] == 1]
        if sum(len(key) for key, _ in order) == len(keys):
            table, mark = np.zeros(size, np.uint8), (hashed >> np.uint64(56)).astype(np.uint8)
            for key, slot in reversed(order):
                table[slot] = 0
                table[slot] = mark[key] ^ np.bitwise_xor.reduce(table[slots[key]], axis=1)
            return seed, length, table.tobytes()
        segments += 1 + segments // 16
    raise ValueError("the keys are not distinct")


def in_fuse(keys: np.ndarray, seed: int, length: int, table: bytes) -> np.ndarray:
    """Which keys the filter lets through: all that it was built of, and about one in 256 others."""
    held, hashed = np.frombuffer(table, np.uint8), _mix(keys, seed)
    slots = _slots(hashed, length, len(held) // length - 2)
    return np.bitwise_xor.reduce(held[slots], axis=1) == (hashed >> np.uint64(56)).astype(np.uint8)


def snapshot_filters(digests: DataFrame, slices: int) -> DataFrame:
    """One filter per slice of the distinct ``digest`` values: ``slice``, ``slices``, ``seed``, ``length`` and ``cells``."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        seed, length, table = build_fuse(np.unique(rows["key"].to_numpy().astype(np.uint64)))
        return pd.DataFrame({"slice": rows["slice"].iloc[:1], "slices": slices, "seed": seed, "length": length, "cells": [table]})

    return (_sliced(digests, slices).select("slice", "key").groupBy("slice")
            .applyInPandas(build, "slice int, slices int, seed int, length int, cells binary"))


def store_filters(docs: DataFrame, path: str, slice_rows: int = 200_000) -> DataFrame:
    """Write the filters of the snapshot ``docs`` (with a column ``text``) to the new folder ``path`` and read them back.

    ``exact_duplicates`` takes them for every later batch. A null text counts as empty; no rows give no filters.
    """
    ship_package(docs.sparkSession)
    bare = F.regexp_replace(F.coalesce("text", F.lit("")), BLANKS, "")
    snapshot_filters(docs.select(sha256_digest(bare).alias("digest")).distinct(), docs.count() // slice_rows + 1).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _sliced(digests: DataFrame, slices: int) -> DataFrame:
    key = F.xxhash64("digest")
    return digests.withColumn("key", key).withColumn("slice", F.pmod(F.hash("digest"), F.lit(slices)).cast("int"))


def screen(digests: DataFrame, filters: DataFrame, slices: int, parts: int = 1) -> DataFrame:
    """The ``digest`` values that the snapshot may hold. One that it does hold is never lost.

    ``parts`` tasks share a slice, each with a copy of its filter, where a batch is much larger than the snapshot.
    """

    def test(rows: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(held) or not len(rows):
            return rows[["digest"]].iloc[:0]
        found = in_fuse(rows["key"].to_numpy().astype(np.uint64), *held[["seed", "length", "cells"]].iloc[0])
        return rows.loc[found, ["digest"]]

    part = F.pmod(F.hash("key"), F.lit(parts)).alias("part")
    copies = filters.select("slice", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "seed", "length", "cells")
    return (_sliced(digests, slices).select("slice", part, "key", "digest").groupBy("slice", "part")
            .cogroup(copies.groupBy("slice", "part")).applyInPandas(test, "digest binary"))


def sha256_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def exact_duplicates(docs: DataFrame, snapshot: Column, digest: Callable[[Column], Column] = sha256_digest,
                     slice_rows: int = 200_000, key: str | None = None, filters: DataFrame | None = None) -> DataFrame:
    """Group documents whose texts are equal but for white space, and choose the one that stays.

    ``docs`` needs ``doc_id`` and ``text``. Rows for which ``snapshot`` holds were there before; the others are the
    new batch. Returns a row for each row of ``docs``: ``doc_id``, ``keep_id`` (the longest original text, then the
    smallest id), ``group_size``, ``kept`` and ``text_sha256``. A null text counts as empty, and all empty texts are
    one group. A repeated row is a copy: one of the rows is kept. A null id sorts before all others. ``key`` names a stored
    column of distinct longs that the result then holds too, to tell rows apart that share an id. ``filters`` are those that
    ``store_filters`` made of the same snapshot (or of a larger one); without them they are built here. They fit only the usual ``digest``.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    bare = F.regexp_replace(text, BLANKS, "")
    rows = keep(docs.select("doc_id", F.length(text).alias("n_chars"), digest(bare).alias("digest"),
                            F.sha2(bare, 256).alias("text_sha256"), F.coalesce(snapshot, F.lit(False)).alias("old"),
                            (F.col(key) if key else F.monotonically_increasing_id()).alias("row")))
    first = F.coalesce(F.bitwise_not("doc_id"), F.lit(2**63 - 1))
    best = F.max(F.struct("n_chars", first.alias("first"), F.bitwise_not("row").alias("row"), "doc_id")).alias("best")
    per = [F.count(F.lit(1)).alias("n"), best]
    old, new = (keep(rows.where(side).groupBy("digest").agg(*per)) for side in ("old", "not old"))
    n_rows = rows.count()
    slices = (filters.agg(F.max("slices")).first()[0] or 1) if filters is not None else n_rows // slice_rows + 1
    held = filters if filters is not None else snapshot_filters(old.select("digest"), slices)
    known = screen(new.select("digest"), held, slices, parts=n_rows // (slices * slice_rows) + 1)
    met = new.join(known, "digest", "left_semi").join(old.select("digest"), "digest", "left_semi")
    groups = keep(old.where("n > 1").union(new.where("n > 1")).union(met).union(old.join(met, "digest", "left_semi"))
                  .distinct().groupBy("digest").agg(F.sum("n").alias("n"), F.max("best").alias("best")))

    # The digests agree; now the bytes must. Only the texts of these groups are moved.
    copies = rows.join(groups, "digest", "left_semi").select(F.col("doc_id").alias("id")).distinct()
    texts = docs.select("doc_id", text.alias("text")).join(copies, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    texts = texts.select(F.regexp_replace("text", BLANKS, "").alias("bare")).withColumn("digest", digest(F.col("bare")))
    if not texts.groupBy("digest").agg(F.min("bare").alias("a"), F.max("bare").alias("b")).where("a <> b").isEmpty():
        return exact_duplicates(docs, snapshot, lambda whole: whole.cast("binary"), slice_rows, key)

    alone = F.col("best").isNull()
    return rows.join(groups, "digest", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).alias("group_size"),
        (alone | (F.col("best.row") == F.bitwise_not("row"))).alias("kept"), "text_sha256",
        *([F.col("row").alias(key)] if key else []))
