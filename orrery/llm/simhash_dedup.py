"""Near duplicates by SimHash: fingerprints of word shingles, compared through a table of distances to pivots.

Distances obey the triangle inequality, so two fingerprints whose distances to any pivot differ by more than the
allowed number of bits cannot be near each other. Each distinct fingerprint carries its distances to all pivots, the
largest difference discards most pairs that meet, and the exact bit distance confirms the others.

Pairs meet where they agree in whole blocks of bits, which any near pair does; the blocks grow with the number of fingerprints.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orrery.llm.graph import components, deal_buckets, keep, linked_rows, whole_buckets, with_group_row
from orrery.session import map_batches

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
N_PIVOTS = 16
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text: a bit is set if it is set in more than half of the shingles' hashes.

    A text of fewer words than a shingle is one shingle; a text without words has the fingerprint 0.
    """
    words = WORD.findall((text or "").encode().lower())
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    n = max(len(words) - shingle_words + 1, 1)
    starts = np.r_[0, ends[:n - 1] + 1].tolist()
    hashes = np.fromiter((xxh64_intdigest(line[a:b], HASH_SEED) for a, b in zip(starts, ends[-n:].tolist())), "<u8", n)
    ones = np.zeros(64, np.int64)
    for part in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``row``, ``doc_id`` and the ``fingerprint`` of each text as a signed long."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(text.as_py(), shingle_words) for text in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(found.view(np.int64))], ["row", "doc_id", "fingerprint"])

    return map_batches(docs.select("row", F.col("doc_id").cast("long"), "text"), scan, "row long, doc_id long, fingerprint long")


def pivot_distances(pivots: int = N_PIVOTS) -> Column:
    """Bit distances of ``fingerprint`` to ``pivots`` fixed, widely spread reference fingerprints."""
    reference = np.frombuffer(np.random.default_rng(7).bytes(8 * pivots), np.int64).tolist()
    return F.array(*[F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(pivot))).cast("byte") for pivot in reference])


def agreeing_bits(prints: int, max_bits: int) -> list[int]:
    """Masks such that any two fingerprints at most ``max_bits`` apart agree in all bits of at least one of them.

    The bits are cut into blocks, of which at most ``max_bits`` can differ; a mask joins the others. More blocks give longer masks,
    which fewer fingerprints share by chance, but more of them. The choice keeps the work for each of ``prints`` fingerprints low.
    """
    def work(blocks: int) -> float:
        return comb(blocks, max_bits) * (1 + prints / 2.0 ** (64 * (blocks - max_bits) // blocks))

    blocks = min(range(max_bits + 2, max_bits + 8), key=work)
    edges = np.linspace(0, 64, blocks + 1).astype(int).tolist()
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(some) for some in combinations(masks, blocks - max_bits)]


def near_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between distinct fingerprints (column ``fingerprint``) at most ``max_bits`` apart, as longs ``a`` and ``b``.

    Of a large set of fingerprints near each other it returns enough links to connect them, not every pair.
    """
    prints = keep(prints.withColumn("pivots", pivot_distances()))
    agree = [np.uint64(mask).astype(np.int64).item() for mask in agreeing_bits(prints.count(), max_bits)]
    members = prints.select(F.col("fingerprint").alias("id"), "pivots", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask))) for i, mask in enumerate(agree)])).alias("bucket"))

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches):
            prints = table["id"].to_numpy().view(np.uint64)
            distances = table["pivots"].combine_chunks().flatten().to_numpy().reshape(len(prints), -1)

            def near(i: np.ndarray, j: np.ndarray) -> np.ndarray:
                ok = np.abs(distances[i] - distances[j]).max(axis=1, initial=0) <= max_bits
                ok[ok] = np.bitwise_count(prints[i[ok]] ^ prints[j[ok]]) <= max_bits
                return ok

            i, j = linked_rows(table["bucket"].to_numpy(), near)
            ids = prints.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids[i]), pa.array(ids[j])], ["a", "b"])

    dealt = deal_buckets(members, carry=("pivots",)).select("bucket", "id", "pivots").repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(dealt, link, "a long, b long").distinct()


def simhash_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, key: str | None = None) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others, at ``max_bits`` or fewer differing bits.

    ``docs`` needs ``doc_id`` and ``text``. Returns a row for each row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex
    digits), ``component_id`` (the smallest id of the group) and ``kept``, true for one row of each group. A null
    text counts as empty, texts without words have the fingerprint 0, and a row with a null id groups like any other.
    ``key`` names a stored column of distinct longs that the result then holds too, to tell rows apart that share an id.
    """
    row = F.col(key) if key else F.monotonically_increasing_id()
    rows = keep(fingerprints(docs.select(row.alias("row"), "doc_id", "text"), shingle_words))
    distinct = rows.select("fingerprint").distinct()
    linked = components(near_prints(distinct, max_bits))
    linked = linked.select(F.col("id").alias("fingerprint"), "component")
    class_of = keep(distinct.join(linked, "fingerprint", "left")
                    .select("fingerprint", F.coalesce("component", "fingerprint").alias("component")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    by_print = keep(rows.groupBy("fingerprint").agg(first, F.count(F.lit(1)).alias("copies")).join(class_of, "fingerprint"))
    groups = by_print.groupBy("component").agg(F.min("first").alias("top"), F.count(F.lit(1)).alias("n"))
    top = with_group_row(by_print, groups, "component").select("fingerprint", F.col("top").alias("first"), F.col("copies").alias("n"))
    return with_group_row(rows, top, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"), (F.col("first.row") == F.col("row")).alias("kept"),
        *([F.col("row").alias(key)] if key else []))
