"""Packing documents into training sequences along a space-filling curve.

Each document's token counts are hashed into a vector and projected to a few dimensions. The position on a Hilbert curve
through that space orders the documents, so neighbours in a sequence resemble each other. Rows are range-partitioned by
that position, and each partition cuts its documents' tokens into full sequences one after the other.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.llm.graph import keep
from orrery.llm.token_counts import byte_symbols
from orrery.session import map_batches

#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHE_WORDS = 500_000
HASH_DIMS, DIMS, BITS = 1024, 4, 15


class ByteLevelEncoder(dict):
    """Token ids of texts by a byte-level tokenizer file; the ids of words after a space are remembered."""

    def __init__(self, definition: str):
        super().__init__()
        rules = json.loads(definition)
        if rules["normalizer"] or rules["pre_tokenizer"]["type"] != "ByteLevel" or rules["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("the tokenizer file changes or splits texts in another way")
        special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        byte = {c: b for b, c in enumerate(byte_symbols())}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in rules["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        # Only a space before a visible character is always the start of a token.
        self.whole = re.compile("|".join([r" (?:\s|\Z)", *map(re.escape, special)]))
        self.kind = np.min_scalar_type(max(rules["model"]["vocab"].values()))

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        ids = self[word] = array("I", self.encoding.encode_ordinary(" " + word)).tobytes()
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, np.uint32)
        if self.whole.search(text):
            return self.encoding.encode_to_numpy(text, allowed_special="all")
        first, *words = text.split(" ")
        start = array("I", self.encoding.encode_ordinary(first)).tobytes()
        return np.frombuffer(b"".join([start, *map(self.__getitem__, words)]), np.uint32)


@lru_cache(maxsize=2)
def encoder(definition: str) -> ByteLevelEncoder:
    return ByteLevelEncoder(definition)


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place of each point (whole coordinates of ``bits`` bits, one row each) on the Hilbert curve.

    From the top bit down, each step undoes the turn of the curve in the current cell; a Gray code then orders the cells.
    """
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for d in range(dims):
            flip = (x[d] >> bit & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[d] ^= swap
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for d in range(dims):
            key = key << 1 | (x[d] >> bit & 1)
    return key


def curve_position(counts: np.ndarray) -> np.ndarray:
    """Project hashed token counts, one row per document, and return their places on the curve."""
    plane = np.random.default_rng(5).normal(size=(counts.shape[1], DIMS))
    at = counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1) @ plane
    return hilbert_key(np.clip((at + 4) / 8 * 2**BITS, 0, 2**BITS - 1))


def cut(lengths: np.ndarray, size: int, last: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where sequences end in a run of documents of these lengths, and where pieces end.

    Sequences are full. At the end of a partition the rest is cut into powers of two, which need no padding.
    """
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    bounds = list(range(size, total + 1, size))
    if last:
        at = bounds[-1] if bounds else 0
        while at < total:
            at += 1 << (total - at).bit_length() - 1
            bounds.append(at)
    bounds = np.array(bounds, np.int64)
    return bounds, np.union1d(ends[ends <= bounds[-1]], bounds) if len(bounds) else bounds


def pack(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut all documents into sequences of at most ``size`` tokens, without padding.

    ``docs`` needs ``doc_id`` and ``text``. A document is its token ids, then ``end_id``. Returns one row per piece:
    ``doc_id``, ``start`` (its document's tokens before it), ``length``, ``ids`` (unsigned 32-bit little-endian numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (the piece's place there). A null text counts as empty, so it is just
    ``end_id``. Repeated rows and null ids are packed like any other.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(definition.value)
        for batch in batches:
            for part in range(0, batch.num_rows, 512):
                some = batch.slice(part, 512)
                ids = [tokens.encode(text.as_py()) for text in some.column("text")]
                counts = np.array([np.bincount(x % HASH_DIMS, minlength=HASH_DIMS) for x in ids], float)
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.array(curve_position(counts)),
                                                  pa.array([x.astype(tokens.kind).tobytes() for x in ids], pa.binary())], ["doc_id", "place", "ids"])

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, number = encoder(definition.value).kind, TaskContext.get().partitionId() << 40
        held: list[tuple] = []  # doc_id, start, ids and doc_tokens of what no full sequence holds yet

        def full(last: bool) -> pa.RecordBatch:
            nonlocal held, number
            lengths = np.array([len(x[2]) for x in held], np.int64)
            bounds, ends = cut(lengths, size, last)
            starts = np.r_[0, ends[:-1]].astype(np.int64)[:len(ends)]
            doc_ends = np.cumsum(lengths)
            of, sequence = np.searchsorted(doc_ends, starts, "right"), np.searchsorted(bounds, starts, "right")
            within = starts - (doc_ends - lengths)[of]
            pieces = [held[d][2][a:a + n].astype("<u4").tobytes() for d, a, n in zip(of, within, ends - starts)]
            before = np.array([held[d][1] for d in of], np.int64)
            columns = [pa.array([held[d][0] for d in of], pa.int64()), pa.array(before + within), pa.array(ends - starts),
                       pa.array(pieces, pa.binary()), pa.array([held[d][3] for d in of], pa.int64()), pa.array(sequence + number),
                       pa.array(starts - np.r_[0, bounds].astype(np.int64)[sequence])]
            number += len(bounds)
            done = int(ends[-1]) if len(ends) else 0
            rest = int(np.searchsorted(doc_ends, done, "right"))
            held = held[rest:]
            if held and (gone := done - int((doc_ends - lengths)[rest])):
                doc_id, start, ids, n = held[0]
                held[0] = doc_id, start + gone, ids[gone:], n
            return pa.RecordBatch.from_arrays(columns, PIECE_COLUMNS)

        for batch in batches:
            for part in range(0, batch.num_rows, 1024):
                for row in batch.slice(part, 1024).to_pylist():
                    ids = np.append(np.frombuffer(row["ids"], kind), np.array(end_id, np.uint32))
                    held.append((row["doc_id"], 0, ids, len(ids)))
                yield full(last=False)
        if held:
            yield full(last=True)

    rows = map_batches(docs.select(F.col("doc_id").cast("long"), "text"), encode, "doc_id long, place long, ids binary")
    placed = keep(rows).repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
    return map_batches(placed.select("doc_id", "ids"), fill, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


PIECE_COLUMNS = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
