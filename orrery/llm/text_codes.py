"""Encoding texts to token ids and back, by byte-pair merging over a segment tree.

The leaves of the tree hold the merge ranks of neighbouring symbols, and each node the least of its part, so the root names the
leftmost pair of lowest rank. A merge changes three leaves and their paths to the root: a word of ``n`` bytes takes about
``n log n`` steps, however long it is.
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
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers.pre_tokenizers import ByteLevel

from orrery.llm.token_counts import byte_symbols
from orrery.session import map_batches

CACHE_WORDS = 500_000  # words remembered by one Python worker; a full memory starts afresh
ROWS = 256  # rows handled at a time
NO_PAIR = 1 << 62


class PairTreeCodec(dict):
    """Ids of texts by a byte-level tokenizer file, and texts of ids. Remembers the ids of words that follow a space."""

    def __init__(self, definition: str):
        super().__init__()
        rules = json.loads(definition)
        splitter, model = rules["pre_tokenizer"], rules["model"]
        if rules["normalizer"] or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"] or model["ignore_merges"]:
            raise ValueError("the tokenizer file changes, splits or merges texts in another way")
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self.first = {c: ids[c] for c in byte_symbols()}
        self.byte_ids = list(self.first.values())
        self.width = len(ids)
        self.ranks = {ids[a] * self.width + ids[b]: rank for rank, (a, b) in enumerate(model["merges"])}
        self.merged = [ids[a + b] for a, b in model["merges"]]
        byte = {c: b for b, c in enumerate(byte_symbols())}
        self.bytes = {i: bytes(map(byte.__getitem__, token)) for token, i in ids.items() if token not in self.special}
        self.bytes |= {i: token.encode() for token, i in self.special.items()}
        found = "|".join(map(re.escape, self.special)) or r"(?!)"
        self.cut = re.compile(f"({found})")
        self.pieces: dict[str, bytes] = {}
        self.entangled = re.compile(rf" (?:\s|\Z)|{found}")  # else every space starts a word of its own

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        if word.isalpha() and max(word) < "\u0250":  # Latin letters after a space are always one word
            ids = array("I", self.merge([self.byte_ids[b] for b in (" " + word).encode()])).tobytes()
        else:
            ids = self._words(" " + word)
        self[word] = ids
        return ids

    def _words(self, text: str) -> bytes:
        found = []
        for word, _ in self.split(text):
            ids = self.pieces.get(word)
            if ids is None:
                if len(self.pieces) >= CACHE_WORDS:
                    self.pieces.clear()
                ids = self.pieces[word] = array("I", self.merge(list(map(self.first.__getitem__, word)))).tobytes()
            found.append(ids)
        return b"".join(found)

    def merge(self, symbols: list[int]) -> list[int]:
        """Join neighbouring symbols, the leftmost pair of lowest rank first, until no pair can be joined."""
        n, width, rank_of = len(symbols), self.width, self.ranks.get
        leaves = 1 << max(n - 2, 0).bit_length()
        ranks = [rank_of(a * width + b) for a, b in zip(symbols, symbols[1:])]
        tree = [0] * leaves + [NO_PAIR if rank is None else rank * n + i for i, rank in enumerate(ranks)]
        tree += [NO_PAIR] * (2 * leaves - len(tree))
        for node in range(leaves - 1, 0, -1):
            a, b = tree[2 * node], tree[2 * node + 1]
            tree[node] = a if a < b else b
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while n > 1 and (least := tree[1]) != NO_PAIR:
            rank, i = divmod(least, n)
            j = after[i]
            k = after[i] = after[j]
            joined = symbols[i] = self.merged[rank]
            h, changed = before[i], [(i, None)]
            if k < n:
                before[k] = i
                changed = [(j, None), (i, rank_of(joined * width + symbols[k]))]
            if h >= 0:
                changed.append((h, rank_of(symbols[h] * width + joined)))
            for place, rank in changed:
                node, value = leaves + place, NO_PAIR if rank is None else rank * n + place
                while tree[node] != value:
                    tree[node] = value
                    if node == 1:
                        break
                    other = tree[node ^ 1]
                    value, node = value if value < other else other, node >> 1
        found, i = [], 0
        while i < n:
            found.append(symbols[i])
            i = after[i]
        return found

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text as unsigned 32-bit little-endian numbers."""
        if not text:
            return b""
        if self.entangled.search(text):
            return b"".join([array("I", [self.special[part]]).tobytes() if part in self.special else self._words(part) for part in self.cut.split(text)])
        first, *words = text.split(" ")
        return b"".join([self._words(first), *map(self.__getitem__, words)])

    def decode(self, ids: bytes | None) -> str:
        """The text of ids. Bytes that are not valid UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())).decode(errors="replace")


@lru_cache(maxsize=2)
def codec(definition: str) -> PairTreeCodec:
    return PairTreeCodec(definition)


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (unsigned 32-bit little-endian numbers) of each row's whole text.

    Special tokens get their ids where their strings occur in a text; none are added. A null text counts as empty and has no
    ids. Repeated rows and null ids of documents are rows like any other.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = codec(definition.value)
        for batch in batches:
            for part in range(0, batch.num_rows, ROWS):
                rows = batch.slice(part, ROWS)
                ids = [tokens.encode(text.as_py()) for text in rows.column("text")]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                                                 ["doc_id", "n_tokens", "ids"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), scan, "doc_id long, n_tokens long, ids binary")


def decode_texts(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with ``text``, the text of its ``ids``; special tokens are written out. Null ids give an empty text."""
    definition = encoded.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = codec(definition.value)
        for batch in batches:
            for part in range(0, batch.num_rows, ROWS):
                rows = batch.slice(part, ROWS)
                texts = pa.array([tokens.decode(ids.as_py()) for ids in rows.column("ids")], pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns, texts], [*rows.schema.names, "text"])

    rows = encoded.drop("text")
    return map_batches(rows, scan, StructType([*rows.schema, StructField("text", StringType())]))
