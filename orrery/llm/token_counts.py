"""Token counts by byte-pair merging with a heap and a linked list of symbols.

A count needs no token ids: it is the number of initial symbols minus the number of merges. A heap holds the adjacent
pairs that the vocabulary can merge, lowest rank first. A merge links the joined symbol to its neighbours and pushes the
two new pairs, so a word of ``n`` bytes takes about ``n log n`` steps, however long it is.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.session import map_batches

#: Chunks and words remembered by one Python worker; a full memory starts afresh.
CACHE_CHUNKS, CACHE_WORDS = 250_000, 1_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class WordTokenCounter(dict):
    """Token counts of white-space separated chunks, remembered. Built from a tokenizer file whose words end in a mark.

    The file must compose characters, lower-case them, split by a pattern and merge bytes, as its sections say.
    """

    def __init__(self, definition: str):
        super().__init__()
        rules = json.loads(definition)
        kinds = [step["type"] for step in rules["normalizer"]["normalizers"]]
        split, form = rules["pre_tokenizer"]["pretokenizers"]
        if kinds != ["NFC", "Replace", "Lowercase"] or not split["invert"] or form["type"] != "ByteLevel":
            raise ValueError("the tokenizer file splits or normalises text in another way")
        model = rules["model"]
        self.pattern = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.special = re.compile("|".join(re.escape(t["content"]) for t in rules["added_tokens"]) or r"(?!)")
        self.width = len(model["vocab"])
        end, ids = model["end_of_word_suffix"] or "", model["vocab"]
        self.inner = [ids[c] for c in byte_symbols()]
        self.last = [ids[c + end] for c in byte_symbols()]
        self.ranks = {ids[a] * self.width + ids[b]: rank for rank, (a, b) in enumerate(model["merges"])}
        self.merged = [ids[a + b] for a, b in model["merges"]]
        self.words: dict[str, int] = {}

    def __missing__(self, chunk: str) -> int:
        if len(self) >= CACHE_CHUNKS:
            self.clear()
        if self.special.search(chunk):
            n = sum(map(self._plain, self.special.split(chunk))) + len(self.special.findall(chunk))
        else:
            n = self._plain(chunk)
        self[chunk] = n
        return n

    def _plain(self, text: str) -> int:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        text = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
        return self._word(text) if text.isalpha() else sum(map(self._word, self.pattern.findall(text)))

    def _word(self, word: str) -> int:
        n = self.words.get(word)
        if n is None:
            if len(self.words) >= CACHE_WORDS:
                self.words.clear()
            n = self.words[word] = self.merge(word.encode())
        return n

    def merge(self, word: bytes) -> int:
        """The number of tokens of one word."""
        n, width, rank_of, merged = len(word), self.width, self.ranks.get, self.merged
        symbols = [self.inner[b] for b in word]
        symbols[-1] = self.last[word[-1]]
        heap = [rank * n + i for i in range(n - 1) if (rank := rank_of(symbols[i] * width + symbols[i + 1])) is not None]
        heapify(heap)
        after, before, left = list(range(1, n + 1)), list(range(-1, n - 1)), n
        while heap:
            rank, i = divmod(heappop(heap), n)
            j = after[i]
            if j >= n or rank_of(symbols[i] * width + symbols[j]) != rank:
                continue  # one of the two has been merged since
            joined, symbols[j] = merged[rank], -width
            symbols[i], after[i] = joined, (k := after[j])
            left -= 1
            if k < n:
                before[k] = i
                if (rank := rank_of(joined * width + symbols[k])) is not None:
                    heappush(heap, rank * n + i)
            if (h := before[i]) >= 0 and (rank := rank_of(symbols[h] * width + joined)) is not None:
                heappush(heap, rank * n + h)
        return left

    def count(self, text: str | None) -> int:
        """The tokens of a whole text."""
        if not text:
            return 0
        # str.split also cuts at the separators U+001C to U+001F, which the tokenizer does not treat as white space.
        chunks = regex.split(r"\p{White_Space}+", text) if regex.search(r"[\x1c-\x1f]", text) else text.split()
        return sum(map(self.__getitem__, chunks))


@lru_cache(maxsize=2)
def counter(definition: str) -> WordTokenCounter:
    return WordTokenCounter(definition)


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of each row's whole text.

    Special tokens are counted where their strings occur in a text, none are added. A null text counts as empty;
    repeated rows and null ids are rows like any other.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(definition.value)
        for batch in batches:
            n = np.fromiter((tokens.count(text.as_py()) for text in batch.column("text")), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(n)], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return map_batches(rows, scan, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
