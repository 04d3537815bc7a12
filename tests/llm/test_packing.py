import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orrery.llm.packing import encoder, hilbert_key, pack

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", " ", "one", "a  b", "a\n b", "a \n\n  c ", "it's <|endoftext|> here", "ünïcödé 日本語 🙂", "x" * 9000, "word " * 5000]


def check(rows, size):
    """Every document is covered once, every sequence is gapless, and no padding is needed."""
    library, documents, sequences = Tokenizer.from_file(FILE), {}, {}
    for row in rows:
        documents.setdefault(row["doc_id"], []).append(row)
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at and length > 0
            at += length
        assert at == size or at < size and at & (at - 1) == 0
    return {doc_id: (b"".join(r["ids"] for r in sorted(found, key=lambda r: r["start"])), found) for doc_id, found in documents.items()}, library


@pytest.mark.parametrize("size", [64, 2048])
def test_pieces_restore_every_document(spark, size):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("ids", F.lit("another column"))
    found, library = check(pack(docs, FILE, size).collect(), size)
    assert sorted(found) == list(range(len(TEXTS)))
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert found[i][0] == np.array(ids, "<u4").tobytes()
        assert {r["doc_tokens"] for r in found[i][1]} == {len(ids)}


def test_many_partitions_with_few_tokens(spark):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("short").alias("text")).repartition(20)
    rows = pack(docs, FILE).withColumn("crc", F.crc32("ids")).collect()
    check(rows, 2048)
    assert sum(r["length"] for r in rows) == 40 * 2
    assert all(r["crc"] == zlib.crc32(r["ids"]) for r in rows)


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(7, "same"), (7, "same"), (None, "none")], "doc_id long, text string")
    assert sorted(r["doc_id"] or 0 for r in pack(docs, FILE).collect()) == [0, 7, 7]
    assert pack(docs.limit(0), FILE).count() == 0


def test_neighbours_on_the_curve_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_key(grid, 3)
    assert sorted(keys) == list(range(512))
    assert np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1).max() == 1


def test_ids_equal_the_library(spark, sf001):
    texts = [r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    tokens = encoder(open(FILE, encoding="utf-8").read())
    expected = Tokenizer.from_file(FILE).encode_batch(texts, add_special_tokens=False)
    assert all(tokens.encode(text).tolist() == e.ids for text, e in zip(texts, expected))
