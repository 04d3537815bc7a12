"""Clustering documents by the words they use: spherical k-means over sparse word counts.

The counts are cut both ways, by document and by word, into blocks of bounded size that stay where they are. A step moves only the
documents' clusters, the clusters' sums of each word and the documents' products with them, never the counts themselves. Neither the
vocabulary nor the documents have to fit anywhere as a whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orrery.functions.hashing import seeded_hash
from orrery.operators.words import word_count
from orrery.session import checkpoint_dir, scratch_path, ship_package
from orrery.sources.tables import load_table

K = 8
SEED = 42
MAX_ITER = 100
PART_DOCS = 1024  # documents that are numbered together, about
BLOCK_PARTS = 256  # of these parts form a block
BLOCK_COUNTS = 4_000_000  # counts of a block of documents and words, about
FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Each query's shuffle files go when it ends, as many steps would fill the disks with them."""
    before = spark.conf.get(FILE_CLEANUP)
    spark.conf.set(FILE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(FILE_CLEANUP, before)


def _entries(words: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, document number and count of every entry of a block."""
    docs, counts = (pa.concat_arrays(words[c].chunks) for c in ("docs", "counts"))
    return np.repeat(np.arange(len(docs)), docs.value_lengths().to_numpy()), docs.flatten().to_numpy(), counts.flatten().to_numpy()


def _word_sums(k: int):
    """A block's words with their summed weights in each cluster."""
    names = ["word_block", "word_id", *[f"s{c}" for c in range(k)]]

    def run(words: pa.Table, members: pa.Table) -> pa.Table:
        if not words.num_rows or not members.num_rows:
            return pa.table({n: pa.array([], pa.int32() if n == "word_block" else pa.int64() if n == "word_id" else pa.float64()) for n in names})
        row, doc, count = _entries(words)
        at = members["doc"].to_numpy()
        cluster, length = np.zeros(at.max() + 1, np.int64), np.ones(at.max() + 1)
        cluster[at], length[at] = members["cluster_id"].to_numpy(), members["length"].to_numpy()
        sums = np.bincount(row * k + cluster[doc], count / length[doc], words.num_rows * k).reshape(-1, k)
        return pa.table([words["word_block"], words["word_id"], *[pa.array(s) for s in sums.T]], names)
    return run


def _products(k: int):
    """The products of a block's documents with each cluster's sums, over the words of the block."""
    names = ["doc_block", "doc", *[f"p{c}" for c in range(k)]]

    def run(words: pa.Table, sums: pa.Table) -> pa.Table:
        if not words.num_rows or not sums.num_rows:
            return pa.table({n: pa.array([], pa.int32() if n.startswith("doc") else pa.float64()) for n in names})
        row, doc, count = _entries(words)
        known = sums["word_id"].to_numpy()
        order = np.argsort(known)
        place = order[np.searchsorted(known, words["word_id"].to_numpy(), sorter=order)]
        found = np.flatnonzero(np.bincount(doc))
        products = [np.bincount(doc, count * sums[f"s{c}"].to_numpy()[place][row])[found] for c in range(k)]
        block = np.full(len(found), words["doc_block"][0].as_py(), np.int32)
        return pa.table([pa.array(block), pa.array(found.astype(np.int32)), *[pa.array(p) for p in products]], names)
    return run


def _numbered(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, text, doc_block, doc``: one row per id, numbered within blocks of bounded size. Texts of the same id are joined."""
    parts = docs.count() // PART_DOCS + 1
    texts = docs.where(F.col(id_col).isNotNull()).withColumn("part", F.pmod(F.xxhash64(id_col), F.lit(parts)).cast("int"))
    texts = texts.repartition("part").groupBy("part", id_col).agg(F.array_join(F.collect_list(text_col), " ").alias("text"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(id_col)) - 1
    return texts.select(id_col, "text", "part", F.floor(F.col("part") / BLOCK_PARTS).cast("int").alias("doc_block"),
                        (place * BLOCK_PARTS + F.col("part") % BLOCK_PARTS).cast("int").alias("doc"))


def _blocks(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame, int, int]:
    """The documents with words (``id, doc_block, doc, length, alone``), the counts by blocks, and the numbers of both kinds of blocks.

    ``length`` is that of a document's counts. A word of one document only meets no other: such words are left out of the blocks
    and ``alone`` is their part of the document's squared length.
    """
    spark = docs.sparkSession
    numbered = _numbered(docs, id_col, text_col)
    counts = word_count(numbered, "text", by=("part", "doc_block", "doc"))
    words = (counts.repartition("word").groupBy("word", "doc_block")
             .agg(F.collect_list(F.struct("doc", F.col("count").cast("int").alias("count"))).alias("entries"))
             .withColumn("row", F.monotonically_increasing_id()))
    same_word = Window.partitionBy("word")
    stored = scratch_path(spark, "document-words")
    words.select("doc_block", F.min("row").over(same_word).alias("word_id"), F.sum(F.size("entries")).over(same_word).alias("files"),
                 F.col("entries.doc").alias("docs"), F.col("entries.count").alias("counts")).write.parquet(stored)
    words = spark.read.parquet(stored)
    square = F.col("count").cast("double") * F.col("count")
    sizes = (words.select("doc_block", "files", F.inline(F.arrays_zip("docs", "counts")).alias("doc", "count")).groupBy("doc_block", "doc")
             .agg(F.sum(square).alias("squares"), F.sum(F.when(F.col("files") == 1, square).otherwise(0.0)).alias("alone")))
    members = (numbered.select(id_col, "doc_block", "doc").join(sizes, ["doc_block", "doc"])
               .select(id_col, "doc_block", "doc", F.sqrt("squares").alias("length"), (F.col("alone") / F.col("squares")).alias("alone")))
    shared = words.where("files > 1")
    most = max((r["n"] for r in shared.groupBy("doc_block").agg(F.sum(F.size("docs")).alias("n")).collect()), default=0)
    doc_blocks, word_blocks = (members.agg(F.max("doc_block")).first()[0] or 0) + 1, most // BLOCK_COUNTS + 1
    shared = shared.select("doc_block", F.pmod(F.xxhash64("word_id"), F.lit(word_blocks)).cast("int").alias("word_block"), "word_id", "docs", "counts")
    return members, shared, doc_blocks, word_blocks


def _step(words: DataFrame, members: DataFrame, k: int, doc_blocks: int, word_blocks: int) -> DataFrame:
    """``members`` with ``p0 .. p{k-1}``: each document's product with the sum of every cluster's vectors."""
    block, every = ["doc_block", "word_block"], lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    visitors = members.select("doc_block", "doc", "cluster_id", "length", every(word_blocks).alias("word_block"))
    columns = lambda name: ", ".join(f"{name}{c} double" for c in range(k))
    add = lambda name: [F.sum(f"{name}{c}").alias(f"{name}{c}") for c in range(k)]
    sums = (words.groupBy(*block).cogroup(visitors.groupBy(*block)).applyInArrow(_word_sums(k), f"word_block int, word_id long, {columns('s')}")
            .groupBy("word_block", "word_id").agg(*add("s")).withColumn("doc_block", every(doc_blocks)))
    products = (words.groupBy(*block).cogroup(sums.groupBy(*block)).applyInArrow(_products(k), f"doc_block int, doc int, {columns('p')}")
                .groupBy("doc_block", "doc").agg(*add("p")))
    own = [(F.coalesce(f"p{c}", F.lit(0.0)) / F.col("length") + F.when(F.col("cluster_id") == c, F.col("alone")).otherwise(0.0)).alias(f"p{c}") for c in range(k)]
    return members.join(products, ["doc_block", "doc"], "left").select(*members.columns, *own).checkpoint()


def cluster_documents(docs: DataFrame, k: int = K, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED,
                      max_iter: int = MAX_ITER) -> DataFrame:
    """``id, cluster_id, similarity``: documents grouped by their words, and the cosine to their own cluster's mean.

    Documents start in hashed random clusters. Each step moves every document to the cluster whose mean is most similar,
    ties to the lower id, until none moves. An empty cluster stays empty, and word order does not matter.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    with _shuffles_removed(spark):
        members, words, doc_blocks, word_blocks = _blocks(docs, id_col, text_col)
        words = words.repartition(2 * doc_blocks * word_blocks, "doc_block", "word_block").sortWithinPartitions("doc_block", "word_block").persist(StorageLevel.MEMORY_AND_DISK)
        members = members.withColumn("cluster_id", F.pmod(seeded_hash(id_col, seed), F.lit(k)).cast("int")).checkpoint()
        try:
            for step in range(max_iter + 1):
                scored = _step(words, members, k, doc_blocks, word_blocks)
                own = F.get(F.array(*[f"p{c}" for c in range(k)]), F.col("cluster_id"))
                squares = {r["cluster_id"]: r["squares"] for r in scored.groupBy("cluster_id").agg(F.sum(own).alias("squares")).collect()}  # k rows at most
                cosine = F.array(*[F.col(f"p{c}") / F.lit(math.sqrt(squares[c])) if c in squares else F.lit(-1.0) for c in range(k)])
                nearest = (F.array_position(cosine, F.array_max(cosine)) - 1).cast("int")
                if step == max_iter or scored.where(nearest != F.col("cluster_id")).isEmpty():
                    break
                members = scored.select(id_col, "doc_block", "doc", "length", "alone", nearest.alias("cluster_id"))
        finally:
            words.unpersist()
    return scored.select(id_col, "cluster_id", F.get(cosine, F.col("cluster_id")).alias("similarity"))


def document_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of the shared documents by their words: ``doc_id, cluster_id, similarity``."""
    return cluster_documents(load_table(spark, tables_dir, "documents").select("doc_id", "text"))
