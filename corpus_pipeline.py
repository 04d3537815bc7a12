"""A training corpus from raw documents: reject junk, drop exact and near copies, mix languages, pack sequences.

``run(spark, tables_dir)`` applies ``STAGES`` in order. Each stage is written as Parquet, and the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm.exact_dedup import exact_duplicates
from orrery.llm.packing import pack
from orrery.llm.quality import quality_scores
from orrery.llm.queries import LANGUAGE_WEIGHTS, mixture, piece_report, tokenizer_path
from orrery.llm.simhash_dedup import simhash_duplicates
from orrery.session import scratch_path
from orrery.sources.tables import load_table


def _plain(docs: DataFrame) -> DataFrame:
    """``docs`` with only the columns used here under their own names, so that no other one clashes with a helper column."""
    used = ("doc_id", "text", "lang")
    return docs.select(*[F.col(f"`{c}`").alias(c if c in used else f"_{i}") for i, c in enumerate(docs.columns)])


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on all labelled ones, does not reject."""
    plain = _plain(docs)
    scored = quality_scores(plain, load_table(spark, tables_dir, "labels"), train=F.lit(True))
    return scored.where("predicted = 1").select(*plain.columns).toDF(*docs.columns)


def first_of_equal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _kept(docs, lambda rows: exact_duplicates(rows, snapshot=F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0, key="row"))


def first_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-equal texts."""
    return _kept(docs, lambda rows: simhash_duplicates(rows, shingle_words=4, max_bits=4, key="row"))


def _kept(docs: DataFrame, duplicates: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that the report of ``duplicates`` keeps.

    Ids may be shared or null, so each row gets a key. It is stored with the row, as a second reading could number rows anew.
    """
    plain, path = _plain(docs), scratch_path(docs.sparkSession, "keyed")
    plain.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    copies = duplicates(rows).where("NOT kept").select("row")
    return rows.join(copies, "row", "left_anti").select(*plain.columns).toDF(*docs.columns)


def mixed_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, repeated as often as its languages' target shares ask for."""
    rates = mixture(docs, load_table(spark, tables_dir, "labels"), LANGUAGE_WEIGHTS, at_least=1.0)
    most = rates.where("copies > 1").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    again = most.select(F.col("doc_id").alias("id"), F.explode(F.sequence(F.lit(2), "copies")).alias("copy"))
    plain = _plain(docs)
    return plain.union(plain.join(again, F.col("doc_id") == F.col("id")).select(*plain.columns)).toDF(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of sequences of 2,048 tokens."""
    return piece_report(pack(docs, tokenizer_path("byte_bpe_50k.json"), size=2048))


STAGES = [
    ("quality", good_quality),
    ("exact copies", first_of_equal),
    ("near copies", first_of_similar),
    ("language mix", mixed_languages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed corpus of the documents in ``tables_dir``."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
