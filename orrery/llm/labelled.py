"""Bounded samples of labelled documents, for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, train: Column, per_class: int) -> list[tuple[str, int]]:
    """Up to ``per_class`` texts of each class, chosen by a hash of their ids: ``(text, label)``.

    ``train`` says which rows may be learned from. Rows without a text or a label teach nothing and are left out.
    """
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
             .where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & train).groupBy("doc_id").agg(F.max("label").alias("label")))
    some = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text IS NOT NULL")
    found = texts.join(F.broadcast(some[0].union(some[1])), "doc_id").select("doc_id", "text", "label").distinct().collect()
    return [(row.text, row.label) for row in sorted(found, key=lambda row: (row.doc_id, row.text))]
