"""The operators of this package applied to the tables of a folder, one function for each.

Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm.embedding_dedup import embedding_duplicates
from orrery.llm.exact_dedup import exact_duplicates
from orrery.llm.graph import keep, with_group_row
from orrery.llm.labelled import fold
from orrery.llm.mixing import copies, domain_posteriors, mixing_rates
from orrery.llm.packing import pack
from orrery.llm.private_data import BASE, personal_data
from orrery.llm.quality import quality_scores
from orrery.llm.simhash_dedup import simhash_duplicates
from orrery.llm.text_codes import decode_texts, encode_texts
from orrery.llm.token_counts import token_counts
from orrery.llm.toxicity import toxicity_scores
from orrery.llm.vector_codes import compress_vectors
from orrery.sources.tables import load_table

#: The share of all tokens that each language should have.
LANGUAGE_WEIGHTS = {"en": 0.50, "de": 0.18, "fr": 0.17, "es": 0.15}


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all embeddings: links at a cosine of 0.95 or more, and their groups."""
    return embedding_duplicates(load_table(spark, tables_dir, "embeddings"), min_cosine=0.95)


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document should occur for the languages to reach their shares, judged by its text."""
    return mixture(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels"), LANGUAGE_WEIGHTS)


def mixture(docs: DataFrame, labels: DataFrame, weights: dict[str, float], at_least: float = 0.0) -> DataFrame:
    """Rates and copies of ``docs``. The languages of documents in ``labels`` were confirmed by hand and train the classifier.

    Languages without a weight keep their documents as they are, and so do all documents if ``labels`` is empty."""
    confirmed = docs.join(labels.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", F.col("lang").alias("domain"))
    names, posteriors = domain_posteriors(docs, confirmed, tokenizer_path("byte_bpe_50k.json"))
    rates = mixing_rates(posteriors, [weights.get(name) for name in names], at_least)
    likeliest = F.get(F.array(*map(F.lit, names)), (F.array_position("posterior", F.array_max("posterior")) - 1).cast("int"))
    return rates.select("doc_id", "n_tokens", likeliest.alias("domain"), "posterior", "rate", copies(F.col("rate"), F.col("doc_id")).alias("copies"), "missed")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; a third of the ids is held out from training."""
    held_out = fold(3) == 1
    scored = toxicity_scores(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "n_passages")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens of every document, and whether it exceeds a context of 2,048."""
    return token_counts(load_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"), limit=2048)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all documents by SimHash of four-word shingles, at most four bits apart."""
    return simhash_duplicates(load_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents cut into sequences of 2,048 tokens; each piece with a checksum of its ids."""
    return piece_report(pack(load_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), size=2048))


def piece_report(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text quality of every document; a fifth of the ids is held out from training."""
    held_out = fold(5) == 0
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = quality_scores(docs, load_table(spark, tables_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and the spans as ``kind:start:end``."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = personal_data(load_table(spark, tables_dir, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    count = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE]
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *count, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents equal but for white space. Half of the corpus, by id, is the snapshot that the other half is checked against."""
    return exact_duplicates(load_table(spark, tables_dir, "documents"), snapshot=F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0)


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings as four-byte codes, with the error that the codes make, for each vector and each label."""
    return code_report(*compress_vectors(load_table(spark, tables_dir, "embeddings")))


def code_report(coded: DataFrame, codebooks: np.ndarray) -> DataFrame:
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    rows = keep(coded.withColumn("group", F.struct("label")))  # equal also where the label is null
    totals = rows.groupBy("group").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("n"))
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    return with_group_row(rows, totals, "group").select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def document_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as token ids, and the text that these ids give back, both as checksums."""
    file = tokenizer_path("byte_bpe_50k.json")
    coded = decode_texts(encode_texts(load_table(spark, tables_dir, "documents"), file), file)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
