"""Word statistics that last: recurring phrases, and daily vocabulary sketches that merge over any range of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions.text import whitespace_words
from orrery.operators.phrases import frequent_phrases
from orrery.plans.words import delivered_lines
from orrery.session import scratch_path
from orrery.sources.versions import current_folder, publish

SKETCH_BITS = 16  # 65,536 registers: a standard error of about 0.4 %


def frequent_phrases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every phrase of two or more words that recurs in the delivered lines: ``phrase, length, lines, count``."""
    return frequent_phrases(delivered_lines(spark, tables_dir))


def store_word_sketches(spark: SparkSession, path: str, lines: DataFrame) -> str:
    """Add the words of ``lines`` (``day``, ``value``) to the table of daily sketches at ``path``; returns the new version's folder.

    A sketch takes about 64 kB, however many words the day has. Lines may come late or again: a known word changes nothing.
    """
    words = lines.select("day", F.explode_outer(whitespace_words(F.col("value"))).alias("word"))
    sketches = words.groupBy("day").agg(F.hll_sketch_agg("word", SKETCH_BITS).alias("sketch"))
    stored = current_folder(spark, path)
    if stored:
        sketches = sketches.union(spark.read.parquet(stored)).groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch"))
    return publish(sketches, path)


def words_in_windows(sketches: DataFrame, days: tuple[int, ...]) -> DataFrame:
    """For each day with a sketch, the estimated number of distinct words of the last ``days`` days: ``day``, ``words_<n>d``."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(days) - 1))).alias("age")
    aged = sketches.select("day", "sketch", ahead).select(F.date_add("day", F.col("age")).alias("day"), "age", "sketch")
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("sketch")))).cast("double").alias(f"words_{n}d") for n in days]
    return aged.join(sketches.select("day"), "day", "left_semi").groupBy("day").agg(*counts)


def distinct_words_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The estimated vocabulary of the last 7 and 28 days for every day with lines: ``day, words_7d, words_28d``."""
    lines = delivered_lines(spark, tables_dir, keep=("value", "written_at")).where("value IS NOT NULL AND written_at IS NOT NULL")
    folder = store_word_sketches(spark, scratch_path(spark, "word-sketches"), lines.select(F.to_date("written_at").alias("day"), "value"))
    return words_in_windows(spark.read.parquet(folder), (7, 28))
