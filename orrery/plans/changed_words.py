"""Word totals of a corpus whose lines are corrected and withdrawn, kept right without counting unchanged lines again.

A change takes the words of a line's old text out of the totals and puts those of the new text in. Beside the totals, the latest
change of every changed line is stored; lines that never changed stay where they were delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.operators import words as W
from orrery.plans.words import delivered_lines
from orrery.session import checkpoint_dir, scratch_path
from orrery.sources.tables import load_table
from orrery.sources.versions import current_folder, publish


def _write_state(folder: str, totals: DataFrame, latest: DataFrame) -> None:
    totals.write.parquet(f"{folder}/totals")
    latest.write.parquet(f"{folder}/latest")


def start_totals(spark: SparkSession, path: str, lines: DataFrame) -> str:
    """Count ``lines`` (``line_id``, ``value``; each line once) as the first version of the totals at ``path``."""
    nothing = spark.createDataFrame([], "line_id long, changed_at timestamp, change_id long, value string, arrived_at timestamp")
    return publish(W.word_count(lines), path, lambda totals, folder: _write_state(folder, totals, nothing))


def apply_changes(spark: SparkSession, path: str, lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Carry ``changes`` into the totals at ``path`` and return these: ``word, count``.

    Of the changes of a line the latest by ``changed_at``, then ``change_id``, holds. So changes may come in any order and more than
    once: after a failure the same ones are simply applied again. Totals and latest changes are published together.
    """
    checkpoint_dir(spark)
    folder = current_folder(spark, path)
    totals, latest = (spark.read.parquet(f"{folder}/{part}") for part in ("totals", "latest"))
    row = F.struct("changed_at", "change_id", "value", "arrived_at")
    newest = changes.groupBy("line_id").agg(F.max_by(row, F.struct("changed_at", "change_id")).alias("new"))
    known = latest.select("line_id", row.alias("known"))
    is_later = F.col("known").isNull() | (F.struct("new.changed_at", "new.change_id") > F.struct("known.changed_at", "known.change_id"))
    news = newest.join(known, "line_id", "left").where(is_later).checkpoint()
    first_time = news.where("known IS NULL").select("line_id")
    old_texts = lines.join(first_time, "line_id", "left_semi").select("value").union(news.where("known IS NOT NULL").select("known.value"))
    signed = [W.explode_words(texts).select("word", F.lit(sign).cast("long").alias("count")) for texts, sign in ((old_texts, -1), (news.select("new.value"), 1))]
    merged = W.merge_counts(totals, W.merge_counts(*signed).where("count <> 0")).where("count <> 0")
    kept = latest.join(news, "line_id", "left_anti").unionByName(news.select("line_id", "new.*"))
    folder = publish(merged, path, lambda counts, to: _write_state(to, counts, kept))
    return spark.read.parquet(f"{folder}/totals")


def take_new_changes(spark: SparkSession, path: str, lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the rows of ``changes`` that arrived since the last one applied (that moment included, as copies do no harm)."""
    seen = spark.read.parquet(f"{current_folder(spark, path)}/latest").agg(F.max("arrived_at")).first()[0]
    return apply_changes(spark, path, lines, changes.where(F.col("arrived_at") >= F.lit(seen)) if seen else changes)


def word_count_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word totals of the delivered lines after all corrections and withdrawals: ``word, count``."""
    path, lines = scratch_path(spark, "changed-word-totals"), delivered_lines(spark, tables_dir)
    start_totals(spark, path, lines)
    return take_new_changes(spark, path, lines, load_table(spark, tables_dir, "line_changes"))


# Reference SQL (DuckDB, tables as views): a full recount of the current texts.
WORD_COUNT_CHANGES_SQL = """WITH latest AS (SELECT line_id, arg_max({'v': value}, (changed_at, change_id)).v AS value FROM line_changes GROUP BY line_id),
  current AS (SELECT * FROM latest UNION ALL SELECT line_id, any_value(value) FROM text_lines WHERE line_id NOT IN (SELECT line_id FROM latest) GROUP BY line_id)
  SELECT w.word, count(*)::BIGINT AS count FROM current, unnest(regexp_split_to_array(value, '[ \\t\\n\\r\\f]+')) AS w(word)
  WHERE value IS NOT NULL AND w.word <> '' GROUP BY w.word"""
