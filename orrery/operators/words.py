"""Word frequencies: de-duplicating delivered lines, tokenizing, counting and ranking.

Counting is ``explode`` then ``groupBy(word).count()``: Spark aggregates partially on the map side, so a very
frequent word (the empty word, ``the``) or a very large file never sends more than one row per word per task
through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orrery.functions.text import space_words, whitespace_pieces, whitespace_words

TOKENIZERS = ("whitespace", "space")
COMMON_ROWS = 10_000
TASK_LINES = 200_000  # lines that one task takes apart, about


def distinct_lines(lines: DataFrame, id_col: str = "line_id", keep: tuple[str, ...] = ("value",)) -> DataFrame:
    """One row per line id. Re-delivered copies of a line are identical, so the distinct rows of the id and the
    kept columns are one row per line.

    All columns are grouping keys, so this is a hash aggregate (no sort). Words take far more memory than the packed lines that
    they come from, so the number of tasks follows the number of lines: a task's memory does not grow with the table.
    """
    tasks = lines.count() // TASK_LINES + 1
    return lines.select(id_col, *keep).repartition(tasks, id_col).distinct()


def explode_words(df: DataFrame, col: str = "value", tokenizer: str = "whitespace",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence (column ``word``), carrying the ``keep`` columns. Null text gives nothing."""
    if tokenizer == "whitespace":
        words = df.select(*keep, F.explode(whitespace_pieces(F.col(col))).alias("word"))
        return words.where(F.col("word") != F.lit(""))
    if tokenizer == "space":
        return df.select(*keep, F.explode(space_words(F.col(col))).alias("word"))
    raise ValueError(f"tokenizer must be one of {TOKENIZERS}, not {tokenizer!r}")


def word_count(df: DataFrame, col: str = "value", tokenizer: str = "whitespace",
               by: tuple[str, ...] = ()) -> DataFrame:
    """``(*by, word, count)``: occurrences of each distinct word, optionally per group."""
    words = explode_words(df, col, tokenizer, keep=by)
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, n: int = 10) -> DataFrame:
    """``(rank, word, count)`` of the ``n`` most frequent words.

    Ties on the count go to the word later in code-point order. Planned as a per-task top-n followed by one merge
    of ``n`` rows per task (``TakeOrderedAndProject``), never a full sort.
    """
    order = [F.desc("count"), F.desc("word")]
    top = counts.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "word", "count")


def top_words_per_group(counts: DataFrame, group: str, n: int = 3) -> DataFrame:
    """``(group, rank, word, count)``: the ``n`` most frequent words of each group, ties to the later word.

    The rank filter becomes a partial group limit before the shuffle, so a very large group sends at most ``n``
    rows per task, not all of its distinct words.
    """
    w = Window.partitionBy(group).orderBy(F.desc("count"), F.desc("word"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select(group, "rank", "word", "count")


def distinctive_words(counts: DataFrame, group: str, n: int = 5) -> DataFrame:
    """``(group, rank, word, count, files, score)``: the ``n`` words of each group that are frequent there and rare elsewhere.

    ``counts`` holds ``(group, word, count)`` and is read several times, so it should be stored. ``files`` is the number of
    groups with the word, and ``score`` is ``count * ln(groups / files)`` to 9 decimals; ties go to the later word. A word
    that every group has scores 0.

    Words in more than one of ``COMMON_ROWS`` rows of ``counts`` are fewer than ``COMMON_ROWS``: they are sent to every task, so no
    task has to gather the rows of a word that all groups share. Only the rarer words are joined by a shuffle.
    """
    groups, rows = counts.agg(F.count_distinct(group), F.count(F.lit(1))).first()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    is_common = F.col("files") > F.lit(rows / COMMON_ROWS)
    common = F.broadcast(spread.where(is_common))
    found = counts.join(common, "word").unionByName(
        counts.join(common, "word", "left_anti").join(spread.where(~is_common), "word"))
    scored = found.withColumn("score", F.round(F.col("count") * F.log(F.lit(groups) / F.col("files")), 9))
    best = Window.partitionBy(group).orderBy(F.desc("score"), F.desc("word"))
    ranked = scored.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= n)
    return ranked.select(group, "rank", "word", "count", "files", "score")


def document_frequency(counts_by_doc: DataFrame, doc_col: str = "doc_path") -> DataFrame:
    """``(word, documents, count)`` from per-document counts: files containing the word and total occurrences."""
    return counts_by_doc.groupBy("word").agg(F.count(F.col(doc_col)).alias("documents"),
                                            F.sum("count").cast("bigint").alias("count"))


def word_pairs(df: DataFrame, col: str = "value") -> DataFrame:
    """``(word, next_word, count, share)`` of every two neighbouring words of a text; ``share`` is the pair's part of all
    pairs that begin with the same word.

    Pairs are counted before anything is grouped by first word alone, and the totals are joined back rather than taken
    over a window, so a very frequent first word is not gathered in one task.
    """
    words = df.select(whitespace_words(F.col(col)).alias("words")).where(F.size("words") > 1)
    zipped = F.arrays_zip(F.col("words").alias("word"), F.slice("words", 2, F.size("words")).alias("next_word"))
    pairs = words.select(F.inline(zipped).alias("word", "next_word")).where(F.col("next_word").isNotNull())
    counts = pairs.groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("word").agg(F.sum("count").alias("total"))
    return counts.join(totals, "word").select("word", "next_word", "count", (F.col("count") / F.col("total")).alias("share"))


def token_totals(lines: DataFrame, col: str = "value") -> DataFrame:
    """One-row size summary of de-duplicated lines under both tokenizers.

    ``lines, null_lines, ws_tokens, ws_distinct, sp_tokens, sp_distinct, sp_empty``. Each part is a small global
    aggregate; the one-row results are combined by a union and one more aggregate.
    """
    line_part = lines.agg(F.count(F.lit(1)).alias("lines"),
                          F.count(F.when(F.col(col).isNull(), 1)).alias("null_lines"))
    ws = word_count(lines, col, "whitespace").agg(F.sum("count").alias("ws_tokens"),
                                                  F.count(F.lit(1)).alias("ws_distinct"))
    sp = word_count(lines, col, "space").agg(
        F.sum("count").alias("sp_tokens"), F.count(F.lit(1)).alias("sp_distinct"),
        F.sum(F.when(F.col("word") == F.lit(""), F.col("count")).otherwise(0)).alias("sp_empty"))
    parts = line_part.unionByName(ws, allowMissingColumns=True).unionByName(sp, allowMissingColumns=True)
    names = ["lines", "null_lines", "ws_tokens", "ws_distinct", "sp_tokens", "sp_distinct", "sp_empty"]
    return parts.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in names])


def approx_distinct_words(df: DataFrame, col: str = "value", rsd: float = 0.005) -> DataFrame:
    """One row: ``distinct_words`` estimated by HyperLogLog++ (relative standard deviation ``rsd``), and the
    exact ``tokens``. Memory per task is fixed by ``rsd``, whatever the number of words."""
    words = explode_words(df, col, "whitespace")
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"),
                     F.count(F.lit(1)).alias("tokens"))


def approx_top_words(df: DataFrame, n: int = 100, col: str = "value", tracked: int = 20_000) -> DataFrame:
    """``(rank, word, estimate)`` of about the ``n`` most frequent words, from a frequent-items sketch.

    Each task keeps at most ``tracked`` words and only the sketches are merged, so the words themselves are never shuffled.
    An estimate is off by at most about ``3 / tracked`` of all words.
    """
    words = explode_words(df, col, "whitespace")
    top = words.agg(F.expr(f"approx_top_k(word, {int(n)}, {int(tracked)})").alias("top"))
    ranked = top.select(F.posexplode("top").alias("place", "found"))
    return ranked.select((F.col("place") + 1).alias("rank"), F.col("found.item").alias("word"),
                         F.col("found.count").cast("double").alias("estimate"))


def merge_counts(*parts: DataFrame) -> DataFrame:
    """Add up several ``(word, count)`` tables into one: a union and one aggregate, no join."""
    merged = parts[0].select("word", "count")
    for p in parts[1:]:
        merged = merged.unionByName(p.select("word", "count"))
    return merged.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))
