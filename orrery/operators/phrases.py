"""Frequent phrases of any length, found level by level.

A phrase can only be frequent if the two phrases that lack its last or its first word are. So each level looks only at places where
two frequent phrases of the level before overlap, and lines without such a place drop out for good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.functions.text import whitespace_words
from orrery.session import checkpoint_dir

SENT_PHRASES = 200_000  # of one length; so many are sent to every task, more are joined by a shuffle


def frequent_phrases(lines: DataFrame, least_lines: int = 10, least_share: float = 0.0001) -> DataFrame:
    """``phrase``, ``length``, ``lines`` and ``count`` of every run of two or more words that is in at least ``least_lines`` lines and
    in at least ``least_share`` of all lines that have words.

    ``lines`` has a unique ``line_id`` and ``value``. Overlapping occurrences count. There are as many levels as the longest frequent
    phrase has words, each over fewer lines.
    """
    checkpoint_dir(lines.sparkSession)
    words = lines.select("line_id", whitespace_words(F.col("value")).alias("words")).where("size(words) > 0").checkpoint()
    needed = max(least_lines, least_share * words.count())
    found, length = [], 0
    open_lines = words.withColumn("places", F.sequence(F.lit(1), F.size("words")))  # where frequent phrases of the last level begin
    while True:
        length += 1
        if length > 1:  # the next word must begin one as well
            open_lines = open_lines.withColumn("places", F.array_intersect("places", F.transform("places", lambda p: p - 1)))
        phrases = F.transform("places", lambda p: F.array_join(F.slice("words", p, length), " ") if length > 1 else F.element_at("words", p))
        here = open_lines.where("size(places) > 0").select("line_id", "places", phrases.alias("phrases"))
        once = here.select(F.explode(F.array_distinct("phrases")).alias("phrase"), F.lit(1).alias("lines"), F.lit(0).alias("count"))
        each = here.select(F.explode("phrases").alias("phrase"), F.lit(0).alias("lines"), F.lit(1).alias("count"))
        level = (once.unionAll(each).groupBy("phrase").agg(F.sum("lines").alias("lines"), F.sum("count").alias("count"))
                 .where(F.col("lines") >= needed).withColumn("length", F.lit(length)).checkpoint())
        if length > 1:
            found.append(level.select("phrase", "length", "lines", "count"))
        known = level.count()
        if not known:
            break
        frequent = F.broadcast(level.select("phrase")) if known <= SENT_PHRASES else level.select("phrase")
        places = here.select("line_id", F.inline(F.arrays_zip("places", "phrases")).alias("place", "phrase")).join(frequent, "phrase")
        kept = places.groupBy("line_id").agg(F.collect_list("place").alias("places")).where("size(places) > 1")
        open_lines = open_lines.select("line_id", "words").join(kept, "line_id").checkpoint()
    result = found[0] if found else level.select("phrase", "length", "lines", "count")
    for level in found[1:]:
        result = result.unionAll(level)
    return result
