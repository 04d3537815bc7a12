"""Repeatable weighted samples, drawn in every group at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orrery.functions.hashing import seeded_hash


def weighted_sample(rows: DataFrame, group: str, id_col: str, weight: str, n: int, seed: int = 42) -> DataFrame:
    """``rows`` that were drawn, up to ``n`` from each group, with ``rank``, the order in which they were drawn.

    Each row waits for an exponential time at the rate of its weight, and the first ``n`` are taken. That is the same as drawing one
    after the other without putting back, each time in proportion to the weights left. Times follow from the ids, so draws repeat,
    and removing a row that was not drawn changes nothing. Rows whose weight is not a finite number above zero are left out. Tasks
    send at most ``n`` rows of a group, so a very large group costs no more than others.
    """
    usable = (F.col(weight) > 0) & ~F.isnan(weight) & (F.col(weight) < float("inf"))
    time = -F.ln((seeded_hash(id_col, seed) + 0.5) / 2.0**32) / F.col(weight)
    first = Window.partitionBy(group).orderBy(time, id_col)
    return rows.where(usable).withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= n)
