"""Numbering the rows of a large table in sorted order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orrery.session import checkpoint_dir


def number_in_order(df: DataFrame, col: str, name: str) -> DataFrame:
    """``df`` with ``name``: 0, 1, ... in order of ``col``, whose values are distinct.

    The rows are cut into ranges that are numbered side by side; each range starts after the rows of those before it. The
    ranges are stored in between, since both steps must see the same ones.
    """
    checkpoint_dir(df.sparkSession)
    ranges = df.repartitionByRange(col).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(col)) - 1
    numbered = ranges.withColumn("_place", place).join(starts, "_range")
    return numbered.select(*df.columns, (F.col("_start") + F.col("_place")).cast("int").alias(name))
