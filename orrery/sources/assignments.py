"""Assignment sink and scan: the text form of a clustering step, one point per line.

Line format: ``<id>,<TAB><x1>,...,<xd>,<label>`` with the cluster id 1-based; readers accept white space after the
tab. Lines are grouped by cluster inside each written file; order within a cluster is open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orrery.functions.numbers import to_double

ASSIGNMENT_LINE = r"(?s)^([0-9]+),\t(.*)$"


def format_assignment_line(cluster_id: Column, fields: Column) -> Column:
    """``<cluster_id + 1>,<TAB>`` followed by the point's fields joined by commas."""
    return F.concat((cluster_id + 1).cast("string"), F.lit(",\t"), F.array_join(fields, ","))


def write_assignments(assigned: DataFrame, path: str, fields_col: str = "fields") -> str:
    """Write ``cluster_id`` plus a ``fields`` array as assignment lines; each task sorts its rows by cluster, so
    every part file lists its points grouped by cluster without another shuffle."""
    lines = assigned.select("cluster_id", format_assignment_line(F.col("cluster_id"), F.col(fields_col)).alias("value"))
    lines.sortWithinPartitions("cluster_id").select("value").write.text(path)
    return path


def parse_assignment_lines(lines: DataFrame, d: int, col: str = "value", path_col: str = "file_path") -> DataFrame:
    """``*other columns, iteration, cluster_id, features, label`` from assignment lines; other shapes dropped."""
    return read_assignment_lines(lines, d, col, path_col).where("readable").drop("readable")


def read_assignment_lines(lines: DataFrame, d: int, col: str = "value", path_col: str = "file_path") -> DataFrame:
    """Every line with ``iteration, cluster_id, features, label, readable``; lines of another shape are not ``readable``.

    ``iteration`` is the number after ``iteration`` in the file path (null when absent), ``cluster_id`` is
    0-based, the ``d`` features ignore surrounding white space and the label is the last field as written.
    """
    value = F.col(col)
    shaped = F.coalesce(value.rlike(ASSIGNMENT_LINE), F.lit(False))
    rest = F.split(F.regexp_extract(value, ASSIGNMENT_LINE, 2), ",", -1)
    features = F.array(*[to_double(F.get(rest, j)) for j in range(d)])
    out = lines.select(
        "*",
        F.regexp_extract(F.col(path_col), "iteration([0-9]+)", 1).try_cast("int").alias("iteration"),
        (F.regexp_extract(value, ASSIGNMENT_LINE, 1).try_cast("int") - 1).alias("cluster_id"),
        features.alias("features"), F.get(rest, d).alias("label"), (shaped & (F.size(rest) == d + 1)).alias("_shape"))
    ok = F.col("_shape") & F.col("cluster_id").isNotNull()
    for j in range(d):
        ok = ok & F.get(F.col("features"), j).isNotNull()
    return out.withColumn("readable", ok).drop("_shape")
