"""Centroid sink and scan.

A saved model is text. ``csv`` form: one line per cluster, line position is the cluster id,
``x1,...,xd,labelA+labelB`` (the label field may be empty). ``tuple`` form: one file per cluster holding one line
``(x1, x2, ..., xd)``; clusters are numbered in file-name order. Models are ``k`` lines, so reading one into the
Spark driver is bounded by the model size, never by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FORMATS = ("csv", "tuple")


def parse_model_lines(lines: DataFrame) -> DataFrame:
    """``model, format, cluster_id, centroid, labels`` from rows of ``file_path, line_no, value``.

    Tuple lines (starting with ``(``) belong to the model named by their folder and are numbered by file name
    rank; csv lines belong to their file and are numbered by line position. Line order never depends on how the
    rows were partitioned.
    """
    value = F.col("value")
    is_tuple = value.startswith("(")
    inner = F.regexp_replace(value, r"^\(|\)\s*$", "")
    tuple_values = F.transform(F.split(inner, ",\\s*"), lambda x: x.try_cast("double"))
    fields = F.split(value, ",", -1)
    csv_values = F.transform(F.slice(fields, 1, F.size(fields) - 1), lambda x: x.try_cast("double"))
    last = F.element_at(fields, -1)
    csv_labels = F.when(last == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(last, "\\+", -1))
    parsed = lines.select(
        F.when(is_tuple, F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1)).otherwise(F.col("file_path")).alias("model"),
        F.when(is_tuple, F.lit("tuple")).otherwise(F.lit("csv")).alias("format"),
        "file_path", "line_no",
        F.when(is_tuple, tuple_values).otherwise(csv_values).alias("centroid"),
        F.when(is_tuple, F.lit(None).cast("array<string>")).otherwise(csv_labels).alias("labels"))
    by_file = Window.partitionBy("model").orderBy("file_path")
    cluster = F.when(F.col("format") == "tuple", F.dense_rank().over(by_file) - 1).otherwise(F.col("line_no") - 1)
    return parsed.select("model", "format", cluster.cast("int").alias("cluster_id"), "centroid", "labels")


def model_centroids(lines: DataFrame, model: str, d: int | None = None) -> list[list[float]]:
    """Collect one saved model's centroids (in cluster order) to the driver; ``d`` keeps the first ``d`` values."""
    rows = (parse_model_lines(lines.where((F.col("file_path") == model) | F.col("file_path").startswith(model + "/")))
            .where(F.col("model") == model).orderBy("cluster_id").collect())
    if not rows:
        raise ValueError(f"no saved model named {model!r}")
    out = [[float(x) for x in r["centroid"]] for r in rows]
    if d is not None:
        out = [c[:d] for c in out]
        if any(len(c) != d for c in out):
            raise ValueError(f"model {model!r} has centroids shorter than {d}")
    return out


def read_model_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows ``file_path, line_no, value`` of every text file under ``path`` (a saved model folder or file).

    Each model file is small (one line per cluster), so whole files are read and split into numbered lines.
    """
    files = (spark.read.option("wholetext", "true").option("recursiveFileLookup", "true").text(path)
             .select(F.col("_metadata.file_path").alias("file_path"), "value"))
    body = F.regexp_replace("value", "\\n\\z", "")
    lines = files.select("file_path", F.posexplode(F.split(body, "\\n", -1)).alias("pos", "value"))
    return lines.where(F.col("value") != "").select("file_path", (F.col("pos") + 1).cast("int").alias("line_no"),
                                                    "value")


def format_centroid_line(fmt: str):
    values = F.transform(F.col("centroid"), lambda x: x.cast("string"))
    if fmt == "csv":
        labels = F.array_join(F.coalesce(F.col("labels"), F.array().cast("array<string>")), "+")
        return F.concat(F.array_join(values, ","), F.lit(","), labels)
    if fmt == "tuple":
        return F.concat(F.lit("("), F.array_join(values, ", "), F.lit(")"))
    raise ValueError(f"format must be one of {FORMATS}, not {fmt!r}")


def write_centroids(model: DataFrame, path: str, fmt: str = "csv", single_file: bool | None = None) -> str:
    """Write a ``cluster_id, centroid[, labels]`` model as text.

    By default ``csv`` is one file whose line order is the cluster order, and ``tuple`` is one part file per
    cluster, cluster ``i`` in part ``i``, so file names sort in cluster order; ``single_file`` chooses explicitly. Doubles are written in Java's shortest round-trip form, so
    reading the text back gives the same numbers. A model has ``k`` rows, so one task per file is bounded.
    """
    lines = model.select("cluster_id", format_centroid_line(fmt).alias("value"))
    if single_file is None:
        single_file = fmt == "csv"
    if single_file:
        lines.coalesce(1).sortWithinPartitions("cluster_id").select("value").write.text(path)
        return path
    k = lines.agg(F.max("cluster_id")).first()[0] + 1
    pairs = lines.rdd.map(lambda r: (int(r["cluster_id"]), r["value"]))
    pairs.partitionBy(k, lambda cluster: cluster).values().saveAsTextFile(path)
    return path
