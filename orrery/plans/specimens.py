"""Jobs over the wide specimen table: feature projection, label encoding and clustering of the measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions.vectors import feature_columns
from orrery.operators import clustering as CL
from orrery.operators.ranking import number_in_order
from orrery.plans.kmeans import Fit, final_stats, fit_auto, lloyd, model_frame, persist_points
from orrery.session import scratch_path
from orrery.sources.tables import load_table

MEASUREMENTS = ("outer_len", "outer_wid", "inner_len", "inner_wid")
D = len(MEASUREMENTS)
SEED = 42


def assemble_features(df: DataFrame, cols: tuple[str, ...] = MEASUREMENTS, label_col: str = "label",
                      id_col: str = "specimen_id") -> DataFrame:
    """``id, features, label``: the measurement columns as one double array (nulls stay null elements)."""
    return df.select(id_col, F.array(*[F.col(c).cast("double") for c in cols]).alias("features"), label_col)


def encode_labels(df: DataFrame, label_col: str = "label", id_col: str = "specimen_id") -> DataFrame:
    """``id, label, label_code``: distinct non-null labels numbered 0, 1, ... in code-point order; null is -1.

    The codes are joined back by label (adaptive execution broadcasts the code table when it is small).
    """
    labels = df.where(F.col(label_col).isNotNull()).select(label_col).distinct()
    joined = df.select(id_col, label_col).join(number_in_order(labels, label_col, "label_code"), label_col, "left")
    return joined.select(id_col, label_col, F.coalesce(F.col("label_code"), F.lit(-1)).alias("label_code"))


def specimens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "specimens")


def measured_points(df: DataFrame, keep: tuple[str, ...] = ("specimen_id",)) -> DataFrame:
    """Rows with every measurement present, as ``*keep, _f0 .. _f3``."""
    complete = df.dropna(subset=list(MEASUREMENTS))
    coords = [F.col(c).cast("double").alias(n) for c, n in zip(MEASUREMENTS, feature_columns(D), strict=True)]
    return complete.select(*keep, *coords)


def assemble_specimen_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``specimen_id, features, label`` for every specimen."""
    return assemble_features(specimens(spark, tables_dir))


def encode_specimen_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``specimen_id, label, label_code`` for every specimen."""
    return encode_labels(specimens(spark, tables_dir))


def specimen_kmeans(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """Sample-seeded k-means (k = 6, total-shift rule) of the complete measurements:
    ``cluster_id, centroid, size, labels, steps``; size and labels are of the rows nearest the final centroids."""
    points = persist_points(measured_points(specimens(spark, tables_dir), keep=("specimen_id", "label")))
    try:
        fit = Fit("fit", CL.sample_seeds(points, k, D, "specimen_id", SEED))
        lloyd(points, [fit], D)
        final = CL.cluster_stats(CL.assign_clusters(points, fit.centroids, D), k, D, label_col="label")
    finally:
        points.unpersist()
    return model_frame(spark, fit.centroids, {"size": final.size, "labels": final.labels, "steps": [fit.steps] * k},
                       {"size": "bigint", "labels": "array<string>", "steps": "int"})


def kmeans_plus_plus_job(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Encode labels, fit k-means with spread-out seeding (k = 3) on the complete measurements, write every used
    row's cluster (and label code) as a predictions table plus the step count, and return
    ``cluster_id, centroid, size``."""
    rows = specimens(spark, tables_dir)
    coded = encode_labels(rows).select("specimen_id", "label_code")
    points = persist_points(measured_points(rows))
    try:
        fit = fit_auto(points, k, D, seed=SEED)
        assigned = CL.assign_clusters(points, fit.centroids, D)
        out = scratch_path(spark, "specimen-predictions")
        assigned.select("specimen_id", "cluster_id").join(coded, "specimen_id").write.parquet(f"{out}/predictions")
        final = final_stats(points, [fit], D)[0]
        spark.range(1).select(F.lit(fit.steps).alias("steps")).write.parquet(f"{out}/steps")
    finally:
        points.unpersist()
    return model_frame(spark, fit.centroids, {"size": final.size}, {"size": "bigint"})


# Reference SQL (DuckDB, tables as views).
ASSEMBLE_SPECIMEN_FEATURES_SQL = """SELECT specimen_id, [outer_len, outer_wid, inner_len, inner_wid]::DOUBLE[] AS features,
  label FROM specimens"""
ENCODE_SPECIMEN_LABELS_SQL = """SELECT s.specimen_id, s.label, coalesce(c.code, -1)::INT AS label_code FROM specimens s
  LEFT JOIN (SELECT label, (row_number() OVER (ORDER BY label) - 1)::INT AS code
             FROM (SELECT DISTINCT label FROM specimens WHERE label IS NOT NULL)) c USING (label)"""
