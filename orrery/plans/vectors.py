"""Preparing the vector table for clustering: current versions, validation and the saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orrery.operators import vectors as V
from orrery.session import scratch_path
from orrery.sources.models import model_centroids
from orrery.sources.tables import load_table
from orrery.sources.versions import current_folder, publish

D = 16  # dimensions of the vector table
SEED_MODEL = "init/vec16-k12/centroids"
TUPLE_MODEL = "models/vec16-k12-tuple"
RUN_PREFIX = "runs/vec16-k8/centroid"
TRAIN_BEFORE_MICROS = 1_772_323_200_000_000  # 2026-03-01 00:00:00 UTC, the training cut-off of time splits


def current_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current row of every point: ``point_id, features, label, source, loaded_at, arrived_at``."""
    return V.latest_rows(load_table(spark, tables_dir, "vectors"))


def current_valid_points(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ("label",)) -> DataFrame:
    """Current valid vectors as ``point_id, *keep, _f0 .. _f15``."""
    payload = ("features", *(c for c in keep if c in ("label", "source")))
    valid = V.valid_vectors(V.latest_rows(load_table(spark, tables_dir, "vectors"), payload), D)
    return V.to_coordinates(valid, D, keep=("point_id", *keep))


def saved_model(spark: SparkSession, tables_dir: str, name: str, d: int = D) -> list[list[float]]:
    return model_centroids(load_table(spark, tables_dir, "model_files"), name, d)


def upsert_vectors(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Merge delivered vector rows into the version table at ``path`` and return the current row of every point. Deliveries
    may come in any order and more than once."""
    stored = current_folder(spark, path)
    merged = V.upsert_versions(spark.read.parquet(stored) if stored else None, rows)
    return V.current_from_versions(spark.read.parquet(publish(merged, path)))


def current_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert of all vector rows into a new table, and the current row per point read from it:
    ``point_id, features, label, source, loaded_at, versions``."""
    current = upsert_vectors(spark, scratch_path(spark, "vector-versions"), load_table(spark, tables_dir, "vectors"))
    return current.select("point_id", "features", "label", "source", "loaded_at", "versions")


def vector_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that cannot be clustered, written to a quarantine table and read back:
    ``point_id, loaded_at, arrived_at, reason``."""
    bad = V.vector_quality(load_table(spark, tables_dir, "vectors"), D)
    path = scratch_path(spark, "vector-quarantine")
    bad.write.parquet(path)
    return spark.read.parquet(path)


CURRENT_SQL = """SELECT point_id, r.features AS features, r.label AS label, r.source AS source, r.loaded_at AS loaded_at,
  versions FROM (SELECT point_id,
    arg_max({'features': features, 'label': label, 'source': source, 'loaded_at': loaded_at}, (loaded_at, arrived_at)) AS r,
    count(DISTINCT loaded_at)::INT AS versions FROM vectors GROUP BY point_id)"""
VALID_SQL = f"""SELECT * FROM ({CURRENT_SQL}) WHERE features IS NOT NULL AND len(features) = 16
  AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))"""
VECTOR_QUALITY_SQL = """SELECT DISTINCT point_id, loaded_at, arrived_at, CASE
  WHEN features IS NULL THEN 'null_features' WHEN len(features) <> 16 THEN 'wrong_length'
  WHEN list_bool_or(list_transform(features, lambda x: x IS NULL)) THEN 'null_element'
  WHEN list_bool_or(list_transform(features, lambda x: NOT isfinite(x))) THEN 'non_finite' END AS reason
  FROM vectors WHERE features IS NULL OR len(features) <> 16
  OR list_bool_or(list_transform(features, lambda x: x IS NULL OR NOT isfinite(x)))"""


def dist_sql(a: str, b: str, d: int) -> str:
    return " + ".join(f"({a}[{j}] - {b}[{j}]) * ({a}[{j}] - {b}[{j}])" for j in range(1, d + 1))


def csv_model_sql(path: str, d: int = D) -> str:
    """Reference SQL of a csv-form model file: ``cluster_id, c`` (the first ``d`` comma fields)."""
    return f"""SELECT (line_no - 1)::INT AS cluster_id,
  list_transform(string_split(value, ',')[1:{d}], lambda x: x::DOUBLE) AS c FROM model_files WHERE file_path = '{path}'"""


def tuple_model_sql(folder: str) -> str:
    """Reference SQL of a tuple-form model folder: ``cluster_id, c`` numbered by file name."""
    return f"""SELECT (row_number() OVER (ORDER BY file_path) - 1)::INT AS cluster_id,
  list_transform(string_split(regexp_replace(value, '^\\(|\\)\\s*$', '', 'g'), ', '), lambda x: x::DOUBLE) AS c
  FROM model_files WHERE starts_with(file_path, '{folder}/')"""


def nearest_sql(points_sql: str, model_sql: str, d: int = D) -> str:
    """Reference SQL of the nearest-centroid join: ``point_id, cluster_id, sq_dist``, ties to the lower id."""
    return f"""SELECT point_id, arg_min(cluster_id, (dist, cluster_id)) AS cluster_id, min(dist) AS sq_dist FROM (
  SELECT p.point_id, m.cluster_id, {dist_sql('p.features', 'm.c', d)} AS dist
  FROM ({points_sql}) p CROSS JOIN ({model_sql}) m) GROUP BY point_id"""
