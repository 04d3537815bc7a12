"""Saved models and assignments: scans and sinks of their text forms, shifts between checkpoints, label means and
scoring of vectors against a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orrery.functions.hashing import seeded_hash
from orrery.functions.vectors import feature_columns, is_valid_vector
from orrery.operators import clustering as CL
from orrery.operators import points as P
from orrery.operators import vectors as V
from orrery.operators.ranking import number_in_order
from orrery.plans.vectors import (CURRENT_SQL, D, RUN_PREFIX, TUPLE_MODEL, VALID_SQL, current_rows,
                                  current_valid_points, nearest_sql, saved_model, tuple_model_sql)
from orrery.session import scratch_path
from orrery.sources import assignments as A
from orrery.sources.models import parse_model_lines, read_model_files, write_centroids
from orrery.sources.tables import load_table

SEED = 42


def model_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "model_files")


def read_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved model, csv or tuple form: ``model, format, cluster_id, centroid, labels``."""
    return parse_model_lines(model_lines(spark, tables_dir))


def _model_frame(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    models = read_centroids(spark, tables_dir)
    return models.where(F.col("model") == name).select("cluster_id", "centroid")


def centroid_shift(spark: SparkSession, tables_dir: str, old_step: int = 2, new_step: int = 3,
                   k: int = 8) -> DataFrame:
    """Movement of each cluster between two checkpoints of the saved 16-dimension run, with both stop flags:
    ``cluster_id, shift, sq_shift, max_rule_met, total_rule_met``."""
    old = _model_frame(spark, tables_dir, f"{RUN_PREFIX}{old_step}")
    new = _model_frame(spark, tables_dir, f"{RUN_PREFIX}{new_step}")
    return CL.centroid_shift(old, new, k, D)


def label_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean vector and count of current valid vectors per non-null label; labels in code-point order are
    clusters 0, 1, ...: ``cluster_id, label, centroid, size``. One partial-then-final aggregate."""
    points = current_valid_points(spark, tables_dir, keep=("label",)).where(F.col("label").isNotNull())
    means = points.groupBy("label").agg(F.count(F.lit(1)).alias("size"),
                                        *[F.avg(c).alias(c) for c in feature_columns(D)])
    numbered = number_in_order(means, "label", "cluster_id")
    return numbered.select("cluster_id", "label", F.array(*[F.col(c) for c in feature_columns(D)]).alias("centroid"),
                           "size")


def write_centroids_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the label-mean model as one csv text file in cluster order; returns the written ``cluster_id, line``
    (line position is the cluster id)."""
    model = label_means(spark, tables_dir).select("cluster_id", "centroid", F.array("label").alias("labels"))
    path = write_centroids(model, scratch_path(spark, "centroids-csv"), "csv")
    lines = read_model_files(spark, path)
    return lines.select((F.col("line_no") - 1).cast("int").alias("cluster_id"), F.col("value").alias("line"))


def write_centroids_tuple(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the label-mean model in tuple form, one part file per cluster in name order; returns the written
    ``cluster_id, line`` (cluster id = rank of the file name)."""
    model = label_means(spark, tables_dir).select("cluster_id", "centroid")
    path = write_centroids(model, scratch_path(spark, "centroids-tuple"), "tuple")
    lines = read_model_files(spark, path)
    rank = F.dense_rank().over(Window.orderBy("file_path")) - 1
    return lines.select(rank.cast("int").alias("cluster_id"), F.col("value").alias("line"))


def read_assignments(spark: SparkSession, tables_dir: str, d: int = 4) -> DataFrame:
    """Saved assignment lines read back: ``file_path, line_no, iteration, cluster_id, features, label``."""
    lines = load_table(spark, tables_dir, "assignment_lines")
    parsed = A.parse_assignment_lines(lines, d)
    return parsed.select("file_path", "line_no", "iteration", "cluster_id", "features", "label")


def write_assignments(spark: SparkSession, tables_dir: str, k: int = 3, d: int = 4) -> DataFrame:
    """Parse the point lines, put each in a hashed random cluster out of 3 and write the assignment text files;
    returns ``line_id, cluster_id, line`` of the written lines."""
    lines = load_table(spark, tables_dir, "point_lines").select("line_id", "value")
    kept = P.finite_points(lines, d, keep=("line_id", "value"))
    assigned = kept.select("line_id", F.pmod(seeded_hash("line_id", SEED), F.lit(k)).cast("int").alias("cluster_id"),
                           P.line_fields(F.col("value")).alias("fields"))
    A.write_assignments(assigned, scratch_path(spark, "assignments"))
    return assigned.select("line_id", "cluster_id",
                           A.format_assignment_line(F.col("cluster_id"), F.col("fields")).alias("line"))


def score_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every current vector against the saved tuple model read from its text files; rows that cannot be
    clustered get null scores. The scores are written as a Parquet table and read back:
    ``point_id, cluster_id, sq_dist``."""
    model = saved_model(spark, tables_dir, TUPLE_MODEL)
    rows = current_rows(spark, tables_dir).withColumn("_valid", is_valid_vector(F.col("features"), D))
    points = V.to_coordinates(rows, D, keep=("point_id", "_valid"))
    scored = CL.assign_clusters(points, model, valid_col="_valid").select("point_id", "cluster_id", "sq_dist")
    path = scratch_path(spark, "vector-scores")
    scored.write.parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB, tables as views) for the exactly defined model and assignment jobs.
_TUPLE_CENTROID_SQL = """list_transform(string_split(regexp_replace(value, '^\\(|\\)\\s*$', '', 'g'), ', '),
  lambda x: TRY_CAST(x AS DOUBLE))"""
READ_CENTROIDS_SQL = f"""SELECT regexp_replace(file_path, '/[^/]*$', '') AS model, 'tuple' AS format,
  (dense_rank() OVER (PARTITION BY regexp_replace(file_path, '/[^/]*$', '') ORDER BY file_path) - 1)::INT AS cluster_id,
  {_TUPLE_CENTROID_SQL} AS centroid, NULL::VARCHAR[] AS labels FROM model_files WHERE starts_with(value, '(')
UNION ALL
SELECT file_path AS model, 'csv' AS format, (line_no - 1)::INT AS cluster_id,
  list_transform(f[1:len(f) - 1], lambda x: TRY_CAST(x AS DOUBLE)) AS centroid,
  CASE WHEN f[len(f)] = '' THEN []::VARCHAR[] ELSE string_split(f[len(f)], '+') END AS labels
  FROM (SELECT *, string_split(value, ',') AS f FROM model_files WHERE NOT starts_with(value, '('))"""
_SHIFT_SQL = f"""SELECT o.cluster_id, {' + '.join(f'(o.c[{j}] - n.c[{j}]) * (o.c[{j}] - n.c[{j}])' for j in range(1, D + 1))} AS sq_shift
  FROM (%s) o JOIN (%s) n USING (cluster_id)""" % (
    f"SELECT (line_no - 1)::INT AS cluster_id, list_transform(string_split(value, ',')[1:{D}], lambda x: x::DOUBLE) AS c FROM model_files WHERE file_path = '{RUN_PREFIX}2'",
    f"SELECT (line_no - 1)::INT AS cluster_id, list_transform(string_split(value, ',')[1:{D}], lambda x: x::DOUBLE) AS c FROM model_files WHERE file_path = '{RUN_PREFIX}3'")
CENTROID_SHIFT_SQL = f"""SELECT cluster_id, sqrt(sq_shift) AS shift, sq_shift,
  max(sqrt(sq_shift)) OVER () <= 0.01 * sqrt(8 * {D}) AS max_rule_met, sum(sq_shift) OVER () <= 1e-6 AS total_rule_met
  FROM ({_SHIFT_SQL})"""
LABEL_MEANS_SQL = f"""SELECT (row_number() OVER (ORDER BY label) - 1)::INT AS cluster_id, label,
  [{', '.join(f'avg(features[{j}])' for j in range(1, D + 1))}] AS centroid, count(*)::BIGINT AS size
  FROM ({VALID_SQL}) WHERE label IS NOT NULL GROUP BY label"""
_NUM_RE = "\\s*[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\\s*"
READ_ASSIGNMENTS_SQL = f"""SELECT file_path, line_no, regexp_extract(file_path, 'iteration([0-9]+)', 1)::INT AS iteration,
  (regexp_extract(value, '^([0-9]+),\\t', 1)::INT - 1) AS cluster_id,
  [{', '.join(f'TRY_CAST(trim(f[{j}]) AS DOUBLE)' for j in range(1, 5))}] AS features, f[5] AS label
  FROM (SELECT *, string_split(regexp_extract(value, '^[0-9]+,\\t(.*)$', 1), ',') AS f FROM assignment_lines
        WHERE regexp_matches(value, '^[0-9]+,\\t'))
  WHERE len(f) = 5 AND {' AND '.join(f"regexp_full_match(f[{j}], '{_NUM_RE}')" for j in range(1, 5))}"""
_POINT_FIELDS_SQL = "string_split(regexp_replace(value, ',+$', ''), ',')"
WRITE_ASSIGNMENTS_SQL = f"""SELECT line_id, cluster_id, (cluster_id + 1)::VARCHAR || ',' || chr(9) || array_to_string(f, ',') AS line
  FROM (SELECT line_id, f, (('0x' || substr(md5('42:' || line_id::VARCHAR), 1, 8))::BIGINT % 3)::INT AS cluster_id
        FROM (SELECT line_id, {_POINT_FIELDS_SQL} AS f FROM point_lines)
        WHERE len(f) = 5 AND {' AND '.join(f"regexp_full_match(f[{j}], '{_NUM_RE}')" for j in range(1, 5))}
          AND {' AND '.join(f'isfinite(TRY_CAST(trim(f[{j}]) AS DOUBLE))' for j in range(1, 5))})"""
SCORE_VECTORS_JOB_SQL = f"""SELECT c.point_id, s.cluster_id, s.sq_dist FROM ({CURRENT_SQL}) c LEFT JOIN (
  {nearest_sql(VALID_SQL, tuple_model_sql(TUPLE_MODEL))}) s USING (point_id)"""
