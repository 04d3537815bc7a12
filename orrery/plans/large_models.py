"""Scoring against models that grow with the data, such as one centroid for every known point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions.vectors import feature_columns
from orrery.operators.nearest import nearest_of_many
from orrery.plans.vectors import D, TRAIN_BEFORE_MICROS, VALID_SQL, current_valid_points, dist_sql


def assign_large_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest earlier vector of each vector loaded since March 2026: ``point_id, centroid_id, sq_dist``.

    Every current valid vector loaded before that is a centroid of its own, so the model is as large as the data.
    """
    rows = current_valid_points(spark, tables_dir, keep=("loaded_at",)).select(
        F.col("point_id").alias("id"), F.array(*feature_columns(D)).alias("x"), (F.col("loaded_at") < F.timestamp_micros(F.lit(TRAIN_BEFORE_MICROS))).alias("known"))
    return nearest_of_many(rows.where("NOT known").select("id", "x"), rows.where("known").select("id", "x")).withColumnRenamed("id", "point_id")


# Reference SQL (DuckDB, tables as views).
ASSIGN_LARGE_MODEL_SQL = f"""WITH v AS (SELECT point_id, features, epoch_us(loaded_at) < {TRAIN_BEFORE_MICROS} AS known FROM ({VALID_SQL}))
  SELECT p.point_id, arg_min(c.point_id, (dist, c.point_id)) FILTER (WHERE c.point_id IS NOT NULL) AS centroid_id, min(dist) AS sq_dist
  FROM (SELECT * FROM v WHERE NOT known) p LEFT JOIN (SELECT * FROM v WHERE known) c ON true,
  LATERAL (SELECT {dist_sql('p.features', 'c.features', D)} AS dist) GROUP BY p.point_id"""
