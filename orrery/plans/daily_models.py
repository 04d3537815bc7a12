"""k-means over any range of days, from one small stored summary per day instead of the points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.operators import vectors as V
from orrery.operators.summaries import SUMMARY_ROWS, cluster_summaries, summarise
from orrery.plans.vectors import D, SEED_MODEL, saved_model
from orrery.session import scratch_path
from orrery.sources.tables import load_table
from orrery.sources.versions import current_folder, publish


def store_daily_summaries(spark: SparkSession, path: str, points: DataFrame, d: int = D, most_rows: int = SUMMARY_ROWS) -> str:
    """Summarise ``points`` (``day``, ``id``, ``x``) and add them to the table at ``path``; returns the new version's folder.

    ``points`` must hold whole days. A day that the table has already is replaced, so a job can be repeated.
    """
    new = summarise(points, "day", d, most_rows)
    stored = current_folder(spark, path)
    if stored:
        new = new.unionByName(spark.read.parquet(stored).join(points.select("day").distinct(), "day", "left_anti"))
    return publish(new, path)


def fit_days(spark: SparkSession, path: str, start: list[list[float]], first_day: str, last_day: str) -> DataFrame:
    """Centroids of all points from ``first_day`` to ``last_day``, fitted from the stored summaries: ``cluster_id, centroid``."""
    days = spark.read.parquet(current_folder(spark, path)).where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return cluster_summaries(days.withColumn("period", F.lit(0)), "period", start).drop("period")


def kmeans_daily_summaries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means of every calendar month of vector versions from the saved seed model: ``month, cluster_id, centroid``.

    One summary per load day is stored first, and the months are fitted from these alone.
    """
    versions = V.valid_vectors(V.vector_versions(load_table(spark, tables_dir, "vectors")), D)
    # Versions of a point on one day need random numbers of their own.
    points = versions.select(F.to_date("loaded_at").alias("day"), F.concat_ws(":", "point_id", F.unix_micros("loaded_at")).alias("id"), F.col("features").alias("x"))
    folder = store_daily_summaries(spark, scratch_path(spark, "daily-summaries"), points)
    summaries = spark.read.parquet(folder).withColumn("month", F.trunc("day", "month"))
    return cluster_summaries(summaries, "month", saved_model(spark, tables_dir, SEED_MODEL))
