"""Refitting a saved model: fit it anew on older points, compare both models on newer ones and save the better one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.operators.clustering import Model
from orrery.plans.kmeans import Fit, final_stats, lloyd, model_frame, persist_points
from orrery.plans.vectors import D, TRAIN_BEFORE_MICROS, TUPLE_MODEL, current_valid_points, saved_model
from orrery.session import scratch_path
from orrery.sources.local import small_frame
from orrery.sources.models import write_centroids
from orrery.sources.versions import publish


def refresh_model(train: DataFrame, test: DataFrame, saved: Model, path: str, max_iter: int = 100) -> dict[str, float | None]:
    """Refit ``saved`` on ``train`` and publish whichever model lies nearer to ``test`` as text files under ``path``.

    The refit starts from the saved centroids, so clusters keep their ids. It is chosen only if its mean squared distance is
    lower; without test points, or when both are equal, the saved model is published again. Returns the mean squared distance
    of the ``saved`` and the ``refit`` model (null without test points), the chosen one first.
    """
    d = len(saved[0])
    refit = lloyd(train, [Fit("refit", [list(c) for c in saved])], d, max_iter=max_iter)[0].centroids
    models = {"saved": saved, "refit": refit}
    stats = final_stats(test, [Fit(name, model) for name, model in models.items()], d)
    error = {name: sum(s.sse) / sum(s.size) if sum(s.size) else None for name, s in zip(models, stats)}
    order = sorted(models, key=lambda name: (error[name] or 0.0, name != "saved"))
    publish(model_frame(train.sparkSession, models[order[0]]), path, lambda model, folder: write_centroids(model, folder, "tuple"))
    return {name: error[name] for name in order}


def model_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the saved tuple model with the current vectors loaded before March 2026, tested on those loaded since:
    ``model, mean_sq_dist, chosen``. The saved model's own files stay as they are."""
    points = persist_points(current_valid_points(spark, tables_dir, keep=("loaded_at",)))
    older = F.col("loaded_at") < F.timestamp_micros(F.lit(TRAIN_BEFORE_MICROS))
    try:
        error = refresh_model(points.where(older), points.where(~older), saved_model(spark, tables_dir, TUPLE_MODEL), scratch_path(spark, "refreshed-model"))
    finally:
        points.unpersist()
    rows = [(name, value, place == 0) for place, (name, value) in enumerate(error.items())]
    return small_frame(spark, rows, "model string, mean_sq_dist double, chosen boolean")
