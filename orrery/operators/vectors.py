"""Vector rows: current version per point, validation, and the coordinate layout used while clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.functions.vectors import element, feature_columns, invalid_reason, is_valid_vector


def vector_versions(rows: DataFrame) -> DataFrame:
    """One row per ``(point_id, loaded_at)``: that version's latest-arriving row.

    Copies of a row (same point, version and arrival) are identical, so ``max_by`` may pick any of them. The
    aggregate is partial before the shuffle, so re-delivered copies collapse inside each task.
    """
    payload = F.struct("features", "label", "source", "arrived_at")
    return (rows.groupBy("point_id", "loaded_at")
            .agg(F.max_by(payload, F.col("arrived_at")).alias("row"))
            .select("point_id", "loaded_at", "row.*"))


def current_from_versions(versions: DataFrame) -> DataFrame:
    """One row per ``point_id``: the newest version (latest ``loaded_at``), and ``versions`` seen."""
    payload = F.struct("features", "label", "source", "loaded_at", "arrived_at")
    return (versions.groupBy("point_id")
            .agg(F.max_by(payload, F.struct("loaded_at", "arrived_at")).alias("row"),
                 F.count(F.lit(1)).cast("int").alias("versions"))
            .select("point_id", "row.*", "versions"))


def latest_rows(rows: DataFrame, columns: tuple[str, ...] = ("features", "label", "source")) -> DataFrame:
    """One row per ``point_id``: its newest version (``loaded_at``), then its latest arrival, in one partial-then-
    final aggregate (a single shuffle; copies and many versions of a point collapse on the map side). Only
    ``columns`` and the two times are read and moved."""
    payload = F.struct(*columns, "loaded_at", "arrived_at")
    return (rows.groupBy("point_id").agg(F.max_by(payload, F.struct("loaded_at", "arrived_at")).alias("row"))
            .select("point_id", "row.*"))


def upsert_versions(existing: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge new vector rows into a stored version table keyed by ``(point_id, loaded_at)``.

    Keeping one row per version (not just per point) is what lets ``versions`` stay exact across upserts; an
    older version arriving late never replaces a newer one because the current row is chosen by version time.
    """
    cols = ["point_id", "loaded_at", "features", "label", "source", "arrived_at"]
    merged = updates.select(*cols)
    if existing is not None:
        merged = existing.select(*cols).unionByName(merged)
    return vector_versions(merged)


def valid_vectors(df: DataFrame, d: int, col: str = "features") -> DataFrame:
    """Rows whose features can be clustered: non-null, ``d`` long, every element finite and non-null."""
    return df.where(is_valid_vector(F.col(col), d))


def vector_quality(rows: DataFrame, d: int) -> DataFrame:
    """Every distinct row that cannot be clustered, with the first reason: ``point_id, loaded_at, arrived_at,
    reason``. Invalid rows are filtered before the de-duplicating shuffle."""
    flagged = rows.select("point_id", "loaded_at", "arrived_at", invalid_reason(F.col("features"), d).alias("reason"))
    return flagged.where(F.col("reason").isNotNull()).dropDuplicates(["point_id", "loaded_at", "arrived_at"])


def to_coordinates(df: DataFrame, d: int, col: str = "features", keep: tuple[str, ...] = ()) -> DataFrame:
    """Spread an array column into ``d`` double columns ``_f0 .. _f{d-1}``.

    Scalar columns cache as plain column batches and are read by generated code without array decoding, which
    keeps every k-means step cheap.
    """
    coords = [element(F.col(col), j).cast("double").alias(name) for j, name in enumerate(feature_columns(d))]
    return df.select(*keep, *coords)
