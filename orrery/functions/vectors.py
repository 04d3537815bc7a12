"""Vector checks and distance expressions.

Checks are plain column expressions, so they run inside whole-stage code generation before any Python sees a
row; rows that fail them never reach the clustering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def feature_columns(d: int, prefix: str = "_f") -> list[str]:
    """Names of the scalar coordinate columns a point table carries while it is clustered."""
    return [f"{prefix}{j}" for j in range(d)]


def element(col: Column, j: int) -> Column:
    """Element ``j`` (0-based) of an array; null when the array is shorter, never an error."""
    return F.get(col, j)


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(INF))


def is_valid_vector(col: Column, d: int) -> Column:
    """True when the array is non-null, has exactly ``d`` elements and all are finite, non-null numbers.

    One ``forall`` over the array keeps the predicate a single expression, so the optimizer's constraint
    inference stays small even when the elements are later projected into ``d`` separate columns.
    """
    return F.coalesce(col.isNotNull() & (F.size(col) == d) & F.forall(col, _finite), F.lit(False))


def invalid_reason(col: Column, d: int) -> Column:
    """First reason an array cannot be clustered, or null when it can.

    Reasons in order: ``null_features``, ``wrong_length``, ``null_element``, ``non_finite``.
    """
    return (F.when(col.isNull(), F.lit("null_features"))
            .when(F.size(col) != d, F.lit("wrong_length"))
            .when(F.exists(col, lambda x: x.isNull()), F.lit("null_element"))
            .when(~F.forall(col, _finite), F.lit("non_finite")))


def sq_dist_to(coords: Sequence[Column], centroid: Sequence[float | Column]) -> Column:
    """Squared Euclidean distance between a point's coordinates and one centroid (literals or columns)."""
    total = None
    for x, c in zip(coords, centroid, strict=True):
        diff = x - (c if isinstance(c, Column) else F.lit(float(c)))
        term = diff * diff
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)
