"""A stored table that jobs replace as a whole: each new version is written beside the old one, then published.

Readers see the version published last. A job that fails while writing leaves the current version as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from orrery.sources.local import small_frame


def _published(spark: SparkSession, path: str) -> tuple[int, str | None]:
    try:
        newest = spark.read.parquet(f"{path}/published").orderBy("version", ascending=False).first()
    except AnalysisException:
        newest = None  # nothing has been published yet
    return (newest["version"], newest["folder"]) if newest else (0, None)


def current_folder(spark: SparkSession, path: str) -> str | None:
    """The folder of the current version, or None before the first one."""
    name = _published(spark, path)[1]
    return name and f"{path}/{name}"


def publish(table: DataFrame, path: str, write: Callable[[DataFrame, str], object] | None = None) -> str:
    """Write ``table`` (as Parquet, or by ``write(table, folder)``) and make it the current version; returns its folder."""
    spark = table.sparkSession
    version = _published(spark, path)[0] + 1
    name = f"version-{version}-{uuid.uuid4().hex[:8]}"
    if write:
        write(table, f"{path}/{name}")
    else:
        table.write.parquet(f"{path}/{name}")
    small_frame(spark, [(version, name)], "version int, folder string").write.mode("append").parquet(f"{path}/published")
    return f"{path}/{name}"
