"""Tables written by streaming micro-batches, without an external table format.

Each micro-batch writes its rows to a folder of its own and replaces that folder if it runs again after a failure, so a
restart from the checkpoint never repeats rows. In a keyed table, a key's newest row wins. From time to time the rows so far
are merged, so reading takes the last merge and the few batches after it however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGE_EVERY = 50  # batches


def append_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows; a batch that runs again replaces them."""
    batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")


def write_batch(batch: DataFrame, batch_id: int, path: str, keys: Sequence[str], order: Sequence[str],
                merge_every: int = MERGE_EVERY) -> None:
    """Write one micro-batch's changed rows of a keyed table; every ``merge_every`` batches, merge the rows so far."""
    append_batch(batch, batch_id, f"{path}/changes")
    if (batch_id + 1) % merge_every == 0:
        merged = _newest(_rows(batch.sparkSession, path, batch_id), keys, order)
        merged.write.mode("overwrite").parquet(f"{path}/merged/upto={batch_id}")


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str],
                columns: Sequence[str]) -> DataFrame:
    """Current table: per key, the row with the greatest ``order`` tuple."""
    return _newest(_rows(spark, path), keys, order).select(*columns)


def _newest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    payload = F.struct(*[F.col(c) for c in rows.columns if c not in keys])
    return rows.groupBy(*keys).agg(F.max_by(payload, F.struct(*order)).alias("_row")).select(*keys, "_row.*")


def _rows(spark: SparkSession, path: str, last: int | None = None) -> DataFrame:
    """The last merge and the changes after it, up to batch ``last``.

    A merge counts once a later batch exists: that batch began after the merge was complete.
    """
    changes = spark.read.parquet(f"{path}/changes")
    if last is None:
        last = changes.agg(F.max("batch")).first()[0]
    changes = changes.where(F.col("batch") <= last)
    try:
        merged = spark.read.parquet(f"{path}/merged").where(F.col("upto") < last)
        start = merged.agg(F.max("upto")).first()[0]
    except AnalysisException:
        start = None  # nothing has been merged yet
    if start is None:
        return changes.drop("batch")
    return merged.where(F.col("upto") == start).drop("upto").unionByName(changes.where(F.col("batch") > start).drop("batch"))
