"""Alarms for the sources of a vector stream: a source drifts away from the saved model, or falls silent."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orrery.streaming import upsert
from orrery.streaming.jobs import _run, read_stream, scored_stream

DAY = timedelta(days=1)


def alarms_of(days: DataFrame, least_days: int = 7, deviations: float = 3.0) -> DataFrame:
    """All alarms that follow from daily summaries: ``source``, ``kind``, ``alarm_at``, ``value``.

    ``days`` has one row for each ``source`` and ``day``: the first and last arrival, and the number and summed distance of valid rows.
    ``drift``: the day's mean distance lies more than ``deviations`` standard deviations from the mean of the earlier days, of which
    there are at least ``least_days``. ``silent``: no row follows the last one within 24 hours; gaps that long always span midnight.
    """
    of_source = Window.partitionBy("source").orderBy("day")  # a row a day, however many rows the source has
    earlier = of_source.rowsBetween(Window.unboundedPreceding, -1)
    value = F.col("distance") / F.col("n")
    drift = (days.where("n > 0").withColumn("value", value).withColumn("known", F.count("value").over(earlier))
             .withColumn("apart", F.abs(F.col("value") - F.avg("value").over(earlier))).withColumn("usual", F.stddev_pop("value").over(earlier))
             .where((F.col("known") >= least_days) & (F.col("apart") > deviations * F.col("usual"))))
    silent = days.withColumn("next", F.lead("first_at").over(of_source)).where(F.col("next").isNull() | (F.col("next") > F.col("last_at") + F.lit(DAY)))
    return drift.select("source", F.lit("drift").alias("kind"), (F.col("day").cast("timestamp") + F.lit(DAY)).alias("alarm_at"), "value").unionByName(
        silent.select("source", F.lit("silent").alias("kind"), (F.col("last_at") + F.lit(DAY)).alias("alarm_at"), F.lit(None).cast("double").alias("value")))


def source_alarms(spark: SparkSession, vectors_path: str, model: list[list[float]], table_path: str, checkpoint: str | None = None, max_files: int | None = None) -> str:
    """Watch a stream of vector rows, in order of arrival, and write each alarm once, as soon as a later row has arrived.

    Each micro-batch is summed up by source and day before anything is grouped by source alone. Its alarms are those between the last
    arrival before it and its own. Both are written to folders of the batch, which a repeated batch writes anew: a restart from the
    checkpoint neither loses nor repeats an alarm. Copies of a row arrive at the same time and count once.
    """
    rows = read_stream(spark, vectors_path, max_files).withWatermark("arrived_at", "1 hour").dropDuplicates(["point_id", "loaded_at", "arrived_at"])
    scored = scored_stream(rows, model, keep=("source", "arrived_at"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        daily = batch.groupBy("source", F.to_date("arrived_at").alias("day")).agg(
            F.min("arrived_at").alias("first_at"), F.max("arrived_at").alias("last_at"), F.count("sq_dist").alias("n"), F.sum(F.sqrt("sq_dist")).alias("distance"))
        upsert.append_batch(daily, batch_id, f"{table_path}/days")
        seen = batch.sparkSession.read.parquet(f"{table_path}/days").where(F.col("batch") <= batch_id)
        now, before = seen.agg(F.max("last_at"), F.max(F.when(F.col("batch") < batch_id, F.col("last_at")))).first()
        days = seen.groupBy("source", "day").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("n").alias("n"), F.sum("distance").alias("distance"))
        due = F.col("alarm_at") < F.lit(now)
        upsert.append_batch(alarms_of(days).where(due & (F.col("alarm_at") >= F.lit(before)) if before else due), batch_id, f"{table_path}/alarms")

    return _run(scored.writeStream.foreachBatch(sink), "source-alarms", spark, checkpoint)


def read_alarms(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(f"{table_path}/alarms").select("source", "kind", "alarm_at", "value")
