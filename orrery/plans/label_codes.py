"""Label codes that last: a stored dictionary to which new labels are added while known codes stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.operators.ranking import number_in_order
from orrery.operators.sampling import weighted_sample
from orrery.plans.specimens import specimens
from orrery.session import scratch_path
from orrery.sources.versions import current_folder, publish


def add_labels(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Give the labels of ``rows`` (``label``, ``day``) that the dictionary at ``path`` lacks the next free codes; returns all of it.

    ``rows`` may hold many deliveries: new labels are numbered by the day that brought them (rows without a day come last), then by
    code point. So adding deliveries together, one by one, or again gives the same codes. Null labels get none.
    """
    first = rows.where("label IS NOT NULL").groupBy("label").agg(F.min("day").alias("first_day"))
    stored, start = current_folder(spark, path), 0
    if stored:
        known = spark.read.parquet(stored)
        first, start = first.join(known, "label", "left_anti"), known.count()
    place = F.struct(F.col("first_day").isNull().alias("undated"), "first_day", "label")
    new = number_in_order(first.withColumn("place", place), "place", "number").select("label", (F.col("number") + start).cast("int").alias("label_code"), "first_day")
    return spark.read.parquet(publish(known.unionByName(new) if stored else new, path))


def stable_label_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label dictionary after all deliveries of specimens: ``label, label_code, first_day``. Every specimen is also written with
    its label's code, -1 for a missing label."""
    rows = specimens(spark, tables_dir).select("specimen_id", "label", F.to_date("collected_at").alias("day"))
    codes = add_labels(spark, scratch_path(spark, "label-codes"), rows)
    coded = rows.join(codes.select("label", "label_code"), "label", "left").select("specimen_id", "label", F.coalesce("label_code", F.lit(-1)).alias("label_code"))
    coded.write.parquet(scratch_path(spark, "coded-specimens"))
    return codes


def weighted_specimen_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten specimens of each site to measure again, heavier ones more likely: ``site, rank, specimen_id, weight_g``."""
    return weighted_sample(specimens(spark, tables_dir), "site", "specimen_id", "weight_g", 10).select("site", "rank", "specimen_id", "weight_g")


# Reference SQL (DuckDB, tables as views).
STABLE_LABEL_CODES_SQL = """SELECT label, (row_number() OVER (ORDER BY first_day NULLS LAST, label) - 1)::INT AS label_code, first_day
  FROM (SELECT label, min(collected_at::DATE) AS first_day FROM specimens WHERE label IS NOT NULL GROUP BY label)"""
WEIGHTED_SPECIMEN_SAMPLE_SQL = """SELECT site, (row_number() OVER (PARTITION BY site ORDER BY draw, specimen_id))::INT AS rank, specimen_id, weight_g
  FROM (SELECT *, -ln((('0x' || substr(md5('42:' || specimen_id::VARCHAR), 1, 8))::BIGINT + 0.5) / 4294967296) / weight_g AS draw
        FROM specimens WHERE isfinite(weight_g) AND weight_g > 0) QUALIFY rank <= 10"""
