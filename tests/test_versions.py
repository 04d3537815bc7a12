"""Stored tables that deliveries are merged into."""

from pyspark.sql import functions as F

from orrery.plans.vectors import upsert_vectors
from orrery.plans.words import add_to_totals, invalid_saved_count_lines
from orrery.sources.tables import load_table
from orrery.sources.versions import publish


def test_vector_deliveries_in_any_order_give_the_same_table(spark, sf0001, tmp_path):
    rows = load_table(spark, sf0001, "vectors")
    late, early = rows.where(F.pmod("point_id", F.lit(3)) != 0), rows.where("loaded_at < '2026-02-15'")
    whole = {r["point_id"]: r for r in upsert_vectors(spark, str(tmp_path / "whole"), rows).collect()}
    for delivery in (late, early, rows, early):
        merged = upsert_vectors(spark, str(tmp_path / "parts"), delivery)
    got = {r["point_id"]: r for r in merged.collect()}
    assert got.keys() == whole.keys()
    assert all(repr(got[i]) == repr(whole[i]) for i in whole)  # repr: NaN equals itself


def test_word_totals_grow_with_each_delivery(spark, tmp_path):
    totals = str(tmp_path / "totals")
    saved = spark.createDataFrame([("(a,2)",), ("(b,c,1)",), ("(cut",)], "value string")
    publish(saved, totals, lambda lines, path: lines.write.text(path))
    add_to_totals(spark, totals, spark.createDataFrame([("a  d",), (None,)], "value string"))
    sums = add_to_totals(spark, totals, spark.createDataFrame([("d a b,c",)], "value string"))
    assert {r["word"]: r["count"] for r in sums.collect()} == {"a": 4, "b,c": 2, "d": 2}


def test_unreadable_count_lines_are_listed(spark, sf0001):
    listed = {(r["file_path"], r["line_no"]) for r in invalid_saved_count_lines(spark, sf0001).collect()}
    saved = load_table(spark, sf0001, "saved_counts").collect()
    assert listed == {(r["file_path"], r["line_no"]) for r in saved
                      if not (r["value"].startswith("(") and r["value"].endswith(")") and r["value"][:-1].rpartition(",")[2].isdecimal())}
