import numpy as np
import pytest
from pyspark.sql import functions as F

from orrery.functions.vectors import feature_columns
from orrery.operators.clustering import sample_seeds
from orrery.plans import bounded_kmeans
from orrery.plans.kmeans import Fit, lloyd
from orrery.plans.vectors import D, TUPLE_MODEL, current_valid_points, saved_model
from orrery.session import scratch_path
from orrery.streaming.alarms import read_alarms, source_alarms
from tests.helpers import assert_same_bag, spark_rows

COLUMNS = ["source", "kind", "alarm_at", "value"]


def compare_fits(points, seeds, d, **rule):
    plain, bounded = Fit("plain", seeds, **rule), Fit("bounded", seeds, **rule)
    lloyd(points, [plain], d)
    skipped = bounded_kmeans.bounded_lloyd(points, bounded)
    assert (bounded.steps, bounded.converged, len(skipped)) == (plain.steps, plain.converged, plain.steps)
    assert all(np.allclose(a, b, rtol=1e-9, atol=1e-12) for a, b in zip(plain.history, bounded.history))
    return skipped


def test_bounds_change_nothing_but_the_work(spark, sf001):
    points = current_valid_points(spark, sf001, keep=()).persist()
    skipped = compare_fits(points, sample_seeds(points, 12, D, "point_id"), D)
    assert skipped[0] == 0 and max(skipped) > 0.5


def test_bounds_with_ties_copies_and_empty_clusters(spark):
    x = np.random.default_rng(2).integers(0, 4, (300, 2)).astype(float)
    points = spark.createDataFrame([tuple(row) for row in x.tolist()], feature_columns(2)).repartition(3)
    for seeds in ([[0.0, 0.0], [0.0, 0.0], [3.0, 3.0], [99.0, 99.0]], [[1.0, 1.0]]):
        compare_fits(points, seeds, 2, stop="max_shift", tol=0.0)


def test_a_restart_repeats_no_alarm(spark, sf001):
    table, out, checkpoint, arrivals = (scratch_path(spark, name) for name in ("whole", "alarms", "progress", "arrivals"))
    vectors, model = spark.read.parquet(f"{sf001}/vectors.parquet"), saved_model(spark, sf001, TUPLE_MODEL)
    cuts = [None, *vectors.agg(F.percentile_approx("arrived_at", [0.3, 0.6])).first()[0], None]
    for low, high in zip(cuts, cuts[1:]):
        part = vectors.where(F.col("arrived_at") > low) if low else vectors
        (part.where(F.col("arrived_at") <= high) if high else part).coalesce(1).write.mode("append").parquet(arrivals)
        source_alarms(spark, arrivals, model, out, checkpoint)
        source_alarms(spark, arrivals, model, out, checkpoint)
    vectors.coalesce(1).write.parquet(table)
    source_alarms(spark, table, model, f"{out}-whole")
    assert_same_bag(spark_rows(read_alarms(spark, out), COLUMNS), spark_rows(read_alarms(spark, f"{out}-whole"), COLUMNS), rel=1e-6)
