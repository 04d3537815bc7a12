"""Checks of a k-means run from its saved text files: can the run be repeated, and do its files agree with each other?

A run's folder holds ``centroid<i>`` and ``iteration<i>/`` for every step ``i``; step 0 is the seeding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions.vectors import is_valid_vector
from orrery.operators import vectors as V
from orrery.operators.clustering import check_model_size
from orrery.plans.kmeans import Fit, lloyd, persist_points
from orrery.session import scratch_path
from orrery.sources.assignments import read_assignment_lines
from orrery.sources.local import small_frame
from orrery.sources.models import model_centroids, parse_model_lines
from orrery.sources.tables import load_table

RUN = "runs/pts4-k3"
K = 3
D = 4


def saved_steps(model_lines: DataFrame, run: str, d: int) -> DataFrame:
    """``iteration, cluster_id, centroid, labels`` of every saved checkpoint of a run."""
    models = parse_model_lines(model_lines.where(F.col("file_path").startswith(f"{run}/centroid")))
    step = F.regexp_extract("model", "/centroid([0-9]+)\\z", 1).try_cast("int")
    return (models.select(step.alias("iteration"), "cluster_id", F.slice("centroid", 1, d).alias("centroid"), "labels")
            .where(F.col("iteration").isNotNull()))


def _distance(a, b):
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x))


def replay_run(model_lines: DataFrame, assignment_lines: DataFrame, run: str, d: int, max_iter: int = 100) -> DataFrame:
    """Repeat a run from its own seeding: ``step, cluster_id, centroid, size, saved_gap``, where ``saved_gap`` is the
    distance to the centroid that the run saved for that step, null if it saved none."""
    spark = model_lines.sparkSession
    lines = read_assignment_lines(assignment_lines.where(F.col("file_path").startswith(f"{run}/iteration0/")), d)
    points = persist_points(V.to_coordinates(lines.where("readable").where(is_valid_vector(F.col("features"), d)), d, keep=()))
    try:
        fit = Fit("replay", model_centroids(model_lines, f"{run}/centroid0", d), stop="max_shift")
        lloyd(points, [fit], d, max_iter=max_iter, on_empty="zero")
    finally:
        points.unpersist()
    rows = [(step, i, fit.history[step][i], stats.size[i])
            for step, stats in enumerate(fit.step_stats, 1) for i in range(fit.k)]
    steps = small_frame(spark, rows, "step int, cluster_id int, centroid array<double>, size bigint")
    saved = saved_steps(model_lines, run, d).select(F.col("iteration").alias("step"), "cluster_id",
                                                    F.col("centroid").alias("saved"))
    gap = _distance(F.col("centroid"), F.col("saved")).alias("saved_gap")
    return steps.join(saved, ["step", "cluster_id"], "left").select("step", "cluster_id", "centroid", "size", gap)


def audit_run(model_lines: DataFrame, assignment_lines: DataFrame, run: str, k: int, d: int) -> tuple[DataFrame, DataFrame]:
    """Compare each saved checkpoint with the assignments saved for the same step.

    Returns ``(report, left_out)``. The report has one row per checkpoint and cluster: ``iteration, cluster_id, size,
    mean_gap`` (from the saved centroid to the mean of the assigned points), ``misplaced`` (points nearer to another
    centroid of the step before) and ``unlisted_labels`` (labels of its points that the checkpoint does not name).
    ``left_out`` lists the assignment lines that could not be used.

    Checkpoints are ``k`` lines a step. They reach every task next to the assignments, which are read once and aggregated
    before they are shuffled.
    """
    spark = model_lines.sparkSession
    saved = saved_steps(model_lines, run, d).collect()
    check_model_size(len(saved) * d)
    ddl = "iteration int, cluster_id int, centroid array<double>, labels array<string>"
    models = small_frame(spark, saved, ddl)
    centroids = {(r["iteration"], r["cluster_id"]): r["centroid"] for r in saved}
    before = [(i, c, centroids.get((i - 1, c)), [v for (j, o), v in sorted(centroids.items()) if j == i - 1 and o != c])
              for i, c in sorted(centroids)]
    rivals = small_frame(spark, before, "iteration int, cluster_id int, own array<double>, others array<array<double>>")

    lines = read_assignment_lines(assignment_lines.where(F.col("file_path").startswith(f"{run}/iteration")), d)
    usable = F.col("readable") & F.col("cluster_id").between(0, k - 1) & is_valid_vector(F.col("features"), d)
    lines = lines.withColumn("usable", F.coalesce(usable, F.lit(False)))
    left_out = lines.where(~F.col("usable")).select("file_path", "line_no", "value")

    known = models.select("iteration", "cluster_id", "labels").join(rivals, ["iteration", "cluster_id"])
    points = lines.where("usable").select("iteration", "cluster_id", "features", "label").join(known, ["iteration", "cluster_id"])
    own = _distance(F.col("features"), F.col("own"))
    misplaced = F.exists("others", lambda other: _distance(F.col("features"), other) < own - 1e-9)
    unlisted = F.when(~F.array_contains("labels", F.col("label")), F.col("label"))
    found = points.groupBy("iteration", "cluster_id").agg(
        F.count(F.lit(1)).alias("size"), F.count_if(misplaced).alias("misplaced"),
        F.array_sort(F.collect_set(unlisted)).alias("unlisted_labels"),
        F.array(*[F.avg(F.get("features", j)) for j in range(d)]).alias("mean"))
    report = models.join(found, ["iteration", "cluster_id"], "left").select(
        "iteration", "cluster_id", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
        _distance(F.col("centroid"), F.col("mean")).alias("mean_gap"),
        F.when(F.col("iteration") > 0, F.coalesce("misplaced", F.lit(0))).cast("bigint").alias("misplaced"),
        F.coalesce("unlisted_labels", F.array().cast("array<string>")).alias("unlisted_labels"))
    return report, left_out


def kmeans_replay_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat the saved four-dimension run and compare each step: ``step, cluster_id, centroid, size, saved_gap``."""
    return replay_run(load_table(spark, tables_dir, "model_files"), load_table(spark, tables_dir, "assignment_lines"), RUN, D)


def saved_run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the files of the saved four-dimension run: ``iteration, cluster_id, size, mean_gap, misplaced,
    unlisted_labels``. Assignment lines that could not be used are written as a table of their own."""
    report, left_out = audit_run(load_table(spark, tables_dir, "model_files"),
                                 load_table(spark, tables_dir, "assignment_lines"), RUN, K, D)
    left_out.write.parquet(scratch_path(spark, "unused-assignment-lines"))
    return report


# Reference SQL (DuckDB, tables as views).
_DISTANCE_SQL = "sqrt(" + " + ".join(f"({{0}}[{j}] - {{1}}[{j}]) ** 2" for j in range(1, D + 1)) + ")"
_SAVED_SQL = f"""SELECT regexp_extract(file_path, 'centroid([0-9]+)$', 1)::INT AS iteration, (line_no - 1)::INT AS cluster_id,
  list_transform(string_split(value, ',')[1:{D}], lambda x: x::DOUBLE) AS centroid,
  string_split(string_split(value, ',')[{D + 1}], '+') AS labels FROM model_files WHERE starts_with(file_path, '{RUN}/centroid')"""
_LINES_SQL = f"""SELECT iteration, id - 1 AS cluster_id, list_transform(f[1:{D}], lambda x: trim(x)::DOUBLE) AS x, f[{D + 1}] AS label
  FROM (SELECT regexp_extract(file_path, 'iteration([0-9]+)/', 1)::INT AS iteration, TRY_CAST(regexp_extract(value, '^([0-9]+),\\t', 1) AS INT) AS id,
          string_split(regexp_extract(value, '^[0-9]+,\\t\\s*(.*)$', 1), ',') AS f
        FROM assignment_lines WHERE starts_with(file_path, '{RUN}/iteration'))
  WHERE id BETWEEN 1 AND {K} AND len(f) = {D + 1} AND list_bool_and(list_transform(f[1:{D}], lambda x: coalesce(isfinite(TRY_CAST(trim(x) AS DOUBLE)), false)))"""
SAVED_RUN_AUDIT_SQL = f"""WITH saved AS ({_SAVED_SQL}), lines AS (SELECT row_number() OVER () AS n, * FROM ({_LINES_SQL})),
  wrong AS (SELECT l.iteration, l.cluster_id, count(DISTINCT n) AS misplaced FROM lines l
    JOIN saved own ON own.iteration = l.iteration - 1 AND own.cluster_id = l.cluster_id
    JOIN saved o ON o.iteration = l.iteration - 1 AND o.cluster_id <> l.cluster_id
    WHERE {_DISTANCE_SQL.format('l.x', 'o.centroid')} < {_DISTANCE_SQL.format('l.x', 'own.centroid')} - 1e-9 GROUP BY ALL),
  found AS (SELECT iteration, cluster_id, count(*) AS size, [{', '.join(f'avg(x[{j}])' for j in range(1, D + 1))}] AS mean,
    list_distinct(list(label)) AS seen FROM lines GROUP BY ALL)
SELECT s.iteration, s.cluster_id, coalesce(f.size, 0)::BIGINT AS size, {_DISTANCE_SQL.format('s.centroid', 'f.mean')} AS mean_gap,
  CASE WHEN s.iteration > 0 THEN coalesce(w.misplaced, 0) END::BIGINT AS misplaced,
  list_sort(list_filter(coalesce(f.seen, []::VARCHAR[]), lambda x: NOT list_contains(s.labels, x))) AS unlisted_labels
FROM saved s LEFT JOIN found f USING (iteration, cluster_id) LEFT JOIN wrong w USING (iteration, cluster_id)"""
