"""k-means jobs over the current valid vectors (16 dimensions), seeded by sampling, by a random partition, by a
saved centroid file, or by spread-out (k-means++ style) seeding, plus scoring against fitted or saved models."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions.hashing import seeded_hash
from orrery.functions.vectors import feature_columns
from orrery.operators.clustering import (assign_clusters, cluster_stats, random_partition, sample_rows, shifts,
                                         sample_seeds)
from orrery.plans.grouped import fit_groups
from orrery.plans.kmeans import Fit, final_stats, fit_auto, lloyd, model_frame, persist_points
from orrery.plans.vectors import (D, RUN_PREFIX, SEED_MODEL, TRAIN_BEFORE_MICROS, TUPLE_MODEL, VALID_SQL, csv_model_sql, current_valid_points,
                                  nearest_sql, saved_model, tuple_model_sql)
from orrery.session import scratch_path
from orrery.sources.local import small_frame
from orrery.sources.models import model_centroids, parse_model_lines, read_model_files, write_centroids
from orrery.sources.tables import load_table

K = 12
SEED = 42
MAX_ITER = 100


def centroid_array(prefix: str = "_f", d: int = D):
    return F.array(*[F.col(c) for c in feature_columns(d, prefix)])


def random_partition_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable random partition of the current valid vectors: ``point_id, cluster_id = h(point_id) mod 12``."""
    points = current_valid_points(spark, tables_dir, keep=())
    return random_partition(points, K, "point_id", SEED).select("point_id", "cluster_id")


def sampled_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 12 current valid vectors with the smallest seeded hash as first centroids:
    ``cluster_id, point_id, centroid``."""
    points = current_valid_points(spark, tables_dir, keep=())
    seeds = sample_rows(points, K, "point_id", SEED)
    return seeds.select("cluster_id", "point_id", centroid_array().alias("centroid"))


def assign_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest seed-model centroid of every current valid vector: ``point_id, cluster_id, sq_dist``."""
    model = saved_model(spark, tables_dir, SEED_MODEL)
    points = current_valid_points(spark, tables_dir, keep=())
    return assign_clusters(points, model).select("point_id", "cluster_id", "sq_dist")


def cluster_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One k-means update from the seed model: ``cluster_id, centroid, size`` for all 12 clusters; a cluster
    without points keeps its seed. Per-cluster sums are one partial-then-final aggregate of ``k`` rows."""
    model = saved_model(spark, tables_dir, SEED_MODEL)
    points = current_valid_points(spark, tables_dir, keep=())
    stats = cluster_stats(assign_clusters(points, model), len(model), D)
    return model_frame(spark, stats.means(model, "keep"), {"size": stats.size}, {"size": "bigint"})


def labels_per_cluster(assigned: DataFrame, k: int, label_col: str = "label") -> DataFrame:
    """``cluster_id, labels, labels_text`` for clusters ``0..k-1``: sorted distinct non-null labels.

    Every cluster id is added once with a null label, so clusters without labelled points still get a row, and
    the distinct sets are built by one partial-then-final aggregate (no join).
    """
    spark = assigned.sparkSession
    ids = spark.range(k).select(F.col("id").cast("int").alias("cluster_id"),
                                F.lit(None).cast("string").alias(label_col))
    pairs = assigned.select("cluster_id", label_col).unionByName(ids)
    sets = pairs.groupBy("cluster_id").agg(F.array_sort(F.collect_set(label_col)).alias("labels"))
    return sets.select("cluster_id", "labels", F.array_join("labels", "+").alias("labels_text"))


def cluster_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null labels of the points nearest each seed centroid, sorted and joined by ``+``:
    ``cluster_id, labels, labels_text`` for all 12 clusters."""
    model = saved_model(spark, tables_dir, SEED_MODEL)
    points = current_valid_points(spark, tables_dir, keep=("label",))
    return labels_per_cluster(assign_clusters(points, model), len(model))


def fit_from_seeds(points: DataFrame, seeds: list[list[float]], stop: str = "total_shift",
                   max_iter: int = MAX_ITER, tol: float | None = None) -> Fit:
    fit = Fit("fit", seeds, stop=stop, tol=tol)
    lloyd(points, [fit], len(seeds[0]), max_iter=max_iter)
    return fit


def label_sets(points: DataFrame, centroids: list[list[float]], label_col: str = "label") -> list[list[str]]:
    """Sorted distinct non-null labels of the points nearest each centroid (``k`` small rows to the driver)."""
    pairs = (assign_clusters(points, centroids).where(F.col(label_col).isNotNull())
             .select("cluster_id", label_col).distinct())
    rows = pairs.groupBy("cluster_id").agg(F.array_sort(F.collect_list(label_col)).alias("labels")).collect()
    out = [[] for _ in centroids]
    for r in rows:
        out[int(r["cluster_id"])] = list(r["labels"])
    return out


def _final_model(spark: SparkSession, points: DataFrame, fit: Fit, d: int = D) -> DataFrame:
    final = final_stats(points, [fit], d)[0]
    return model_frame(spark, fit.centroids,
                       {"size": final.size, "steps": [fit.steps] * fit.k, "converged": [fit.converged] * fit.k},
                       {"size": "bigint", "steps": "int", "converged": "boolean"})


def kmeans_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample-seeded k-means (k = 12) with the total-shift stop rule:
    ``cluster_id, centroid, size, steps, converged``; sizes count points nearest the final centroids."""
    points = persist_points(current_valid_points(spark, tables_dir, keep=()))
    try:
        fit = fit_from_seeds(points, sample_seeds(points, K, D, "point_id", SEED))
        return _final_model(spark, points, fit)
    finally:
        points.unpersist()


def kmeans_from_seed_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means from the saved seed centroid file, total-shift stop rule:
    ``cluster_id, centroid, size, steps, converged``."""
    model = saved_model(spark, tables_dir, SEED_MODEL)
    points = persist_points(current_valid_points(spark, tables_dir, keep=()))
    try:
        fit = fit_from_seeds(points, model)
        return _final_model(spark, points, fit)
    finally:
        points.unpersist()


def partition_seeds(points: DataFrame, k: int, d: int, id_col: str, seed: int = SEED,
                    label_col: str | None = None):
    """Step 0 of partition seeding: means of the hashed random groups (the origin for an empty group)."""
    grouped = random_partition(points, k, id_col, seed).withColumn("sq_dist", F.lit(None).cast("double"))
    stats = cluster_stats(grouped, k, d, label_col=label_col)
    return stats.means(None, "zero"), stats


def kmeans_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partition-seeded k-means (k = 12) stopped when no centroid moves more than ``0.01 * sqrt(k * d)``:
    ``cluster_id, centroid, size, labels, steps, converged``; size and labels are those of the points assigned
    in the last step."""
    points = persist_points(current_valid_points(spark, tables_dir, keep=("label",)))
    try:
        seeds, step0 = partition_seeds(points, K, D, "point_id", label_col="label")
        fit = Fit("fit", seeds, stop="max_shift")
        lloyd(points, [fit], D, max_iter=MAX_ITER)
        if fit.step_stats:
            size, labels = fit.step_stats[-1].size, label_sets(points, fit.history[-2])
        else:
            size, labels = step0.size, step0.labels
        return model_frame(spark, fit.centroids,
                           {"size": size, "labels": labels, "steps": [fit.steps] * K,
                            "converged": [fit.converged] * K},
                           {"size": "bigint", "labels": "array<string>", "steps": "int", "converged": "boolean"})
    finally:
        points.unpersist()


def kmeans_sample_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per step of sample-seeded k-means: ``step, total_sq_shift, max_shift, sse, empty``."""
    points = persist_points(current_valid_points(spark, tables_dir, keep=()))
    try:
        fit = fit_from_seeds(points, sample_seeds(points, K, D, "point_id", SEED))
    finally:
        points.unpersist()
    rows = [(t.step, t.total_sq_shift, t.max_shift, t.sse, t.empty) for t in fit.trace]
    return small_frame(spark, rows, "step int, total_sq_shift double, max_shift double, sse double, empty int")


def kmeans_sampled_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the repeatable one-in-ten sample (``h mod 10 = 0``) and measure on all points:
    ``cluster_id, centroid, sample_size, full_size, full_sse``."""
    points = persist_points(current_valid_points(spark, tables_dir, keep=())
                            .withColumn("_in_sample", F.pmod(seeded_hash("point_id", SEED), F.lit(10)) == 0))
    try:
        sample = points.where("_in_sample")
        fit = fit_from_seeds(sample, sample_seeds(sample, K, D, "point_id", SEED))
        on_sample = final_stats(sample, [fit], D)[0]
        on_all = final_stats(points, [fit], D)[0]
        return model_frame(spark, fit.centroids,
                           {"sample_size": on_sample.size, "full_size": on_all.size, "full_sse": on_all.sse},
                           {"sample_size": "bigint", "full_size": "bigint", "full_sse": "double"})
    finally:
        points.unpersist()


def kmeans_elbow(spark: SparkSession, tables_dir: str, ks: range = range(2, 13)) -> DataFrame:
    """Sample-seeded k-means for every ``k`` in 2..12, all fitted side by side in the same passes:
    ``k, sse, steps, converged``."""
    points = persist_points(current_valid_points(spark, tables_dir, keep=()))
    try:
        ranked = sample_rows(points, max(ks), "point_id", SEED).orderBy("cluster_id").collect()
        pool = [[float(r[c]) for c in feature_columns(D)] for r in ranked]
        fits = [Fit(k, pool[:k]) for k in ks]
        lloyd(points, fits, D, max_iter=MAX_ITER)
        final = final_stats(points, fits, D)
        rows = [(f.key, float(sum(st.sse)), f.steps, f.converged) for f, st in zip(fits, final)]
    finally:
        points.unpersist()
    return small_frame(spark, rows, "k int, sse double, steps int, converged boolean")


def kmeans_best_of_restarts(spark: SparkSession, tables_dir: str, seeds: range = range(1, 6)) -> DataFrame:
    """Five sample-seeded runs (hash seeds 1..5) fitted side by side; the run with the lowest squared error is
    kept: ``cluster_id, centroid, size, run_seed, sse``."""
    points = persist_points(current_valid_points(spark, tables_dir, keep=()))
    try:
        fits = [Fit(s, sample_seeds(points, K, D, "point_id", s)) for s in seeds]
        lloyd(points, fits, D, max_iter=MAX_ITER)
        final = final_stats(points, fits, D)
    finally:
        points.unpersist()
    best_fit, best_stats = min(zip(fits, final), key=lambda p: (sum(p[1].sse), p[0].key))
    total = float(sum(best_stats.sse))
    return model_frame(spark, best_fit.centroids,
                       {"size": best_stats.size, "run_seed": [best_fit.key] * K, "sse": [total] * K},
                       {"size": "bigint", "run_seed": "int", "sse": "double"})


def kmeans_per_source(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """A separate sample-seeded k-means (k = 4) for the points of each source: ``source, cluster_id, centroid, size,
    steps``. Sources with fewer than k points have no rows."""
    return fit_groups(current_valid_points(spark, tables_dir, keep=("source",)), "source", "point_id", k, D, SEED, MAX_ITER)


def kmeans_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit sample-seeded k-means on vectors loaded before March 2026, save the model as tuple text files, then
    score every later-loaded vector against the saved model: ``point_id, cluster_id, sq_dist``."""
    points = current_valid_points(spark, tables_dir, keep=("loaded_at",))
    train = persist_points(points.where(F.col("loaded_at") < F.timestamp_micros(F.lit(TRAIN_BEFORE_MICROS))))
    try:
        fit = fit_from_seeds(train, sample_seeds(train, K, D, "point_id", SEED))
    finally:
        train.unpersist()
    path = write_centroids(model_frame(spark, fit.centroids), scratch_path(spark, "predict-model"), "tuple")
    model = _tuple_model_from_folder(read_model_files(spark, path))
    scored = points.where(F.col("loaded_at") >= F.timestamp_micros(F.lit(TRAIN_BEFORE_MICROS)))
    return assign_clusters(scored, model).select("point_id", "cluster_id", "sq_dist")


def _tuple_model_from_folder(lines: DataFrame) -> list[list[float]]:
    rows = parse_model_lines(lines).orderBy("cluster_id").collect()
    return [[float(x) for x in r["centroid"]] for r in rows]


def kmeans_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared error of the current valid vectors against the saved tuple model: ``points, sse, mean_sq_dist``."""
    model = saved_model(spark, tables_dir, TUPLE_MODEL)
    assigned = assign_clusters(current_valid_points(spark, tables_dir, keep=()), model)
    return assigned.agg(F.count(F.lit(1)).alias("points"), F.sum("sq_dist").alias("sse")).select(
        "points", "sse", (F.col("sse") / F.col("points")).alias("mean_sq_dist"))



def kmeans_auto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means (k = 12) with spread-out seeding and library defaults, ending at an exact fixed point:
    ``cluster_id, centroid, size``."""
    points = persist_points(current_valid_points(spark, tables_dir, keep=()))
    try:
        fit = fit_auto(points, K, D, seed=SEED)
        final = final_stats(points, [fit], D)[0]
    finally:
        points.unpersist()
    return model_frame(spark, fit.centroids, {"size": final.size}, {"size": "bigint"})


def kmeans_compare_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do partition-seeded and sample-seeded k-means agree? Both are fitted side by side in the same passes, each with its
    own stop rule: ``cluster_a, cluster_b, points`` for each pair of clusters that share points. The number of steps of
    each fit is written as a table of its own."""
    points = persist_points(current_valid_points(spark, tables_dir, keep=()))
    try:
        groups = Fit("partition", partition_seeds(points, K, D, "point_id")[0], stop="max_shift")
        sample = Fit("sample", sample_seeds(points, K, D, "point_id", SEED))
        lloyd(points, [groups, sample], D, max_iter=MAX_ITER)
        in_a = assign_clusters(points, groups.centroids).withColumnRenamed("cluster_id", "cluster_a").drop("sq_dist")
        both = assign_clusters(in_a, sample.centroids).groupBy("cluster_a", F.col("cluster_id").alias("cluster_b"))
        shared = both.agg(F.count(F.lit(1)).alias("points")).collect()  # at most k * k rows
    finally:
        points.unpersist()
    steps = [(f.key, f.steps, f.converged) for f in (groups, sample)]
    small_frame(spark, steps, "fit string, steps int, converged boolean").write.parquet(scratch_path(spark, "compared-fits"))
    return small_frame(spark, shared, "cluster_a int, cluster_b int, points bigint")


def run_checkpoints(lines: DataFrame, run_prefix: str) -> DataFrame:
    """``step, file_path`` of every saved checkpoint ``<run_prefix><step>`` among the model lines."""
    step = F.regexp_extract("file_path", "^" + run_prefix.replace("/", "\\/") + "([0-9]+)$", 1)
    return (lines.where(F.col("file_path").startswith(run_prefix)).select(step.alias("_s"), "file_path")
            .where(F.col("_s") != "").select(F.col("_s").cast("int").alias("step"), "file_path").distinct())


def resume_run(spark: SparkSession, saved_lines: DataFrame, run_prefix: str, out_dir: str, points: DataFrame,
               d: int = D, max_step: int = MAX_ITER) -> tuple[list[list[float]], list[list[float]], int]:
    """Continue a saved max-shift run from its last checkpoint until its stop rule holds.

    The run's checkpoints are the saved model lines named ``<run_prefix><i>`` and the folders ``out_dir/centroid<i>`` that
    earlier restarts wrote; the largest ``i`` is the starting point. Each step is written there as soon as it ends, and
    existing files are never changed, so a run can be stopped and restarted at any time. If the last two checkpoints
    already meet the rule, nothing is computed. Returns the final centroids, those of the step before, and the step.
    """
    lines = saved_lines.select("file_path", "line_no", "value")
    try:
        step = F.regexp_extract("file_path", "/centroid([0-9]+)/[^/]*\\z", 1)
        written = read_model_files(spark, out_dir).withColumn("file_path", F.concat(F.lit(run_prefix), step))
        lines = lines.unionByName(written.select("file_path", "line_no", "value"))
    except AnalysisException:
        pass  # no earlier restart
    steps = sorted(row["step"] for row in run_checkpoints(lines, run_prefix).collect())
    if not steps:
        raise ValueError(f"no checkpoint named {run_prefix}<i>")
    last = steps[-1]
    fit = Fit("resume", model_centroids(lines, f"{run_prefix}{last}", d), stop="max_shift")
    before = fit.centroids
    if last - 1 in steps:
        before = model_centroids(lines, f"{run_prefix}{last - 1}", d)
        fit.converged = fit.rule_met(shifts(before, fit.centroids))
    while not fit.converged and last < max_step:
        before = fit.centroids
        lloyd(points, [fit], d, max_iter=1)
        last += 1
        frame = model_frame(spark, fit.centroids, {"labels": label_sets(points, before)}, {"labels": "array<string>"})
        write_centroids(frame, f"{out_dir}/centroid{last}", "csv")
    return fit.centroids, before, last


def kmeans_resume_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart the saved 16-dimension, k = 8 run from its last checkpoint and continue under the max-shift rule,
    writing each new step as a checkpoint: ``cluster_id, centroid, size, labels, steps`` of the last step."""
    points = persist_points(current_valid_points(spark, tables_dir, keep=("label",)))
    try:
        saved = load_table(spark, tables_dir, "model_files")
        model, before, last = resume_run(spark, saved, RUN_PREFIX, scratch_path(spark, "resumed-run"), points)
        stats = final_stats(points, [Fit("final", before)], D)[0]
        return model_frame(spark, model, {"size": stats.size, "labels": label_sets(points, before), "steps": [last] * len(model)},
                           {"size": "bigint", "labels": "array<string>", "steps": "int"})
    finally:
        points.unpersist()


# Reference SQL (DuckDB, tables as views) for the exactly defined single-step jobs.
_HASH_SQL = "('0x' || substr(md5('42:' || point_id::VARCHAR), 1, 8))::BIGINT"
_SEED_NEAREST_SQL = nearest_sql(VALID_SQL, csv_model_sql(SEED_MODEL))
RANDOM_PARTITION_SQL = f"SELECT point_id, ({_HASH_SQL} % {K})::INT AS cluster_id FROM ({VALID_SQL})"
SAMPLE_SEEDS_SQL = f"""SELECT (row_number() OVER (ORDER BY h, point_id) - 1)::INT AS cluster_id, point_id, features AS centroid
  FROM (SELECT point_id, features, {_HASH_SQL} AS h FROM ({VALID_SQL})) ORDER BY h, point_id LIMIT {K}"""
ASSIGN_NEAREST_SQL = _SEED_NEAREST_SQL
CLUSTER_LABELS_SQL = f"""SELECT ids.cluster_id, coalesce(l.labels, []::VARCHAR[]) AS labels,
  array_to_string(coalesce(l.labels, []::VARCHAR[]), '+') AS labels_text
  FROM (SELECT range::INT AS cluster_id FROM range({K})) ids LEFT JOIN (
    SELECT a.cluster_id, list_sort(list_distinct(list(v.label) FILTER (WHERE v.label IS NOT NULL))) AS labels
    FROM ({_SEED_NEAREST_SQL}) a JOIN ({VALID_SQL}) v USING (point_id) GROUP BY a.cluster_id) l USING (cluster_id)"""
CLUSTER_MEANS_SQL = f"""SELECT m.cluster_id,
  CASE WHEN g.size IS NULL THEN m.c ELSE g.centroid END AS centroid, coalesce(g.size, 0)::BIGINT AS size
  FROM ({csv_model_sql(SEED_MODEL)}) m LEFT JOIN (
    SELECT a.cluster_id, count(*) AS size, [{', '.join(f'avg(v.features[{j}])' for j in range(1, D + 1))}] AS centroid
    FROM ({_SEED_NEAREST_SQL}) a JOIN ({VALID_SQL}) v USING (point_id) GROUP BY a.cluster_id) g USING (cluster_id)"""
KMEANS_COST_SQL = f"""SELECT count(*)::BIGINT AS points, sum(sq_dist) AS sse, sum(sq_dist) / count(*) AS mean_sq_dist
  FROM ({nearest_sql(VALID_SQL, tuple_model_sql(TUPLE_MODEL))})"""
