"""Reports on a saved model over the current valid vectors: contingency with labels, purity, spread, outliers,
silhouette and daily drift; plus a nearest-mean label classifier and the lateness profile of streamed tables.

Every report starts from one map-only scoring pass (``assign_clusters``); the rest are partial-then-final
aggregates whose results have a row per cluster (or per cluster and label, or per day and cluster).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orrery.functions.vectors import feature_columns
from orrery.operators import clustering as CL
from orrery.plans.vectors import D, TRAIN_BEFORE_MICROS, TUPLE_MODEL, current_valid_points, saved_model
from orrery.session import checkpoint_dir, map_batches
from orrery.sources.local import small_frame
from orrery.sources.tables import load_table

OUTLIERS_PER_CLUSTER = 10


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def scored_points(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ("label",),
                  model_name: str = TUPLE_MODEL) -> tuple[DataFrame, list[list[float]]]:
    """Current valid vectors with ``cluster_id`` and ``sq_dist`` against a saved model, and the model."""
    model = saved_model(spark, tables_dir, model_name)
    points = current_valid_points(spark, tables_dir, keep=keep)
    return CL.assign_clusters(points, model, D), model


def cluster_label_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``cluster_id, label, points``: points per cluster and label (a null label is its own group)."""
    scored, _ = scored_points(spark, tables_dir)
    return scored.groupBy("cluster_id", "label").agg(F.count(F.lit(1)).alias("points"))


def cluster_purity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``cluster_id, size, labelled, majority_label, majority, purity`` for each cluster with points.

    The majority is the label with the most points, ties to the smaller label: the minimum of
    ``(-points, label)`` over the cluster's labelled rows of the contingency table.
    """
    table = cluster_label_crosstab(spark, tables_dir)
    labelled = F.col("label").isNotNull()
    best = F.min_by(F.struct(F.col("label"), F.col("points")),
                    F.when(labelled, F.struct((-F.col("points")).alias("n"), F.col("label").alias("l"))))
    per = table.groupBy("cluster_id").agg(
        F.sum("points").alias("size"), F.sum(F.when(labelled, F.col("points")).otherwise(0)).alias("labelled"),
        best.alias("_best"))
    majority_label = F.when(F.col("labelled") > 0, F.col("_best.label"))
    majority = F.when(F.col("labelled") > 0, F.col("_best.points")).otherwise(F.lit(0)).cast("bigint")
    return per.select("cluster_id", F.col("size").cast("bigint").alias("size"),
                      F.col("labelled").cast("bigint").alias("labelled"), majority_label.alias("majority_label"),
                      majority.alias("majority"),
                      F.when(F.col("labelled") > 0, majority / F.col("labelled")).alias("purity"))


def cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``cluster_id, size, sse, mean_dist, max_dist`` for every model cluster (an empty one has size 0, sse 0
    and null distances). Each cluster id is added once with a null distance, so no join is needed."""
    scored, model = scored_points(spark, tables_dir, keep=())
    ids = spark.range(len(model)).select(F.col("id").cast("int").alias("cluster_id"),
                                         F.lit(None).cast("double").alias("sq_dist"))
    rows = scored.select("cluster_id", "sq_dist").unionByName(ids)
    dist = F.sqrt("sq_dist")
    return rows.groupBy("cluster_id").agg(
        F.count("sq_dist").alias("size"), F.coalesce(F.sum("sq_dist"), F.lit(0.0)).alias("sse"),
        F.avg(dist).alias("mean_dist"), F.max(dist).alias("max_dist"))


def cluster_outliers(spark: SparkSession, tables_dir: str, n: int = OUTLIERS_PER_CLUSTER) -> DataFrame:
    """``cluster_id, rank, point_id, dist``: the ``n`` points farthest from their centroid in each cluster, ties
    to the smaller point id. The rank filter is applied per task before the shuffle (a group limit), so even a
    very large cluster moves at most ``n`` rows per task."""
    scored, _ = scored_points(spark, tables_dir, keep=())
    w = Window.partitionBy("cluster_id").orderBy(F.desc("sq_dist"), F.asc("point_id"))
    ranked = scored.select("cluster_id", "point_id", "sq_dist", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= n).select(
        "cluster_id", F.col("rank").cast("int").alias("rank"), "point_id", F.sqrt("sq_dist").alias("dist"))


def _silhouette_batches(n: np.ndarray, sums: np.ndarray, sq: np.ndarray, d: int):
    """Per-task function: the silhouette of every point from the clusters' counts, coordinate sums and sums of
    squared norms, emitting one ``(total, points)`` row per task.

    The summed squared distance from ``p`` to the points of cluster ``B`` is ``n_B |p|^2 - 2 p.S_B + Q_B``, so each
    point costs ``k * d`` operations and no pair of points is ever formed.
    """
    def run(batches):
        total, count = 0.0, 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = np.column_stack([batch.column(j).to_numpy(zero_copy_only=False) for j in range(d)])
            own = batch.column(d).to_numpy(zero_copy_only=False).astype(np.int64)
            norm = (x * x).sum(axis=1)
            to_all = norm[:, None] * n[None, :] - 2.0 * (x @ sums.T) + sq[None, :]
            rows = np.arange(len(x))
            n_own = n[own]
            a = np.where(n_own > 1, to_all[rows, own] / np.maximum(n_own - 1, 1), 0.0)
            mean_other = np.where(n[None, :] > 0, to_all / np.maximum(n[None, :], 1), np.inf)
            mean_other[rows, own] = np.inf
            b = mean_other.min(axis=1)
            denom = np.maximum(a, b)
            s = np.where((n_own > 1) & (denom > 0) & np.isfinite(b), (b - a) / np.where(denom > 0, denom, 1.0), 0.0)
            total += float(s.sum())
            count += len(x)
        yield pa.RecordBatch.from_pydict({"total": [total], "points": [count]},
                                         schema=pa.schema([("total", pa.float64()), ("points", pa.int64())]))
    return run


def silhouette_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``points, silhouette``: mean silhouette (squared Euclidean) of the saved-model clustering.

    Two passes: one aggregate of ``k`` rows (count, coordinate sums, sum of squared norms per cluster), then a
    map over the points that needs only those ``k`` rows. The scored points are stored in between.
    """
    checkpoint_dir(spark)
    scored, model = scored_points(spark, tables_dir, keep=())
    scored = scored.select(*feature_columns(D), "cluster_id").checkpoint()
    k = len(model)
    coords = feature_columns(D)
    norm = sum((F.col(c) * F.col(c) for c in coords[1:]), F.col(coords[0]) * F.col(coords[0]))
    rows = scored.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"), F.sum(norm).alias("q"),
                                            *[F.sum(c).alias(c) for c in coords]).collect()
    n, sums, sq = np.zeros(k), np.zeros((k, D)), np.zeros(k)
    for r in rows:
        i = int(r["cluster_id"])
        n[i], sq[i] = r["n"], r["q"]
        sums[i] = [r[c] for c in coords]
    partial = map_batches(scored.select(*coords, "cluster_id"), _silhouette_batches(n, sums, sq, D), "total double, points bigint")
    agg = partial.agg(F.sum("points").alias("points"), F.sum("total").alias("total"))
    return agg.select(F.coalesce(F.col("points"), F.lit(0)).cast("bigint").alias("points"),
                      (F.col("total") / F.col("points")).alias("silhouette"))


def cluster_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``day, cluster_id, points, share``: points per UTC load day and cluster, and their share of the day's
    points. The share window runs over the aggregated rows (at most ``k`` per day)."""
    scored, _ = scored_points(spark, tables_dir, keep=("loaded_at",))
    per = scored.groupBy(utc_date(F.col("loaded_at")).alias("day"), "cluster_id").agg(
        F.count(F.lit(1)).alias("points"))
    day_total = F.sum("points").over(Window.partitionBy("day"))
    return per.select("day", "cluster_id", "points", (F.col("points") / day_total).alias("share"))


def nearest_label_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-label means of labelled vectors loaded before March 2026 predict the label of the later ones:
    ``point_id, label, predicted, correct``. The label model (one mean per label, in code-point order, so a tie
    goes to the smaller label) is the only data collected; scoring is a map-only pass over the stored points."""
    checkpoint_dir(spark)
    points = current_valid_points(spark, tables_dir, keep=("label", "loaded_at")).where(F.col("label").isNotNull()).checkpoint()
    cutoff = F.timestamp_micros(F.lit(TRAIN_BEFORE_MICROS))
    train = points.where(F.col("loaded_at") < cutoff)
    coords = feature_columns(D)
    means = (train.groupBy("label").agg(*[F.avg(c).alias(c) for c in coords]).orderBy("label").collect())
    if not means:
        return spark.range(0).select(F.lit(None).cast("bigint").alias("point_id"), F.lit(None).cast("string").alias("label"),
                                     F.lit(None).cast("string").alias("predicted"), F.lit(None).cast("boolean").alias("correct"))
    labels = small_frame(spark, [(i, r["label"]) for i, r in enumerate(means)], "cluster_id int, predicted string")
    model = [[float(r[c]) for c in coords] for r in means]
    test = points.where(F.col("loaded_at") >= cutoff)
    scored = CL.assign_clusters(test, model, D).select("point_id", "label", "cluster_id").join(labels, "cluster_id")
    return scored.select("point_id", "label", "predicted", (F.col("predicted") == F.col("label")).alias("correct"))


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``table_name, grp, day, rows, late_2h, late_6h, max_delay_s`` per streamed table, group and UTC event day.

    Repeated rows count once: copies are equal in every column read, so a distinct over those columns (a hash
    aggregate, partial before the shuffle) keeps one of each.
    """
    lines = (load_table(spark, tables_dir, "text_lines").where(F.col("written_at").isNotNull())
             .select("line_id", "doc_path", "written_at", "ingested_at").distinct()
             .select(F.lit("text_lines").alias("table_name"), F.col("doc_path").alias("grp"),
                     F.col("written_at").alias("event"), F.col("ingested_at").alias("arrival")))
    vecs = (load_table(spark, tables_dir, "vectors").select("point_id", "source", "loaded_at", "arrived_at")
            .distinct()
            .select(F.lit("vectors").alias("table_name"), F.col("source").alias("grp"),
                    F.col("loaded_at").alias("event"), F.col("arrived_at").alias("arrival")))
    both = lines.unionByName(vecs)
    delay = (F.unix_micros("arrival") - F.unix_micros("event")) / F.lit(1_000_000.0)
    return (both.select("table_name", "grp", utc_date(F.col("event")).alias("day"), delay.alias("delay"))
            .groupBy("table_name", "grp", "day")
            .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("delay") > 7200, 1)).alias("late_2h"),
                 F.count(F.when(F.col("delay") > 21600, 1)).alias("late_6h"), F.max("delay").alias("max_delay_s")))


# Reference SQL (DuckDB, tables as views) for the saved-model reports.
def _scored_sql() -> str:
    from orrery.plans.vectors import VALID_SQL, nearest_sql, tuple_model_sql
    nearest = nearest_sql(VALID_SQL, tuple_model_sql(TUPLE_MODEL))
    return f"SELECT n.*, v.label, v.loaded_at, v.features FROM ({nearest}) n JOIN ({VALID_SQL}) v USING (point_id)"


def _dist_expr(a: str, b: str) -> str:
    return " + ".join(f"({a}[{j}] - {b}[{j}]) * ({a}[{j}] - {b}[{j}])" for j in range(1, D + 1))


_SCORED_SQL = _scored_sql()
CLUSTER_LABEL_CROSSTAB_SQL = f"SELECT cluster_id, label, count(*)::BIGINT AS points FROM ({_SCORED_SQL}) GROUP BY cluster_id, label"
CLUSTER_PURITY_SQL = f"""SELECT cluster_id, sum(points)::BIGINT AS size,
  coalesce(sum(points) FILTER (WHERE label IS NOT NULL), 0)::BIGINT AS labelled,
  arg_min(label, (-points, label)) FILTER (WHERE label IS NOT NULL) AS majority_label,
  coalesce(max(points) FILTER (WHERE label IS NOT NULL), 0)::BIGINT AS majority,
  max(points) FILTER (WHERE label IS NOT NULL) / sum(points) FILTER (WHERE label IS NOT NULL) AS purity
  FROM ({CLUSTER_LABEL_CROSSTAB_SQL}) GROUP BY cluster_id"""
CLUSTER_SUMMARY_SQL = f"""SELECT ids.cluster_id, coalesce(s.size, 0)::BIGINT AS size, coalesce(s.sse, 0.0) AS sse,
  s.mean_dist, s.max_dist FROM (SELECT range::INT AS cluster_id FROM range(12)) ids LEFT JOIN (
    SELECT cluster_id, count(*) AS size, sum(sq_dist) AS sse, avg(sqrt(sq_dist)) AS mean_dist,
      max(sqrt(sq_dist)) AS max_dist FROM ({_SCORED_SQL}) GROUP BY cluster_id) s USING (cluster_id)"""
CLUSTER_OUTLIERS_SQL = f"""SELECT cluster_id, rank::INT AS rank, point_id, sqrt(sq_dist) AS dist FROM (
  SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY sq_dist DESC, point_id) AS rank FROM ({_SCORED_SQL}))
  WHERE rank <= {OUTLIERS_PER_CLUSTER}"""
SILHOUETTE_SCORE_SQL = f"""WITH s AS ({_SCORED_SQL}),
  sizes AS (SELECT cluster_id, count(*) AS n FROM s GROUP BY cluster_id),
  pair AS (SELECT p.point_id, p.cluster_id AS own, q.cluster_id AS other, sum({_dist_expr('p.features', 'q.features')}) AS total
           FROM s p CROSS JOIN s q GROUP BY p.point_id, p.cluster_id, q.cluster_id),
  ab AS (SELECT pair.point_id, max(CASE WHEN other = own THEN total / nullif(n - 1, 0) END) AS a,
           min(CASE WHEN other <> own THEN total / n END) AS b, max(CASE WHEN other = own THEN n END) AS n_own
         FROM pair JOIN sizes ON sizes.cluster_id = pair.other GROUP BY pair.point_id)
  SELECT count(*)::BIGINT AS points, avg(CASE WHEN n_own = 1 OR b IS NULL OR greatest(a, b) = 0 THEN 0.0
                                             ELSE (b - a) / greatest(a, b) END) AS silhouette FROM ab"""
CLUSTER_SHARE_BY_DAY_SQL = f"""SELECT day, cluster_id, points, points / sum(points) OVER (PARTITION BY day) AS share FROM (
  SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS day, cluster_id, count(*)::BIGINT AS points FROM ({_SCORED_SQL})
  GROUP BY ALL)"""
LATE_ARRIVALS_REPORT_SQL = """SELECT table_name, grp, CAST(timezone('UTC', event) AS DATE) AS day, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE delay > 7200)::BIGINT AS late_2h, count(*) FILTER (WHERE delay > 21600)::BIGINT AS late_6h,
  max(delay) AS max_delay_s FROM (
    SELECT 'text_lines' AS table_name, doc_path AS grp, written_at AS event,
      (epoch_us(ingested_at) - epoch_us(written_at)) / 1e6 AS delay
      FROM (SELECT DISTINCT line_id, doc_path, written_at, ingested_at FROM text_lines WHERE written_at IS NOT NULL)
    UNION ALL
    SELECT 'vectors', source, loaded_at, (epoch_us(arrived_at) - epoch_us(loaded_at)) / 1e6
      FROM (SELECT DISTINCT point_id, source, loaded_at, arrived_at FROM vectors)) GROUP BY ALL"""


def _classifier_sql() -> str:
    from orrery.plans.vectors import VALID_SQL
    labelled = f"SELECT * FROM ({VALID_SQL}) WHERE label IS NOT NULL"
    cutoff = "TIMESTAMPTZ '2026-03-01 00:00:00+00'"
    means = (f"SELECT label AS m_label, [{', '.join(f'avg(features[{j}])' for j in range(1, D + 1))}] AS c "
             f"FROM ({labelled}) WHERE loaded_at < {cutoff} GROUP BY label")
    return f"""SELECT point_id, label, arg_min(m_label, ({_dist_expr('t.features', 'm.c')}, m_label)) AS predicted,
  arg_min(m_label, ({_dist_expr('t.features', 'm.c')}, m_label)) = label AS correct
  FROM ({labelled}) t CROSS JOIN ({means}) m WHERE t.loaded_at >= {cutoff} GROUP BY point_id, label"""


NEAREST_LABEL_CLASSIFIER_SQL = _classifier_sql()
