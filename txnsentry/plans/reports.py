"""Report and evaluation jobs: score summaries, labelled metrics, registry and logs."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.operators import alerts as alert_ops
from txnsentry.operators import evaluation, registry
from txnsentry.plans import neighbors
from txnsentry.plans.alerts import BUILD_AS_OF
from txnsentry.session import checkpoint_root, run_folder, stored
from txnsentry.sources.batch_store import BatchStore
from txnsentry.sources.tables import read_table, write_json

REPORT_SETTINGS = {
    "anomaly_threshold": neighbors.DISTANCE_THRESHOLD,
    "similarity_threshold": 0.8,
    "min_cluster_size": 5,
    "use_clustering": False,
    "k": neighbors.K,
}

CALIBRATED_AT = dt.datetime(2026, 1, 1)


def _scores(spark: SparkSession, base: str) -> DataFrame:
    return neighbors.knn_anomaly_score(spark, base)


def score_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Summary statistics and upper percentiles of the neighbour scores."""
    return evaluation.score_distribution(_scores(spark, base))


def score_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Sketch median and upper percentiles of the neighbour scores."""
    return evaluation.score_quantiles_approx(_scores(spark, base))


def score_histogram(spark: SparkSession, base: str) -> DataFrame:
    """50-bin histogram and kernel density of the neighbour scores."""
    return evaluation.score_histogram(_scores(spark, base).persist())


def anomaly_report(spark: SparkSession, base: str) -> DataFrame:
    """One-row detection report, written as JSON."""
    settings = {**REPORT_SETTINGS, "anomaly_threshold": float(REPORT_SETTINGS["anomaly_threshold"]),
                "similarity_threshold": float(REPORT_SETTINGS["similarity_threshold"])}
    report = evaluation.anomaly_report(_scores(spark, base), settings)
    report = report.select(*report.columns[:8],
                           F.col("anomaly_threshold").cast("double"), F.col("similarity_threshold").cast("double"),
                           F.col("min_cluster_size").cast("int"), F.col("use_clustering").cast("boolean"),
                           F.col("k").cast("int")).persist()
    write_json(report, f"{run_folder(spark, 'anomaly_report')}/report")
    return report


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Counts of scored rows, anomalies and alerts for one run, with its time.

    The row is appended to the ``detection_runs`` table under the checkpoint
    root, which keeps one row per run.
    """
    start = time.perf_counter()
    scores = _scores(spark, base).persist()
    counts = scores.agg(F.count(F.lit(1)).alias("n"), F.count_if("is_anomalous").alias("a")).first()
    alerts = alert_ops.build_alerts(scores, read_table(spark, base, "card_txns"), BUILD_AS_OF)
    n_alerts = alerts.count()
    elapsed = time.perf_counter() - start
    scores.unpersist()
    row = spark.createDataFrame(
        [(int(counts["n"]), int(counts["a"]), int(n_alerts), float(elapsed), dt.datetime.now())],
        "transactions_processed long, anomalies_detected long, alerts_generated long, "
        "total_time double, timestamp timestamp_ntz")
    row.write.mode("append").parquet(f"{checkpoint_root(spark)}/tables/detection_runs")
    return row.drop("timestamp")


def classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Flag rate, precision, recall and F1 of the neighbour detector on fraud labels."""
    labelled = evaluation.with_labels(_scores(spark, base), read_table(spark, base, "card_txns"))
    return evaluation.classification_metrics(labelled, "knn_cosine")


def pr_curve_auc(spark: SparkSession, base: str) -> DataFrame:
    """Precision-recall curve of the neighbour score with its area."""
    labelled = evaluation.with_labels(_scores(spark, base), read_table(spark, base, "card_txns"))
    return evaluation.pr_curve(labelled.persist())


def calibrate_detector(spark: SparkSession, base: str, versions_path: str | None = None, model_id: str = "knn_cosine",
                       as_of: dt.datetime = CALIBRATED_AT) -> DataFrame:
    """Register the neighbour detector's best threshold as the model's next version.

    Versions registered here are kept at ``versions_path`` beside the stored
    ones, which stay as they are; without a path they begin in a new folder.
    """
    existing = read_table(spark, base, "model_versions")
    registry_store = BatchStore(spark, versions_path or f"{run_folder(spark, 'calibrate_detector')}/model_versions", existing.schema)
    labelled = evaluation.with_labels(_scores(spark, base), read_table(spark, base, "card_txns"))
    best = stored(evaluation.best_threshold(labelled.withColumn("distance", F.round("avg_distance", 6)), "distance"), "threshold")
    known = existing.unionByName(registry_store.read()).where(F.col("model_id") == model_id).count()
    version = f"v{known + 1}"
    metrics = ("precision", "recall", "f1_score")
    row = best.select(
        F.lit(model_id).alias("model_id"), F.lit(version).alias("version"), F.lit("nearest neighbours").alias("model_type"),
        F.lit(as_of).cast("timestamp_ntz").alias("created_at"),
        F.create_map(*[c for m in metrics for c in (F.lit(m), F.col(m))]).alias("metrics"),
        F.create_map(F.lit("threshold"), F.col("threshold").cast("string")).alias("parameters"),
        F.lit("").alias("artifacts_path"), F.lit("Threshold with the best F1 on labelled rows").alias("description"))
    if not best.isEmpty():
        registry_store.append(row, f"{model_id} {version}")
    return best.select(F.lit(model_id).alias("model_id"), F.lit(version).alias("version"), "threshold", "n_labelled",
                       "num_anomalies", *metrics)


def metrics_long(spark: SparkSession, base: str) -> DataFrame:
    """Stored model metrics, one row per (model, version, metric)."""
    return registry.metrics_long(read_table(spark, base, "model_versions"))


def run_metrics_summary(spark: SparkSession, base: str) -> DataFrame:
    """Statistics of run timings, host gauges and run counters."""
    return registry.run_metrics_summary(read_table(spark, base, "run_log"),
                                        read_table(spark, base, "host_samples"))


def select_model_version(spark: SparkSession, base: str, metric: str = "f1_score") -> DataFrame:
    """Each model's best version by the metric (higher is better)."""
    return registry.best_version(read_table(spark, base, "model_versions"), metric)


def latest_model_version(spark: SparkSession, base: str) -> DataFrame:
    """Each model's highest-numbered version."""
    return registry.latest_version(read_table(spark, base, "model_versions"))


# Reference SQL (DuckDB dialect) stating what each job returns, used by the tests.

METRICS_LONG_SQL = """
SELECT model_id, version, unnest(map_keys(metrics)) AS metric, unnest(map_values(metrics)) AS value
FROM model_versions
"""

RUN_METRICS_SUMMARY_SQL = """
WITH g AS (
  SELECT 'preprocessing_time' AS metric, preprocessing_time AS v FROM run_log
  UNION ALL SELECT 'embedding_time', embedding_time FROM run_log
  UNION ALL SELECT 'detection_time', detection_time FROM run_log
  UNION ALL SELECT 'total_time', total_time FROM run_log
  UNION ALL SELECT 'cpu_percent', cpu_percent FROM host_samples
  UNION ALL SELECT 'memory_percent', memory_percent FROM host_samples
  UNION ALL SELECT 'disk_usage_percent', disk_usage_percent FROM host_samples),
c AS (
  SELECT 'transactions_processed' AS metric, CAST(transactions_processed AS DOUBLE) AS v FROM run_log
  UNION ALL SELECT 'anomalies_detected', CAST(anomalies_detected AS DOUBLE) FROM run_log
  UNION ALL SELECT 'alerts_generated', CAST(alerts_generated AS DOUBLE) FROM run_log)
SELECT metric, avg(v) AS mean, stddev_pop(v) AS std, min(v) AS min, max(v) AS max, NULL AS total
FROM g GROUP BY metric
UNION ALL
SELECT metric, avg(v), NULL, NULL, NULL, sum(v) FROM c GROUP BY metric
"""

BEST_MODEL_VERSION_SQL = """
WITH v AS (SELECT model_id, version, metrics['f1_score'] AS m,
                  TRY_CAST(regexp_extract(version, '^v([0-9]+)$', 1) AS BIGINT) AS n FROM model_versions)
SELECT model_id, version, m AS metric_value FROM (
  SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY m IS NULL, m DESC, n) AS rn FROM v)
WHERE rn = 1
"""

LATEST_MODEL_VERSION_SQL = """
WITH v AS (SELECT *, TRY_CAST(regexp_extract(version, '^v([0-9]+)$', 1) AS BIGINT) AS n FROM model_versions)
SELECT model_id, version, created_at, artifacts_path, n_versions FROM (
  SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY n DESC) AS rn,
         count(*) OVER (PARTITION BY model_id) AS n_versions FROM v)
WHERE rn = 1
"""

SCORE_DISTRIBUTION_SQL = "WITH " + neighbors.SCORES_CTE + """
SELECT count(anomaly_score) AS n, avg(anomaly_score) AS mean, median(anomaly_score) AS median,
       stddev_pop(anomaly_score) AS std, min(anomaly_score) AS min, max(anomaly_score) AS max,
       quantile_cont(anomaly_score, 0.9) AS p90, quantile_cont(anomaly_score, 0.95) AS p95,
       quantile_cont(anomaly_score, 0.99) AS p99
FROM scores"""

ANOMALY_REPORT_SQL = "WITH " + neighbors.SCORES_CTE + """
SELECT count(*) AS total_transactions, count(*) FILTER (WHERE is_anomalous) AS anomalies_detected,
       coalesce(count(*) FILTER (WHERE is_anomalous) / nullif(count(*), 0), 0.0) AS anomaly_rate,
       avg(anomaly_score) AS score_mean, median(anomaly_score) AS score_median,
       stddev_samp(anomaly_score) AS score_std, min(anomaly_score) AS score_min,
       max(anomaly_score) AS score_max, CAST(0.35 AS DOUBLE) AS anomaly_threshold,
       CAST(0.8 AS DOUBLE) AS similarity_threshold,
       5 AS min_cluster_size, false AS use_clustering, 10 AS k
FROM scores"""

DETECTOR_METRICS_SQL = "WITH " + neighbors.SCORES_CTE + """,
lab AS (SELECT transaction_id, bool_or(is_fraud) AS label FROM card_txns GROUP BY transaction_id),
s AS (SELECT scores.*, lab.label FROM scores LEFT JOIN lab USING (transaction_id)),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_anomalous) AS a, count(label) AS l,
             count(*) FILTER (WHERE is_anomalous AND label) AS tp,
             count(*) FILTER (WHERE is_anomalous AND NOT label) AS fp,
             count(*) FILTER (WHERE NOT is_anomalous AND label) AS fn FROM s),
m AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS p, coalesce(tp / nullif(tp + fn, 0), 0.0) AS r FROM c)
SELECT 'knn_cosine' AS method, a AS num_anomalies, coalesce(a / nullif(n, 0), 0.0) AS detection_rate,
       CASE WHEN l > 0 THEN p END AS precision, CASE WHEN l > 0 THEN r END AS recall,
       CASE WHEN l > 0 THEN coalesce(2 * p * r / nullif(p + r, 0), 0.0) END AS f1_score
FROM m"""

PR_CURVE_SQL = "WITH " + neighbors.SCORES_CTE + """,
lab AS (SELECT transaction_id, bool_or(is_fraud) AS label FROM card_txns GROUP BY transaction_id),
s AS (SELECT anomaly_score AS score, lab.label FROM scores JOIN lab USING (transaction_id)
      WHERE lab.label IS NOT NULL),
g AS (SELECT score, count(*) AS n, count(*) FILTER (WHERE label) AS pos FROM s GROUP BY score),
c AS (SELECT score, sum(n) OVER (ORDER BY score DESC) AS cn, sum(pos) OVER (ORDER BY score DESC) AS cp FROM g),
tot AS (SELECT count(*) FILTER (WHERE label) AS p FROM s),
pts AS (SELECT score, cp / cn AS precision, cp / nullif((SELECT p FROM tot), 0) AS recall FROM c),
seg AS (SELECT *, coalesce(lag(recall) OVER (ORDER BY score DESC), 0.0) AS pr,
               coalesce(lag(precision) OVER (ORDER BY score DESC), 1.0) AS pp FROM pts)
SELECT score AS threshold, precision, recall,
       sum((recall - pr) * (precision + pp) / 2) OVER () AS pr_auc
FROM seg"""
