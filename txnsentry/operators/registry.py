"""Queries over the model-version table and the run and host logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_TIMINGS = ("preprocessing_time", "embedding_time", "detection_time", "total_time")
HOST_GAUGES = ("cpu_percent", "memory_percent", "disk_usage_percent")
RUN_COUNTERS = ("transactions_processed", "anomalies_detected", "alerts_generated")


def version_number(col: str = "version"):
    """The integer after 'v' (so v10 follows v9); null when absent."""
    return F.regexp_extract(F.col(col), r"^v(\d+)$", 1).try_cast("long")


def metrics_long(versions: DataFrame) -> DataFrame:
    """One row per (model, version, metric key present in the metrics map)."""
    return versions.select("model_id", "version", F.explode("metrics").alias("metric", "value"))


def best_version(versions: DataFrame, metric: str, higher_is_better: bool = True) -> DataFrame:
    """Each model's version with the best metric value.

    Versions lacking the metric rank last; ties go to the earliest version
    number. An arg-min per model, so no model's versions are sorted whole.
    """
    value = F.try_element_at(F.col("metrics"), F.lit(metric))
    signed = -value if higher_is_better else value
    order = F.struct(value.isNull().alias("a"), signed.alias("b"), version_number().alias("c"),
                     F.col("version").alias("d"))
    best = versions.groupBy("model_id").agg(F.min_by(F.struct("version", value.alias("v")), order).alias("_b"))
    return best.select("model_id", F.col("_b.version").alias("version"), F.col("_b.v").alias("metric_value"))


def latest_version(versions: DataFrame) -> DataFrame:
    """Each model's highest-numbered version, with its count of versions."""
    order = F.struct(version_number().alias("n"), F.col("version").alias("v"))
    agg = versions.groupBy("model_id").agg(
        F.max_by(F.struct("version", "created_at", "artifacts_path"), order).alias("_l"),
        F.count(F.lit(1)).alias("n_versions"))
    return agg.select("model_id", "_l.version", "_l.created_at", "_l.artifacts_path", "n_versions")


def run_metrics_summary(run_log: DataFrame, host_samples: DataFrame) -> DataFrame:
    """Mean, population std, min and max of timings and gauges; sum and mean of counters."""
    def stacked(df, names, kind):
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names
        ])).alias("s")).select("s.metric", "s.value", F.lit(kind).alias("kind"))

    rows = (stacked(run_log, RUN_TIMINGS, "gauge")
            .unionByName(stacked(host_samples, HOST_GAUGES, "gauge"))
            .unionByName(stacked(run_log, RUN_COUNTERS, "counter")))
    agg = rows.groupBy("metric", "kind").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"), F.sum("value").alias("total"))
    named = [(n, "gauge") for n in RUN_TIMINGS + HOST_GAUGES] + [(n, "counter") for n in RUN_COUNTERS]
    # An empty log still has its metrics, without values.
    agg = run_log.sparkSession.createDataFrame(named, "metric string, kind string").join(agg, ["metric", "kind"], "left")
    gauge = F.col("kind") == "gauge"
    return agg.select(
        "metric", "mean",
        F.when(gauge, F.col("std")).alias("std"),
        F.when(gauge, F.col("min")).alias("min"),
        F.when(gauge, F.col("max")).alias("max"),
        F.when(~gauge, F.col("total")).alias("total"))
