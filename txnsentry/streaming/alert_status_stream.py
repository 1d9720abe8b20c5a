"""Current alert state kept up to date while status events stream in.

Each micro-batch appends its events to an event history (keyed by batch
id), then recomputes the state of only the alerts it touched from their
whole history and upserts those rows. The state table is the latest upsert
per alert over the starting state of every logged alert, so late events are
placed by their time and the result does not depend on batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnsentry.operators import alerts as alert_ops
from txnsentry.session import run_folder
from txnsentry.sources.tables import read_table
from txnsentry.streaming.common import read_batches, read_stream, run_available, write_batch

EVENT_SCHEMA = T.StructType([
    T.StructField("alert_id", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("seq", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("note", T.StringType()),
])

STATE_COLUMNS = "alert_id string, status string, updated_at timestamp_ntz, " \
                "notes array<struct<timestamp:timestamp_ntz,text:string>>"


def state_table(spark: SparkSession, alerts: DataFrame, out: str) -> DataFrame:
    """Latest upserted state per alert, else its starting state."""
    empty = spark.createDataFrame([], EVENT_SCHEMA)
    start = alert_ops.current_alert_state(alerts, empty)
    ups = read_batches(spark, f"{out}/state_upserts", STATE_COLUMNS)
    latest = ups.groupBy("alert_id").agg(F.max_by(F.struct("status", "updated_at", "notes"),
                                                  F.col("batch_id")).alias("_s"))
    joined = start.join(latest, "alert_id", "left")
    return joined.select(
        "alert_id",
        F.when(F.col("_s").isNotNull(), F.col("_s.status")).otherwise(F.col("status")).alias("status"),
        F.when(F.col("_s").isNotNull(), F.col("_s.updated_at")).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(F.col("_s").isNotNull(), F.col("_s.notes")).otherwise(F.col("notes")).alias("notes"))


def run_alert_status_stream(spark: SparkSession, folder: str, alerts: DataFrame, out: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Consume all available status-event files under ``folder``; return the state table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/events", batch_id)
        touched = batch.select("alert_id").distinct()
        history = spark.read.parquet(f"{out}/events").drop("batch_id").join(touched, "alert_id", "left_semi")
        logged = alerts.join(touched, "alert_id", "left_semi")
        write_batch(alert_ops.current_alert_state(logged, history), f"{out}/state_upserts", batch_id)

    stream = read_stream(spark, folder, "alert_status_events", EVENT_SCHEMA, files_per_batch)
    run_available(stream.writeStream.foreachBatch(handle), f"{out}/_checkpoint")
    return state_table(spark, alerts, out)


def alert_status_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream the stored status events onto the stored alert log; return the state table."""
    alerts = read_table(spark, base, "card_alerts")
    return run_alert_status_stream(spark, base, alerts, run_folder(spark, "alert_status_stream"))
