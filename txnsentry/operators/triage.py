"""The daily work queue of alerts: weak ones and known false alarms go, the rest is ranked."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnsentry.functions.text import clean_text
from txnsentry.session import stored

VERDICTS = ("resolved", "false_positive")
ALIKE = ["customer_id", "cleaned"]


def _with_other(verdicts: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Adds ``other``, the verdict before a row's if that was on another alert.

    The greatest ``verdict`` of any first rows is then their latest, and the
    greatest ``other`` the latest that is on another alert than that one.
    """
    before = F.max("verdict").over(Window.partitionBy(*keys).orderBy(*order, "verdict").rowsBetween(Window.unboundedPreceding, -1))
    return verdicts.withColumn("other", F.when(before["alert_id"] != F.col("verdict.alert_id"), before))


def false_alarms(alerts: DataFrame, events: DataFrame) -> DataFrame:
    """``alert_id`` of alerts whose latest earlier verdict on another alike alert was a false alarm.

    Alerts are alike if they share a known customer and a cleaned description
    that is not empty. They are walked through in parts of one day; of earlier
    days, the two latest verdicts on different alerts are carried in, so that
    a customer with very many alike alerts is shared out over the days.
    """
    alike = alerts.select("alert_id", "timestamp", "customer_id", clean_text("description").alias("cleaned")) \
        .where("customer_id != 'unknown' and cleaned != ''")
    status = F.lower(F.trim("status"))
    verdict = F.struct("ts", "seq", "alert_id", (status == "false_positive").alias("false_alarm"))
    given = (events.dropDuplicates(["seq"]).where(status.isin(*VERDICTS)).join(alike.drop("timestamp"), "alert_id")
             .select(*ALIKE, F.to_date("ts").alias("day"), F.col("ts").alias("time"), verdict.alias("verdict")))
    asked = alike.select(*ALIKE, F.to_date("timestamp").alias("day"), F.col("timestamp").alias("time"), F.col("alert_id").alias("asked"))
    rows = _with_other(given, [*ALIKE, "day"], []).unionByName(asked, allowMissingColumns=True)

    def latest(window) -> list:
        return [F.max("verdict").over(window).alias("latest"), F.max("other").over(window).alias("latest_other")]

    # A verdict of the same moment is not earlier than the alert.
    within = Window.partitionBy(*ALIKE, "day").orderBy("time", F.col("asked").isNull()).rowsBetween(Window.unboundedPreceding, -1)
    today = rows.select(*ALIKE, "day", "asked", *latest(within)).where("asked is not null")
    days = rows.groupBy(*ALIKE, "day").agg(F.max("verdict").alias("verdict"), F.max("other").alias("other"))
    ends = days.select(*ALIKE, "day", F.explode(F.array("other", "verdict")).alias("verdict"))
    earlier = Window.partitionBy(*ALIKE).orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    carried = (_with_other(ends, ALIKE, ["day"]).select(*ALIKE, "day", *latest(earlier)).groupBy(*ALIKE, "day")
               .agg(F.max("latest").alias("carried"), F.max("latest_other").alias("carried_other")))

    def on_another(c: str):
        return F.when(F.col(c)["alert_id"] != F.col("asked"), F.col(c))

    last = F.coalesce(*[on_another(c) for c in ("latest", "latest_other", "carried", "carried_other")])
    return today.join(carried, [*ALIKE, "day"]).where(last["false_alarm"]).select(F.col("asked").alias("alert_id"))


def ranked_by_day(alerts: DataFrame) -> DataFrame:
    """Adds ``daily_rank``: from 1 within ``alert_date``, by falling score and then id.

    Rows are sorted as a whole and numbered in the parts that this gives, so a
    day with very many alerts is not one task's work.
    """
    order = [F.desc("anomaly_score"), F.asc("alert_id")]
    parts = stored(alerts.repartitionByRange(F.asc("alert_date"), *order).withColumn("part", F.spark_partition_id()), "ranked-alerts")
    before = F.sum("n").over(Window.partitionBy("alert_date").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = (parts.groupBy("alert_date", "part").agg(F.count("*").alias("n"))
              .select("alert_date", "part", F.coalesce(before, F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy("alert_date", "part").orderBy(*order))
    return (parts.withColumn("place", place).join(starts, ["alert_date", "part"])
            .withColumn("daily_rank", (F.col("start") + F.col("place")).cast("int")).drop("part", "place", "start"))


def triage(alerts: DataFrame, events: DataFrame, least_score: float = 0.8, daily_limit: int = 1000) -> DataFrame:
    """``(alert_id, alert_date, decision, daily_rank)`` of every alert in a log.

    ``low`` alerts score below ``least_score``; ``suppressed`` ones repeat a
    known false alarm; the rest is ranked within its day and ``queued`` up to
    ``daily_limit``, then ``over_limit``. An alert logged again counts once,
    as it was first; verdicts given after an alert was raised don't matter.
    """
    first = (alerts.groupBy("alert_id")
             .agg(F.min_by(F.struct("timestamp", "customer_id", "description", "anomaly_score"), "timestamp").alias("a"))
             .select("alert_id", "a.*", F.to_date("a.timestamp").alias("alert_date")))
    known = false_alarms(first, events).withColumn("known", F.lit(True))
    low = F.isnan("anomaly_score") | (F.col("anomaly_score") < least_score)
    decided = stored(first.join(known, "alert_id", "left").select(
        "alert_id", "alert_date", "anomaly_score",
        F.when(low, "low").when(F.col("known"), "suppressed").alias("decision")), "triaged-alerts")
    ranked = ranked_by_day(decided.where("decision is null")).withColumn(
        "decision", F.when(F.col("daily_rank") > daily_limit, "over_limit").otherwise("queued"))
    return (decided.where("decision is not null").unionByName(ranked, allowMissingColumns=True)
            .select("alert_id", "alert_date", "decision", "daily_rank"))
