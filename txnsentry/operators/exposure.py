"""Where stolen cards were last used honestly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def exposed_purchases(transactions: DataFrame, days: int = 30) -> DataFrame:
    """Honest purchases as ``(customer_id, merchant_id, date, exposed)``.

    A purchase is exposed if the customer was defrauded at another merchant
    within ``days`` after it. Time is cut into stretches of that length, so a
    purchase has to look at its own and the next one only and a customer with
    many purchases is shared out. The next fraud answers for a purchase unless
    it happened at the same merchant; then the next one elsewhere does, which
    every fraud carries with it.
    """
    stretch = F.floor(F.unix_seconds(F.col("date").cast("timestamp")) / (days * DAY_SECONDS))
    rows = (transactions.where("date is not null and merchant_id is not null and is_fraud is not null")
            .select("customer_id", "merchant_id", "date", "is_fraud"))
    in_order = Window.partitionBy("customer_id").orderBy("date", "merchant_id")
    moment = F.struct("date", "merchant_id")
    moved = ~F.coalesce(F.lag("merchant_id").over(in_order) == F.col("merchant_id"), F.lit(False))
    frauds = (rows.where("is_fraud").distinct().withColumn("moved", F.when(moved, moment))
              .withColumn("elsewhere", F.min("moved").over(in_order.rowsBetween(1, Window.unboundedFollowing)))
              .select("customer_id", "date", F.lit(1).alias("kind"), F.struct("date", "merchant_id", "elsewhere").alias("fraud"),
                      F.explode(F.array(stretch, stretch - 1)).alias("stretch")))
    bought = rows.where("not is_fraud").select("customer_id", "merchant_id", "date", F.lit(0).alias("kind"), stretch.alias("stretch"))
    # Backwards in time; a fraud at the very moment of a purchase comes after it here and so does not count.
    later = (Window.partitionBy("customer_id", "stretch").orderBy(F.desc("date"), "kind")
             .rowsBetween(Window.unboundedPreceding, -1))
    following = bought.unionByName(frauds, allowMissingColumns=True).withColumn("next", F.min("fraud").over(later)).where("kind = 0")
    hit = F.when(F.col("next.merchant_id") != F.col("merchant_id"), F.col("next.date")).otherwise(F.col("next.elsewhere.date"))
    near = F.timestamp_diff("MICROSECOND", F.col("date"), hit) <= days * DAY_SECONDS * 1_000_000
    return following.select("customer_id", "merchant_id", "date", F.coalesce(near, F.lit(False)).alias("exposed"))


def merchant_exposure(purchases: DataFrame) -> DataFrame:
    """Customers and victims of each merchant, and when exposed purchases were made there."""
    exposed_at = F.when(F.col("exposed"), F.col("date"))
    per_customer = purchases.groupBy("merchant_id", "customer_id").agg(F.min(exposed_at).alias("first"), F.max(exposed_at).alias("last"))
    counts = per_customer.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("n_customers"), F.count("first").alias("n_victims"),
        F.min("first").alias("first_exposure"), F.max("last").alias("last_exposure"))
    return counts.select("merchant_id", "n_customers", "n_victims", (F.col("n_victims") / F.col("n_customers")).alias("victim_rate"),
                         "first_exposure", "last_exposure")
