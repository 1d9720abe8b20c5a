"""Jobs that read the labelled transaction history as customers' past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.operators.exposure import exposed_purchases, merchant_exposure
from txnsentry.operators.history import history_features
from txnsentry.operators.sequences import frequent_sequences
from txnsentry.plans.quality import ingest_transactions
from txnsentry.sources.tables import read_table


def feed_history_features(spark: SparkSession, base: str) -> DataFrame:
    """Each newly ingested transaction against its customer's history up to that moment."""
    return history_features(ingest_transactions(spark, base), read_table(spark, base, "card_txns"))


def frequent_category_sequences(spark: SparkSession, base: str, min_support: float = 0.1) -> DataFrame:
    """Ordered merchant-category patterns that at least a tenth of the customers share."""
    bought = (read_table(spark, base, "card_txns").where("date is not null").groupBy("transaction_id")
              .agg(F.first(F.struct("customer_id", "merchant_id", "date")).alias("t")).select("transaction_id", "t.*"))
    merchants = read_table(spark, base, "merchant_profiles").select("merchant_id", "category")
    return frequent_sequences(bought.join(merchants, "merchant_id").select(
        "customer_id", F.struct("date", "transaction_id").alias("place"), "category"), min_support)


def compromised_merchants(spark: SparkSession, base: str) -> DataFrame:
    """Merchants with the share of their customers who were defrauded elsewhere soon after buying there."""
    once = (read_table(spark, base, "card_txns").groupBy("transaction_id")
            .agg(F.first(F.struct("customer_id", "merchant_id", "date", "is_fraud")).alias("t")).select("t.*"))
    return merchant_exposure(exposed_purchases(once))


# Reference SQL (DuckDB dialect) stating what a job returns, used by the tests.

COMPROMISED_MERCHANTS_SQL = """
WITH tx AS (SELECT DISTINCT ON (transaction_id) * FROM card_txns),
t AS (SELECT * FROM tx WHERE date IS NOT NULL AND merchant_id IS NOT NULL AND is_fraud IS NOT NULL),
p AS (SELECT *, EXISTS (SELECT 1 FROM t f WHERE f.is_fraud AND f.customer_id = b.customer_id AND f.merchant_id <> b.merchant_id
                        AND f.date > b.date AND f.date <= b.date + INTERVAL 720 HOUR) AS exposed
      FROM t b WHERE NOT is_fraud)
SELECT merchant_id, count(DISTINCT customer_id) AS n_customers, count(DISTINCT customer_id) FILTER (exposed) AS n_victims,
       count(DISTINCT customer_id) FILTER (exposed) / count(DISTINCT customer_id) AS victim_rate,
       min(date) FILTER (exposed) AS first_exposure, max(date) FILTER (exposed) AS last_exposure
FROM p GROUP BY merchant_id
"""
