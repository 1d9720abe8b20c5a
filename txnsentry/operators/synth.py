"""Labelled synthetic transactions of any size, generated in Spark.

Every random draw is a seeded hash of (seed, row id, field), so the table
is the same however it is partitioned and can be regenerated in parallel.
Customers have a typical amount (mean U(20, 200), std U(5, 50)) and 5-20
frequent merchants. Normal rows pick a frequent merchant with probability
0.8 and draw ``max(0.01, N(mean, std))``; fraud rows use a merchant outside
the frequent set, a tiny (U(0.01, 1)) or a large (mean + std * U(5, 15))
amount, a day in the last 30% of the range and a warning in the text.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.functions.text import wall_clock
from txnsentry.operators.clustering import ordered_index

# Merchant categories and description templates of the generated data.
CATEGORIES = ("Groceries", "Dining", "Travel", "Electronics", "Health", "Bills", "Entertainment",
              "Clothing", "HomeServices", "Fuel")
TEMPLATES = ("Purchase at {m}", "Payment to {m}", "{m} card transaction")
# Warning phrases appended to every planted fraud row.
WARNINGS = ("urgent transfer", "unusual location", "new device", "account verification",
            "gift card purchase", "wire request", "password reset", "overseas charge")


def _u(seed: int, field: str, *cols) -> F.Column:
    """A uniform draw in (0, 1) from a seeded hash."""
    h = F.xxhash64(F.lit(seed), F.lit(field), *cols).cast("double") / F.lit(2.0 ** 64) + F.lit(0.5)
    return F.least(F.greatest(h, F.lit(1e-12)), F.lit(1 - 1e-12))


def _pick(options, index: F.Column) -> F.Column:
    return F.element_at(F.array(*[F.lit(o) for o in options]), index.cast("int") + 1)


def generate_profiles(spark: SparkSession, n_customers: int, seed: int, n_merchants: int) -> DataFrame:
    cid = F.col("id")
    n_freq = F.lit(5) + F.floor(_u(seed, "nfreq", cid) * 16)
    freq = F.array_distinct(F.transform(F.sequence(F.lit(0), n_freq.cast("int") - 1),
                                        lambda j: F.pmod(F.xxhash64(F.lit(seed), F.lit("freq"), cid, j),
                                                         F.lit(n_merchants))))
    return spark.range(n_customers).select(
        F.col("id").alias("cust_idx"),
        F.concat(F.lit("CUST_"), F.substring(F.md5(F.concat_ws(":", F.lit(seed), F.lit("c"), cid)), 1, 8))
        .alias("customer_id"),
        (F.lit(20.0) + _u(seed, "mean", cid) * 180).alias("mean"),
        (F.lit(5.0) + _u(seed, "std", cid) * 45).alias("std"),
        freq.alias("frequent"))


def generate_transactions(spark: SparkSession, n: int, merchants: DataFrame, n_customers: int = 10_000,
                          fraud_ratio: float = 0.01, seed: int = 42,
                          start: dt.datetime = dt.datetime(2025, 1, 1),
                          end: dt.datetime = dt.datetime(2025, 12, 31)) -> DataFrame:
    """``int(n (1 - r))`` normal and ``int(n r)`` fraud rows from the given merchants.

    ``merchants`` holds ``(merchant_id, category)``; merchants get a dense
    index in the order of their id hashes.
    """
    n_fraud = int(n * fraud_ratio)
    n_normal = int(n * (1 - fraud_ratio))
    m = (merchants.select("merchant_id", "category").dropDuplicates(["merchant_id"])
         .withColumn("_h", F.xxhash64("merchant_id")).dropDuplicates(["_h"]))
    index = ordered_index(m, "_h").withColumnRenamed("index", "m_idx")
    m = m.join(index, "_h").drop("_h")
    n_merchants = m.count()
    profiles = generate_profiles(spark, n_customers, seed, n_merchants)
    days = (end - start).days
    rid = F.col("id")
    fraud = rid >= F.lit(n_normal)
    rows = spark.range(n_normal + n_fraud).select(
        "id", fraud.alias("is_fraud"),
        F.pmod(F.xxhash64(F.lit(seed), F.lit("cust"), rid), F.lit(n_customers)).alias("cust_idx"))
    rows = rows.join(profiles, "cust_idx")
    any_merchant = F.pmod(F.xxhash64(F.lit(seed), F.lit("any"), rid), F.lit(n_merchants))
    frequent_pick = F.element_at("frequent", (F.pmod(F.xxhash64(F.lit(seed), F.lit("fq"), rid),
                                                     F.size("frequent")) + 1).cast("int"))
    outside = F.element_at(F.filter(F.transform(F.sequence(F.lit(0), F.lit(7)), lambda j: F.pmod(
        F.xxhash64(F.lit(seed), F.lit("out"), rid, j), F.lit(n_merchants))),
        lambda x: ~F.array_contains(F.col("frequent"), x)), 1)
    normal_merchant = F.when(_u(seed, "p80", rid) < 0.8, frequent_pick).otherwise(any_merchant)
    m_idx = F.when(F.col("is_fraud"), F.coalesce(outside, any_merchant)).otherwise(normal_merchant)
    z = F.sqrt(F.lit(-2.0) * F.log(_u(seed, "z1", rid))) * F.cos(F.lit(2 * math.pi) * _u(seed, "z2", rid))
    normal_amount = F.round(F.greatest(F.lit(0.01), F.col("mean") + F.col("std") * z), 2)
    fraud_amount = F.when(_u(seed, "fsmall", rid) < 0.5, F.round(F.lit(0.01) + _u(seed, "fa", rid) * 0.99, 2)) \
        .otherwise(F.round(F.col("mean") + F.col("std") * (F.lit(5.0) + _u(seed, "fb", rid) * 10), 2))
    day = F.when(F.col("is_fraud"), F.floor((F.lit(0.7) + F.lit(0.3) * _u(seed, "fday", rid)) * days)) \
        .otherwise(F.floor(_u(seed, "day", rid) * (days + 1)))
    rows = rows.select("id", "is_fraud", "customer_id", m_idx.alias("m_idx"),
                       F.when(F.col("is_fraud"), fraud_amount).otherwise(normal_amount).alias("amount"),
                       day.cast("int").alias("day"))
    rows = rows.join(F.broadcast(m), "m_idx")
    name = F.substring(F.col("merchant_id"), 7, 8)
    template = _pick(TEMPLATES, F.floor(_u(seed, "tpl", rid) * len(TEMPLATES)))
    text = F.concat(F.lower(F.col("category")), F.lit(" "), F.regexp_replace(template, r"\{m\}", name))
    warning = _pick(WARNINGS, F.floor(_u(seed, "warn", rid) * len(WARNINGS)))
    description = F.when(F.col("is_fraud"), F.concat(text, F.lit(" - "), warning)).otherwise(text)
    return rows.select(
        F.concat(F.lit("TXN_"), F.md5(F.concat_ws(":", F.lit(seed), F.lit("t"), rid))).alias("transaction_id"),
        "customer_id", "merchant_id",
        F.timestamp_add("DAY", F.col("day"), wall_clock(start)).alias("date"),
        "amount", description.alias("description"), "category", "is_fraud")
