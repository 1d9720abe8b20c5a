"""Totals over a key's earlier rows, for rows that are not part of that history themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnsentry.functions.stats import nan_to_null
from txnsentry.operators.features import MICROS_PER_HOUR


def totals_before(rows: DataFrame, history: DataFrame, keys: list[str], time_col: str,
                  totals: dict[str, Column]) -> DataFrame:
    """``rows`` with the sum of each expression over the ``history`` rows of equal keys and an earlier time.

    ``last_time`` is the latest such time. Both tables are sorted together in
    parts of one key and day; what a key had before a day is carried in from one row of
    totals per earlier day, so that a key with very many rows is shared out over
    its days. Rows without any history get nulls.
    """
    names = [*totals, "last_time"]
    past = history.select(*keys, F.col(time_col).alias("_time"), F.lit(1).alias("_past"),
                          *[expr.alias(name) for name, expr in totals.items()], F.col(time_col).alias("last_time"))
    asked = rows.select(*keys, F.col(time_col).alias("_time"), F.lit(0).alias("_past"), F.struct("*").alias("_row"))
    both = (asked.unionByName(past, allowMissingColumns=True).where(F.col("_time").isNotNull())
            .withColumn("_day", F.to_date("_time")))

    def so_far(window) -> list[Column]:
        return [(F.max if name == "last_time" else F.sum)(name).over(window).alias(f"_{name}") for name in names]

    # New rows come before history of the same moment, which is not earlier.
    same_day = Window.partitionBy(*keys, "_day").orderBy("_time", "_past").rowsBetween(Window.unboundedPreceding, -1)
    within = both.select("*", *so_far(same_day)).where("_past = 0").select(*keys, "_day", "_row", *[f"_{n}" for n in names])
    days = both.groupBy(*keys, "_day").agg(*[(F.max if n == "last_time" else F.sum)(n).alias(n) for n in names])
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_day").alias("_k_day"),
                          *[c.alias(f"_before{i}") for i, c in enumerate(so_far(earlier))])
    match = F.col("_day") == F.col("_k_day")
    for key in keys:
        match = match & F.col(key).eqNullSafe(F.col(f"_k_{key}"))

    def whole(i: int, name: str) -> Column:
        now, before = F.col(f"_{name}"), F.col(f"_before{i}")
        return F.coalesce(now, before) if name == "last_time" else F.coalesce(now + before, now, before)

    return (within.join(carried, match, "left")
            .select("_row.*", *[whole(i, name).alias(name) for i, name in enumerate(names)]))


def history_features(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Each new transaction's features against its customer's stored history up to that moment.

    History rows with equal ids count once, undated ones and those without a
    customer never; missing and NaN amounts are left out of means and
    deviations. Amounts are summed as differences from the customer's first one, which no later row can change,
    so that the deviation stays exact. A deviation below 1e-9 divides by 1.
    """
    amount = nan_to_null(F.col("amount"))
    past = (history.where("date is not null and customer_id is not null").groupBy("transaction_id")
            .agg(F.first(F.struct("customer_id", "merchant_id", "date", "amount")).alias("t")).select("t.*"))
    first = (past.where(amount.isNotNull()).groupBy("customer_id")
             .agg(F.min(F.struct("date", "amount"))["amount"].alias("first_amount")))
    past = past.join(first, "customer_id", "left")
    apart = amount - F.col("first_amount")
    asked = rows.select("transaction_id", "customer_id", "merchant_id", "date", "amount")
    seen = totals_before(asked, past, ["customer_id"], "date", {
        "n_history": F.lit(1), "n_amounts": amount.isNotNull().cast("int"), "apart": apart, "squares": apart * apart})
    seen = seen.withColumnRenamed("last_time", "prev_tx_time")
    known = past.where(F.col("merchant_id").isNotNull())
    both = totals_before(seen, known, ["customer_id", "merchant_id"], "date", {"merchant_frequency": F.lit(1)}).drop("last_time")
    n = F.col("n_amounts")
    mean = F.when(n > 0, F.col("first_amount") + F.col("apart") / n)
    variance = F.when(n > 1, (F.col("squares") - F.col("apart") * F.col("apart") / n) / (n - 1))
    std = F.sqrt(F.greatest(variance, F.lit(0.0) * variance))
    return both.join(first, "customer_id", "left").select(
        "transaction_id", "customer_id", "date", "amount", F.coalesce("n_history", F.lit(0)).cast("long").alias("n_history"),
        "prev_tx_time", (F.timestamp_diff("MICROSECOND", F.col("prev_tx_time"), F.col("date")) / MICROS_PER_HOUR)
        .alias("time_since_prev_tx"),
        mean.alias("customer_avg_amount"), std.alias("customer_std_amount"),
        ((F.col("amount") - mean) / F.when(std < 1e-9, 1.0).otherwise(std)).alias("amount_zscore"),
        F.coalesce("merchant_frequency", F.lit(0)).cast("long").alias("merchant_frequency"))
