"""Typed ingest of the raw feed: checks, quarantine and latest valid version per id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsentry.functions.text import is_plain_decimal, plain_decimal_value, strict_timestamp

AMOUNT_MIN = 0.0
AMOUNT_MAX = 1_000_000.0
DESCRIPTION_MIN = 5
DESCRIPTION_MAX = 1000

TYPED_COLUMNS = ["transaction_id", "customer_id", "merchant_id", "date", "amount", "description",
                 "category", "received_at"]


def check_feed(feed: DataFrame) -> DataFrame:
    """Add ``failed_checks`` (names of the checks a row fails) and parsed values."""
    amount = plain_decimal_value("amount")
    length = F.length("description")
    checks = [
        ("transaction_id_missing", F.col("transaction_id").isNull()),
        ("customer_id_missing", F.col("customer_id").isNull()),
        ("merchant_id_missing", F.col("merchant_id").isNull()),
        ("date_unparsable", strict_timestamp("date").isNull()),
        ("amount_not_plain_decimal", ~F.coalesce(is_plain_decimal("amount"), F.lit(False))),
        ("amount_out_of_range", F.coalesce((amount < AMOUNT_MIN) | (amount > AMOUNT_MAX), F.lit(False))),
        ("description_missing", F.col("description").isNull()),
        ("description_length", F.coalesce((length < DESCRIPTION_MIN) | (length > DESCRIPTION_MAX), F.lit(False))),
    ]
    failed = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    return (feed.withColumn("failed_checks", failed)
            .withColumn("_date", strict_timestamp("date"))
            .withColumn("_amount", amount))


def typed_rows(checked: DataFrame) -> DataFrame:
    """Valid checked rows in the typed layout."""
    return checked.where(F.size("failed_checks") == 0).select(
        "transaction_id", "customer_id", "merchant_id", F.col("_date").alias("date"),
        F.col("_amount").alias("amount"), "description", "category", "received_at")


def quarantined_rows(checked: DataFrame) -> DataFrame:
    """Invalid rows as delivered, with the names of their failed checks."""
    return checked.where(F.size("failed_checks") > 0).drop("_date", "_amount")


def latest_by_key(rows: DataFrame, key: str = "transaction_id", order_col: str = "received_at") -> DataFrame:
    """The row with the greatest ``order_col`` per key (a grouped arg-max)."""
    cols = [c for c in rows.columns if c != key]
    best = rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order_col)).alias("_r"))
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols]).select(*rows.columns)
