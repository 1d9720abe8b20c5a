"""Protection jobs: masked and encrypted account columns, request quotas."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.operators import protection
from txnsentry.sources.tables import read_table

QUOTA = 100
WINDOW_SECONDS = 3600
QUOTA_AS_OF = dt.datetime(2025, 4, 21, 10, 45, 0)
KEY_CONF = "spark.txnsentry.encryption.key"


def mask_columns(spark: SparkSession, base: str) -> DataFrame:
    """Account records with sensitive columns masked to their last four characters."""
    return protection.mask_columns(read_table(spark, base, "cardholder_accounts"))


def encryption_key(spark: SparkSession) -> bytes:
    """A 32-byte AES key from the session setting, or a fresh key for this run."""
    secret = spark.conf.get(KEY_CONF, None)
    if secret:
        return hashlib.sha256(secret.encode("utf-8")).digest()
    return os.urandom(32)


def encrypt_columns(spark: SparkSession, base: str) -> DataFrame:
    """Encrypted account columns, decrypted again and checked against the originals.

    Returns ``account_id``, the five encrypted columns (``*_encrypted``,
    base64 text) and ``roundtrip_ok``, true when every decrypted value equals
    its original (nulls included).
    """
    key = encryption_key(spark)
    accounts = read_table(spark, base, "cardholder_accounts")
    cols = list(protection.SENSITIVE_COLUMNS)
    enc = protection.encrypt_columns(accounts.select("account_id", *cols), key, cols, suffix="_encrypted")
    dec = protection.decrypt_columns(enc, key, cols, suffix="_encrypted")
    both = enc.join(dec.withColumnsRenamed({c: f"{c}_decrypted" for c in cols}), "account_id") \
        .join(accounts.select("account_id", *cols), "account_id")
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.col(f"{c}_decrypted").eqNullSafe(F.col(c))
    return both.select("account_id", *[f"{c}_encrypted" for c in cols], ok.alias("roundtrip_ok"))


def rate_limit_events(spark: SparkSession, base: str) -> DataFrame:
    """Each API request allowed or refused under 100 per client per hour."""
    return protection.rate_limit_events(read_table(spark, base, "api_requests"), QUOTA, WINDOW_SECONDS)


def remaining_quota(spark: SparkSession, base: str, as_of: dt.datetime = QUOTA_AS_OF) -> DataFrame:
    """Requests each client may still make at ``as_of``."""
    decisions = rate_limit_events(spark, base)
    return protection.remaining_quota(decisions, as_of, QUOTA, WINDOW_SECONDS)


# Reference SQL (DuckDB dialect) stating what each job returns, used by the tests.

MASKED_ACCOUNTS_SQL = """
SELECT account_id, customer_id, holder_name,
  CASE WHEN length(credit_card) <= 4 THEN repeat('*', length(credit_card))
       ELSE repeat('*', length(credit_card) - 4) || right(credit_card, 4) END AS credit_card,
  CASE WHEN length(ssn) <= 4 THEN repeat('*', length(ssn))
       ELSE repeat('*', length(ssn) - 4) || right(ssn, 4) END AS ssn,
  CASE WHEN length(password) <= 4 THEN repeat('*', length(password))
       ELSE repeat('*', length(password) - 4) || right(password, 4) END AS password,
  CASE WHEN length(account_number) <= 4 THEN repeat('*', length(account_number))
       ELSE repeat('*', length(account_number) - 4) || right(account_number, 4) END AS account_number,
  CASE WHEN length(api_key) <= 4 THEN repeat('*', length(api_key))
       ELSE repeat('*', length(api_key) - 4) || right(api_key, 4) END AS api_key
FROM cardholder_accounts
"""
