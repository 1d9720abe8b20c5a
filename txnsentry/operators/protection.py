"""Column masking, reversible column encryption and per-client rate limits."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsentry.functions.text import wall_clock
from txnsentry.operators.features import time_since_previous
from txnsentry.operators.history import totals_before

SENSITIVE_COLUMNS = ("credit_card", "ssn", "password", "account_number", "api_key")


def mask_keep_last4(c) -> F.Column:
    """Stars for all but the last four characters; all stars when four or fewer."""
    col = F.col(c) if isinstance(c, str) else c
    n = F.length(col)
    return (F.when(col.isNull(), None)
            .when(n <= 4, F.repeat(F.lit("*"), n))
            .otherwise(F.concat(F.repeat(F.lit("*"), n - 4), F.substring(col, -4, 4))))


def mask_columns(df: DataFrame, cols=SENSITIVE_COLUMNS) -> DataFrame:
    """Mask the sensitive columns that are present; others are unchanged."""
    return df.select(*[mask_keep_last4(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def encrypt_columns(df: DataFrame, key: bytes, cols=SENSITIVE_COLUMNS, suffix: str = "") -> DataFrame:
    """AES-GCM encrypt string columns (authenticated, random IV) to base64 text."""
    k = F.lit(key)
    return df.select(*[
        F.base64(F.aes_encrypt(F.col(c).cast("binary"), k, F.lit("GCM"))).alias(c + suffix)
        if c in cols else F.col(c) for c in df.columns])


def decrypt_columns(df: DataFrame, key: bytes, cols=SENSITIVE_COLUMNS, suffix: str = "") -> DataFrame:
    """Reverse :func:`encrypt_columns`; a tampered value fails the authentication check."""
    k = F.lit(key)
    encrypted = {c + suffix: c for c in cols}
    return df.select(*[
        F.aes_decrypt(F.unbase64(F.col(name)), k, F.lit("GCM")).cast("string").alias(encrypted[name])
        if name in encrypted else F.col(name) for name in df.columns])


def _micros(series: pd.Series) -> np.ndarray:
    return series.values.astype("datetime64[us]").astype(np.int64)


def _sliding_quota(limit: int, window_us: int, key_col: str, ts_col: str):
    """Per-partition scan over rows sorted by (key, ts, id), with a bounded queue per key."""
    def run(batches):
        current = None
        queue: list[int] = []
        head = 0
        for pdf in batches:
            keys = pdf[key_col].to_numpy()
            ts = _micros(pdf[ts_col])
            allowed = np.zeros(len(pdf), dtype=bool)
            for i in range(len(pdf)):
                if keys[i] != current:
                    current = keys[i]
                    queue, head = [], 0
                t = ts[i]
                while head < len(queue) and queue[head] < t - window_us:
                    head += 1
                if len(queue) - head < limit:
                    allowed[i] = True
                    queue.append(t)
                    if head > limit:
                        queue, head = queue[head:], 0
            out = pdf.copy()
            out["allowed"] = allowed
            yield out
    return run


def rate_limit_events(requests: DataFrame, limit: int = 100, window_seconds: int = 3600,
                      key_col: str = "client_id", ts_col: str = "ts", id_col: str = "request_id") -> DataFrame:
    """Mark each request allowed or refused under a sliding per-key quota.

    A request is allowed when fewer than ``limit`` earlier allowed requests
    of its key have times in ``[ts - window, ts]``; refused requests use no
    quota. Decisions chain only while a key stays busy: after a pause longer
    than the window its quota is whole again. Each busy stretch is scanned by
    itself in (ts, id) order, holding at most ``limit`` times, so a key with
    many requests is shared out at its pauses. Times are never null.
    """
    rows = requests.dropDuplicates([id_col]).select(id_col, key_col, ts_col)
    before = time_since_previous(rows, key_col, ts_col, id_col)
    gap = F.timestamp_diff("MICROSECOND", F.col("prev_tx_time"), F.col(ts_col))
    moment = F.expr("INTERVAL '0.000001' SECOND")
    begins = (before.where(gap.isNull() | (gap > window_seconds * 1_000_000))
              .select(key_col, (F.col(ts_col) - moment).alias(ts_col)))
    stretch = F.concat_ws(" ", F.col("last_time").cast("string"), key_col)
    ordered = (totals_before(rows, begins, [key_col], ts_col, {})
               .select(id_col, key_col, ts_col, stretch.alias("_stretch"))
               .repartition("_stretch").sortWithinPartitions("_stretch", ts_col, id_col))
    schema = f"{id_col} long, {key_col} string, {ts_col} timestamp_ntz, _stretch string, allowed boolean"
    return ordered.mapInPandas(_sliding_quota(limit, window_seconds * 1_000_000, "_stretch", ts_col), schema).drop("_stretch")


def remaining_quota(decisions: DataFrame, as_of: dt.datetime, limit: int = 100, window_seconds: int = 3600,
                    key_col: str = "client_id", ts_col: str = "ts") -> DataFrame:
    """``max(0, limit - allowed requests in [as_of - window, as_of])`` per key."""
    lo = as_of - dt.timedelta(seconds=window_seconds)
    in_window = (F.col("allowed") & (F.col(ts_col) >= F.lit(lo).cast("timestamp_ntz"))
                 & (F.col(ts_col) <= wall_clock(as_of)))
    used = decisions.groupBy(key_col).agg(F.count_if(in_window).alias("_used"))
    return used.select(key_col, F.greatest(F.lit(0), F.lit(limit) - F.col("_used")).cast("int").alias("remaining"))
