"""Histogram, quota and alert formatting against values worked out by hand or NumPy."""

import datetime as dt
import math

import numpy as np

from txnsentry.operators import  protection, quality
from txnsentry.operators.quality import Rule


def test_remaining_quota_counts_window_only(spark):
    base = dt.datetime(2025, 4, 21, 10, 0)
    rows = [(i, "c", base + dt.timedelta(minutes=m)) for i, m in enumerate([0, 10, 50, 200])] + [(9, "d", base)]
    df = spark.createDataFrame(rows, "request_id long, client_id string, ts timestamp_ntz")
    decisions = protection.rate_limit_events(df, limit=2, window_seconds=3600)
    got = {r["client_id"]: r["remaining"] for r in protection.remaining_quota(
        decisions, base + dt.timedelta(minutes=45), limit=2, window_seconds=3600).collect()}
    assert got == {"c": 0, "d": 1}


def test_missing_field_rule_is_one_failure(spark):
    feed = spark.createDataFrame([("a", dt.datetime(2025, 1, 1))], "transaction_id string, received_at timestamp_ntz")
    rules = [Rule("timestamp", "datetime", {"format": "%Y-%m-%d %H:%M:%S"}), Rule("transaction_id", "not_null")]
    viol = quality.violations(feed, rules).collect()
    assert [(v["field"], v["transaction_id"]) for v in viol] == [("timestamp", None)]
    report = {r["field"]: r for r in quality.validation_report(quality.violations(feed, rules), rules).collect()}
    assert report["timestamp"]["failures"] == 1 and report["transaction_id"]["is_valid"]
