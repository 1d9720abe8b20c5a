"""Masking, encryption and quota jobs."""

import datetime as dt
import random
from collections import deque

from pyspark.sql import functions as F

from tests.oracle import assert_matches
from txnsentry.operators import protection as ops
from txnsentry.plans import protection as jobs


def test_mask_matches_sql(spark, sf001, duck001):
    assert_matches(jobs.mask_columns(spark, sf001), duck001, jobs.MASKED_ACCOUNTS_SQL)


def test_mask_examples(spark):
    # Made-up identifiers for the test.
    df = spark.createDataFrame([(1, "123456789"), (2, "1234"), (3, None), (4, "ab")], "id long, ssn string")
    got = {r["id"]: r["ssn"] for r in ops.mask_columns(df, ["ssn"]).collect()}
    assert got == {1: "*****6789", 2: "****", 3: None, 4: "**"}


def test_encryption_round_trip(spark, sf001):
    rows = jobs.encrypt_columns(spark, sf001).collect()
    assert rows and all(r["roundtrip_ok"] for r in rows)


def _brute_force(rows, limit, window_us):
    by_key = {}
    for rid, key, ts in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        by_key.setdefault(key, []).append((rid, ts))
    out = {}
    for key, items in by_key.items():
        allowed = deque()
        for rid, ts in items:
            recent = [t for t in allowed if ts - window_us <= t <= ts]
            ok = len(recent) < limit
            out[rid] = ok
            if ok:
                allowed.append(ts)
    return out


def test_quota_example(spark):
    base = dt.datetime(2025, 1, 1)
    rows = [(i, "c", base + dt.timedelta(seconds=s)) for i, s in enumerate([0, 1, 2, 10, 11])]
    df = spark.createDataFrame(rows, "request_id long, client_id string, ts timestamp_ntz")
    got = {r["request_id"]: r["allowed"] for r in ops.rate_limit_events(df, limit=2, window_seconds=10).collect()}
    assert got == {0: True, 1: True, 2: False, 3: False, 4: True}


def test_a_busy_client_is_shared_out_at_its_pauses(spark):
    draw, base = random.Random(2), dt.datetime(2025, 1, 1)
    times = [base + dt.timedelta(hours=5 * burst, seconds=draw.randint(0, 40)) for burst in range(60) for _ in range(8)]
    df = spark.createDataFrame([(i, "one", t) for i, t in enumerate(times)], "request_id long, client_id string, ts timestamp_ntz")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        found = ops.rate_limit_events(df, limit=3, window_seconds=20).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    micros = [(i, "one", int(t.timestamp() * 1_000_000)) for i, t in enumerate(times)]
    assert {r.request_id: r.allowed for r in found} == _brute_force(micros, 3, 20 * 1_000_000)
    assert len({r.task for r in found}) == 8


def test_quota_matches_brute_force(spark, sf001):
    req = spark.read.parquet(f"{sf001}/api_requests.parquet").dropDuplicates(["request_id"])
    rows = [(r["request_id"], r["client_id"], r["ts"]) for r in req.collect()]
    micros = [(rid, key, int(ts.timestamp() * 1_000_000)) for rid, key, ts in rows]
    want = _brute_force(micros, 100, 3600 * 1_000_000)
    got = {r["request_id"]: r["allowed"] for r in jobs.rate_limit_events(spark, sf001).collect()}
    assert got == want
    remaining = {r["client_id"]: r["remaining"] for r in jobs.remaining_quota(spark, sf001).collect()}
    assert len(remaining) == len({k for _, k, _ in rows})
    assert all(0 <= v <= 100 for v in remaining.values())
