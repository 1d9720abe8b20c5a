"""Streams equal their batch forms, whatever the batch cuts, across a restart."""

import os
import time

import pyarrow.parquet as pq
import pytest

from txnsentry.plans import quality
from txnsentry.streaming import alert_status_stream, ingest_stream, rate_limit_stream


def _split(src: str, folder: str, name: str, parts: int, sort_col: str | None):
    table = pq.read_table(src)
    if sort_col:
        table = table.sort_by(sort_col)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
        time.sleep(0.01)
    return paths


def _stage(paths, folder, first):
    os.makedirs(folder, exist_ok=True)
    for p in paths[:first]:
        os.link(p, os.path.join(folder, os.path.basename(p)))


def _rest(paths, folder, first):
    for p in paths[first:]:
        os.link(p, os.path.join(folder, os.path.basename(p)))


@pytest.fixture()
def split_dir(tmp_path):
    return tmp_path


def test_ingest_stream_equals_batch_across_restart(spark, sf001, split_dir):
    paths = _split(f"{sf001}/txn_feed.parquet", str(split_dir), "txn_feed", 5, "received_at")
    live = str(split_dir / "live")
    _stage(paths, live, 2)
    out = str(split_dir / "out")
    ingest_stream.run_ingest_stream(spark, live, out, files_per_batch=1)
    _rest(paths, live, 2)
    target = ingest_stream.run_ingest_stream(spark, live, out, files_per_batch=1)
    batch = quality.ingest_transactions(spark, sf001)
    assert target.count() == batch.count()
    assert target.exceptAll(batch).count() == 0 and batch.exceptAll(target).count() == 0


def _arrival_order_brute_force(rows, limit, window_us):
    state, out = {}, {}
    seen = set()
    for rid, client, ts, recv in sorted(rows, key=lambda r: (r[3], r[0])):
        if rid in seen:
            continue
        seen.add(rid)
        s = state.setdefault(client, {"max": None, "allowed": []})
        if s["max"] is not None and ts < s["max"]:
            out[rid] = "late"
            continue
        s["allowed"] = [a for a in s["allowed"] if a >= ts - window_us]
        if len(s["allowed"]) < limit:
            s["allowed"].append(ts)
            out[rid] = "allowed"
        else:
            out[rid] = "refused"
        s["max"] = ts if s["max"] is None else max(s["max"], ts)
    return out


def test_rate_limit_stream_equals_arrival_order_brute_force(spark, sf001, split_dir):
    paths = _split(f"{sf001}/api_requests.parquet", str(split_dir), "api_requests", 4, "received_at")
    live = str(split_dir / "live")
    _stage(paths, live, 2)
    out = str(split_dir / "out")
    rate_limit_stream.run_rate_limit_stream(spark, live, out, limit=3, window_seconds=86400, files_per_batch=1)
    _rest(paths, live, 2)
    got = rate_limit_stream.run_rate_limit_stream(spark, live, out, limit=3, window_seconds=86400,
                                                  files_per_batch=1)
    got = {r["request_id"]: r["decision"] for r in got.collect()}
    rows = [(r["request_id"], r["client_id"], int(r["ts"].timestamp() * 1e6), int(r["received_at"].timestamp() * 1e6))
            for r in spark.read.parquet(f"{sf001}/api_requests.parquet").collect()]
    want = _arrival_order_brute_force(rows, 3, 86400 * 1_000_000)
    assert got == want
    assert set(want.values()) >= {"allowed", "refused"}
