"""Per-client sliding quota over the request stream, with state kept across batches.

Requests are taken in arrival order (received_at, request_id). Per client
the state holds the greatest request time decided so far, the times of at
most ``limit`` allowed requests inside the window, and the ids seen at the
latest arrival time (copies of a request arrive with the same arrival time,
so this is enough to drop them). A request older than the greatest decided
time is ``late`` and uses no quota.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from txnsentry.session import run_folder
from txnsentry.streaming.common import read_batches, read_stream, run_available, write_batch

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

STATE_SCHEMA = T.StructType([
    T.StructField("max_ts", T.LongType()),
    T.StructField("last_arrival", T.LongType()),
    T.StructField("ids_at_last_arrival", T.ArrayType(T.LongType())),
    T.StructField("allowed_times", T.ArrayType(T.LongType())),
])

OUTPUT_SCHEMA = "request_id long, client_id string, ts timestamp_ntz, decision string"


def _micros(s: pd.Series) -> np.ndarray:
    return s.values.astype("datetime64[us]").astype(np.int64)


def decide(rows: pd.DataFrame, state: tuple | None, limit: int, window_us: int):
    """Decisions for one client's rows (any order) given its state; returns (rows, new state)."""
    max_ts, last_arrival, ids_at_last, allowed = (None, None, [], []) if state is None else \
        (state[0], state[1], list(state[2] or []), list(state[3] or []))
    rows = rows.assign(_arr=_micros(rows["received_at"]), _ts=_micros(rows["ts"]))
    rows = rows.sort_values(["_arr", "request_id"], kind="stable")
    out_ids, out_dec, keep = [], [], []
    for rid, arr, t in zip(rows["request_id"].to_numpy(), rows["_arr"].to_numpy(), rows["_ts"].to_numpy()):
        rid, arr, t = int(rid), int(arr), int(t)
        if last_arrival is not None and arr == last_arrival and rid in ids_at_last:
            keep.append(False)
            continue
        if last_arrival is None or arr > last_arrival:
            last_arrival, ids_at_last = arr, [rid]
        else:
            ids_at_last.append(rid)
        keep.append(True)
        if max_ts is not None and t < max_ts:
            out_dec.append("late")
        else:
            allowed = [a for a in allowed if a >= t - window_us]
            if len(allowed) < limit:
                allowed.append(t)
                out_dec.append("allowed")
            else:
                out_dec.append("refused")
            max_ts = t if max_ts is None else max(max_ts, t)
        out_ids.append(rid)
    kept = rows[np.asarray(keep, dtype=bool)] if len(rows) else rows
    result = pd.DataFrame({"request_id": kept["request_id"].to_numpy(np.int64),
                           "client_id": kept["client_id"].to_numpy(),
                           "ts": kept["ts"].to_numpy(), "decision": out_dec})
    return result, (max_ts, last_arrival, ids_at_last, allowed)


def _stateful(limit: int, window_us: int):
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True)
        previous = state.get if state.exists else None
        result, new_state = decide(rows, previous, limit, window_us)
        state.update(new_state)
        yield result
    return run


def run_rate_limit_stream(spark: SparkSession, folder: str, out: str, limit: int = 100,
                          window_seconds: int = 3600, files_per_batch: int | None = None) -> DataFrame:
    """Consume all available request files under ``folder``; return every decision so far."""
    stream = read_stream(spark, folder, "api_requests", REQUEST_SCHEMA, files_per_batch)
    decided = stream.groupBy("client_id").applyInPandasWithState(
        _stateful(limit, window_seconds * 1_000_000), OUTPUT_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)
    writer = decided.writeStream.outputMode("append").foreachBatch(
        lambda df, batch_id: write_batch(df, f"{out}/decisions", batch_id))
    run_available(writer, f"{out}/_checkpoint")
    return read_batches(spark, f"{out}/decisions", OUTPUT_SCHEMA).drop("batch_id")


def rate_limit_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream the stored request log through the stateful quota; return the decisions."""
    return run_rate_limit_stream(spark, base, run_folder(spark, "rate_limit_stream"))
