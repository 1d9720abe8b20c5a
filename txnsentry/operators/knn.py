"""Exact k-nearest-neighbour joins between two vector tables.

Two physical strategies, chosen from measured sizes:

* **broadcast queries** when the query matrix is provably small (its byte
  size is checked against ``broadcast_limit_bytes``): candidates stay where
  they are, every candidate partition keeps a running top-k per query in
  NumPy, and only ``k`` rows per query per partition are shuffled for the
  final merge.
* **pruned cells** otherwise: candidates are grouped into cells of nearby
  vectors. Each query first meets its own cell; the distance of its ``k``-th
  neighbour there is its reach. Then all cells stream past large groups of
  queries, and a query is compared with those that may hold something within
  reach. Equal vectors are searched and found once. No pair table is ever
  materialised, and a task holds one bounded group of queries.

Of equal candidate vectors only the ``k`` smallest ids can ever be neighbours,
so the rest are left out before any distance is computed.

Distances are computed in double. Cosine distance is ``1 - cos``; L2 is
the squared Euclidean distance on raw values, recomputed exactly from
element differences for the selected pairs so that copies get exactly 0.
Ranking is by distance, then neighbour id; cosine distances are rounded to
12 places for ranking so that last-bit noise does not reorder ties.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnsentry.operators.cells import (CELL_ROWS, STEP_ROWS, Cells, groups_and_cells, into_cells, meet_in_cells,
                                       past_every_cell)
from txnsentry.session import stored

PARTIAL_SCHEMA = "query_id long, neighbor_id long, distance double, rank_key double"
NEIGHBOR_COLUMNS = ["query_id", "neighbor_id", "rank", "distance"]

DEFAULT_BROADCAST_LIMIT = 4 * 1024 * 1024
QUERY_CHUNK = 1024
TILE = 256


def stack_vectors(values) -> np.ndarray:
    """Stack a pandas column of arrays into an ``(n, d)`` float64 matrix."""
    if len(values) == 0:
        return np.zeros((0, 0), dtype=np.float64)
    return np.stack([np.asarray(v, dtype=np.float64) for v in values])


def unit_rows(m: np.ndarray) -> np.ndarray:
    norms = np.sqrt((m * m).sum(axis=1))
    norms[norms == 0] = 1.0
    return m / norms[:, None]


def block_topk(Q: np.ndarray, qids: np.ndarray, C: np.ndarray, cids: np.ndarray,
               k: int, metric: str, exclude_self: bool):
    """Top ``k`` candidates of each query row.

    Returns ``(query_row, candidate_row, distance, rank_key)`` arrays, sorted
    by query row and then rank.
    """
    nq, nc = len(Q), len(C)
    empty = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))
    if nq == 0 or nc == 0 or k <= 0:
        return empty
    if metric == "cosine":
        D = 1.0 - unit_rows(Q) @ unit_rows(C).T
        tol = np.full(nq, 1e-9)
    elif metric == "l2":
        qq = (Q * Q).sum(axis=1)
        cc = (C * C).sum(axis=1)
        D = qq[:, None] + cc[None, :] - 2.0 * (Q @ C.T)
        np.maximum(D, 0.0, out=D)
        tol = 1e-9 * (qq + cc.max()) + 1e-12
    else:
        raise ValueError(f"unknown metric {metric!r}")
    if exclude_self:
        D[qids[:, None] == cids[None, :]] = np.inf
    kk = min(k, nc)
    kth = np.partition(D, kk - 1, axis=1)[:, kk - 1]
    rows, cols = np.nonzero(D <= (kth + tol)[:, None])
    finite = np.isfinite(D[rows, cols])
    rows, cols = rows[finite], cols[finite]
    if metric == "l2":
        diff = Q[rows] - C[cols]
        dist = (diff * diff).sum(axis=1)
        key = dist
    else:
        dist = D[rows, cols]
        key = np.round(dist, 12)
    order = np.lexsort((cids[cols], key, rows))
    rows, cols, dist, key = rows[order], cols[order], dist[order], key[order]
    pos = np.arange(len(rows)) - np.searchsorted(rows, rows, side="left")
    sel = pos < kk
    return rows[sel], cols[sel], dist[sel], key[sel]


def _compact(qid, nid, dist, key, k):
    """Keep the best ``k`` rows per query id from accumulated partial results."""
    order = np.lexsort((nid, key, qid))
    qid, nid, dist, key = qid[order], nid[order], dist[order], key[order]
    pos = np.arange(len(qid)) - np.searchsorted(qid, qid, side="left")
    sel = pos < k
    return qid[sel], nid[sel], dist[sel], key[sel]


def _broadcast_kernel(bq, k, metric, exclude_self, cand_id, cand_vec):
    def run(batches):
        qids, Q = bq.value
        parts = ([], [], [], [])
        held = 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            C = stack_vectors(pdf[cand_vec].values)
            cids = pdf[cand_id].to_numpy(dtype=np.int64)
            for q0 in range(0, len(Q), QUERY_CHUNK):
                q1 = min(len(Q), q0 + QUERY_CHUNK)
                r, c, d, key = block_topk(Q[q0:q1], qids[q0:q1], C, cids, k, metric, exclude_self)
                parts[0].append(qids[q0:q1][r])
                parts[1].append(cids[c])
                parts[2].append(d)
                parts[3].append(key)
                held += len(r)
            if held > 4 * max(1, len(Q)) * k:
                merged = _compact(*(np.concatenate(p) for p in parts), k)
                parts = tuple([m] for m in merged)
                held = len(merged[0])
        if held == 0:
            return
        qid, nid, dist, key = _compact(*(np.concatenate(p) for p in parts), k)
        yield pd.DataFrame({"query_id": qid, "neighbor_id": nid,
                            "distance": dist, "rank_key": key})
    return run


def _cogroup_kernel(k, metric, exclude_self):
    def run(qpdf: pd.DataFrame, cpdf: pd.DataFrame) -> pd.DataFrame:
        if len(qpdf) == 0 or len(cpdf) == 0:
            return pd.DataFrame({"query_id": pd.Series([], dtype="int64"),
                                 "neighbor_id": pd.Series([], dtype="int64"),
                                 "distance": pd.Series([], dtype="float64"),
                                 "rank_key": pd.Series([], dtype="float64")})
        Q = stack_vectors(qpdf["v"].values)
        qids = qpdf["qid"].to_numpy(dtype=np.int64)
        C = stack_vectors(cpdf["v"].values)
        cids = cpdf["cid"].to_numpy(dtype=np.int64)
        r, c, d, key = block_topk(Q, qids, C, cids, k, metric, exclude_self)
        return pd.DataFrame({"query_id": qids[r], "neighbor_id": cids[c],
                             "distance": d, "rank_key": key})
    return run


def merge_partial_topk(partial: DataFrame, k: int) -> DataFrame:
    """Global top-k per query from per-block top-k rows (a windowed limit)."""
    w = Window.partitionBy("query_id").orderBy("rank_key", "neighbor_id")
    return (partial.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("query_id", "neighbor_id", F.col("rank").cast("int").alias("rank"), "distance"))


def nearest_copies(found: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """``(query_id, near)``: the ``k`` nearest ids, nearest first, where each vector found stands for its ``copies``.

    ``members`` has the columns ``id`` and ``copies``.
    """
    one = F.struct("rank_key", "distance", "copies")
    lists = (found.join(members.select(F.col("id").alias("neighbor_id"), "copies"), "neighbor_id")
             .groupBy("query_id").agg(F.collect_list(one).alias("near")))
    every = F.flatten(F.transform("near", lambda one: F.transform(one["copies"], lambda copy: F.struct(
        one["rank_key"].alias("rank_key"), copy.alias("neighbor_id"), one["distance"].alias("distance")))))
    return lists.select("query_id", F.slice(F.array_sort(every), 1, k).alias("near"))


def ranked(lists: DataFrame) -> DataFrame:
    """A row for each neighbour in the lists of ``(id, near)``."""
    return (lists.select(F.col("id").alias("query_id"), F.posexplode("near").alias("place", "one"))
            .select("query_id", "one.neighbor_id", (F.col("place") + 1).alias("rank"), "one.distance"))


def _measure(df: DataFrame, vec: str):
    row = df.agg(F.count(F.lit(1)).alias("n"), F.max(F.size(vec)).alias("d")).first()
    return int(row["n"]), int(row["d"] or 0)


def knn_join(queries: DataFrame, candidates: DataFrame, k: int = 10, metric: str = "cosine",
             exclude_self: bool = False, query_id: str = "vec_id", query_vec: str = "embedding",
             cand_id: str = "vec_id", cand_vec: str = "embedding",
             broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT,
             cell_rows: int = CELL_ROWS) -> DataFrame:
    """Exact top-``k`` neighbours of every query among the candidates.

    Returns ``(query_id, neighbor_id, rank, distance)``; a query gets
    ``min(k, candidates)`` rows (one fewer candidate when ``exclude_self``),
    never padded.
    """
    spark = queries.sparkSession
    q = queries.select(F.col(query_id).cast("long").alias("qid"), F.col(query_vec).alias("v"))
    c = candidates.select(F.col(cand_id).cast("long").alias("cid"), F.col(cand_vec).alias("v"))
    copies = Window.partitionBy(F.xxhash64("v"), "v").orderBy("cid")  # hashes sort faster than vectors
    c = c.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + exclude_self).drop("_copy")
    nq, dim = _measure(q, "v")
    if nq == 0:
        return spark.createDataFrame([], "query_id long, neighbor_id long, rank int, distance double")
    if nq * max(dim, 1) * 8 <= broadcast_limit_bytes:
        return merge_partial_topk(_broadcast_partial(spark, q, c, k, metric, exclude_self), k)
    return _pruned_topk(q, c, k, metric, exclude_self, cell_rows)


def _broadcast_partial(spark: SparkSession, q: DataFrame, c: DataFrame, k, metric, exclude_self):
    pdf = q.toPandas()
    qids = pdf["qid"].to_numpy(dtype=np.int64)
    Q = stack_vectors(pdf["v"].values)
    bq = spark.sparkContext.broadcast((qids, Q))
    parallelism = spark.sparkContext.defaultParallelism
    if c.rdd.getNumPartitions() < parallelism:
        c = c.repartition(parallelism)
    return c.mapInPandas(_broadcast_kernel(bq, k, metric, exclude_self, "cid", "v"), PARTIAL_SCHEMA)


def tiles_below(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Positions where the product of two single-precision matrices is at most 0, and its values, a tile at a time.

    Tiles are small and share one buffer, so that products stay in the processor's cache.
    """
    buffer = np.empty(TILE * TILE, np.float32)
    for b in range(0, right.shape[1], TILE):
        part = np.ascontiguousarray(right[:, b:b + TILE])
        for a in range(0, len(left), TILE):
            some = left[a:a + TILE]
            product = buffer[:len(some) * part.shape[1]].reshape(len(some), -1)
            near = np.flatnonzero(np.matmul(some, part, out=product) <= 0)
            if len(near):
                row, col = np.divmod(near, part.shape[1])
                yield row + a, col + b, product.ravel()[near]


def pairs_within(Q: np.ndarray, C: np.ndarray, limit: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows whose squared distance is at most the query's finite ``limit``, or by rounding a little more.

    Squared distances less the limits come from single-precision products. Lengths are
    shortened by more than these can be off, so no pair within the limit is lost.
    """
    qq, cc = (Q * Q).sum(axis=1), (C * C).sum(axis=1)
    size = max(qq.max(initial=0.0), cc.max(initial=0.0)) or 1.0  # keeps squares within single precision
    short = 1.0 - 8 * (Q.shape[1] + 6) * 2.0 ** -24
    rest = np.maximum((short * qq - limit) / size, -8.0) - 1e-30
    left = np.column_stack([Q * (-2.0 / math.sqrt(size)), np.ones(len(Q)), rest]).astype(np.float32)
    right = np.column_stack([C / math.sqrt(size), short * cc / size, np.ones(len(C))]).astype(np.float32).T
    return ((row, col) for row, col, _ in tiles_below(left, right))


def streamed_kernel(cells: Cells, k: int, metric: str, decode=None):
    """Top ``k`` of every query from the cells within reach; a query's value is the distance of its ``k``-th neighbour so far.

    ``decode`` turns the members' rows into vectors where they travel in another form.
    """
    scale = 2.0 if metric == "cosine" else 1.0  # squared distance of unit vectors to cosine distance

    def compare(Q, C, some, limit):
        open_rows = np.isinf(limit[some])
        r, c, d, key = block_topk(Q[some[open_rows]], np.zeros(0), C, np.arange(len(C)), k, metric, False)
        yield some[open_rows][r], c, d, key
        some = some[~open_rows]
        if len(some):
            for r, c in pairs_within(Q[some], C, np.maximum(limit[some], 0.0) * scale):
                d = (Q[some[r]] * C[c]).sum(axis=1) if metric == "cosine" else ((Q[some[r]] - C[c]) ** 2).sum(axis=1)
                d = 1.0 - d if metric == "cosine" else d
                yield some[r], c, d, np.round(d, 12) if metric == "cosine" else d

    def run(batches):
        for ids, Q, limit, hosts in groups_and_cells(batches):
            limit, Q = np.where(np.isnan(limit), np.inf, limit), unit_rows(Q) if metric == "cosine" else Q
            best = tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.float64, np.float64))
            new, held = [], 0
            for cell, cids, C, _ in hosts:
                C = decode(C) if decode else unit_rows(C) if metric == "cosine" else C
                near = cells.reached_from(Q, cell, np.sqrt(np.maximum(limit, 0.0) * scale))
                for a in range(0, len(near), STEP_ROWS):
                    for r, c, d, key in compare(Q, C, near[a:a + STEP_ROWS], limit):
                        new.append((r, cids[c], d, key))
                        held += len(r)
                if held >= len(ids) * k:
                    best, new, held = _compact(*map(np.concatenate, zip(best, *new)), k), [], 0
                    full = np.flatnonzero(np.bincount(best[0], minlength=len(ids)) == k)
                    last = np.searchsorted(best[0], full, side="right") - 1
                    limit[full] = np.minimum(limit[full], best[3][last])
            row, near, distance, key = _compact(*map(np.concatenate, zip(best, *new)), k)
            yield pa.RecordBatch.from_pydict({"query_id": ids[row], "neighbor_id": near, "distance": distance, "rank_key": key})
    return run


def _pruned_topk(q: DataFrame, c: DataFrame, k: int, metric: str, exclude_self: bool, cell_rows: int) -> DataFrame:
    """Neighbours of every query from the cells within the reach that its own cell leaves."""
    most = k + exclude_self
    distinct = c.groupBy("v").agg(F.min("cid").alias("cid"), F.collect_list("cid").alias("copies"))
    cells, members = into_cells(distinct, metric, cell_rows)
    if not cells.counts.any():
        return q.sparkSession.createDataFrame([], "query_id long, neighbor_id long, rank int, distance double")
    scale = 2.0 if metric == "cosine" else 1.0  # squared distance of unit vectors to cosine distance
    asked = stored(q.select("v").distinct().withColumn("near", cells.nearest(F.col("v"), most))
                   .select(F.monotonically_increasing_id().alias("asked"), "v", "near.*"), "asked-vectors")
    visitors = asked.select(F.col("asked").alias("id"), "v", (F.col("reach") * F.col("reach") / scale).alias("value"), "cell",
                            (F.col("apart") + F.col("reach")).alias("span"))
    hosts = members.select(F.col("cid").alias("id"), "v", F.lit(None).cast("double").alias("value"), "cell")
    found = past_every_cell(visitors, hosts, cells=cells).mapInArrow(streamed_kernel(cells, most, metric), PARTIAL_SCHEMA)
    # Each vector stands for its copies, and every query takes the neighbours found for its vector.
    near = nearest_copies(found, members.select(F.col("cid").alias("id"), "copies"), most)
    shared = asked.select("v", F.col("asked").alias("query_id")).join(near, "query_id").select("v", "near")
    others = F.filter("near", lambda one: one["neighbor_id"] != F.col("qid")) if exclude_self else F.col("near")
    return ranked(q.join(shared, "v").select(F.col("qid").alias("id"), F.slice(others, 1, k).alias("near")))


def knn_search(spark: SparkSession, candidates: DataFrame, query: list[float], k: int = 10,
               metric: str = "cosine", cand_id: str = "vec_id",
               cand_vec: str = "embedding") -> DataFrame:
    """Top-``k`` candidates for one query vector: ``(rank, vec_id, distance)``."""
    qdf = spark.createDataFrame([(0, [float(x) for x in query])], "vec_id long, embedding array<double>")
    out = knn_join(qdf, candidates, k=k, metric=metric, cand_id=cand_id, cand_vec=cand_vec)
    return out.select("rank", F.col("neighbor_id").alias(cand_id), "distance")
