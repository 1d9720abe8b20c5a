"""Largest inner products by multi-index hashing of learned binary codes.

Vectors are padded to equal length, so that inner products order like angles,
and projected; a rotation is learned that brings them close to the corners of a
cube, and the signs are the code. Codes are cut into substrings, each with an
index of its own. Two codes within a radius of ``m * (r + 1) - 1`` bits agree in
one of ``m`` substrings up to ``r`` bits, so probing the substrings near the
query's own retrieves every code in that radius. The radius grows until enough
are found, and exact inner products rank them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BITS, SUBSTRING = 256, 8
TRAINING_VECTORS = 10_000
BLOCK_ROWS, QUERY_ROWS = 16_384, 4096
# Rows ranked by their floats for each query: this many times the square root of all rows.
RANKED = 8
FOUND = "query_id long, vec_id long, score double"
NEAR = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)[None, :])


def padded(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that brings each to the longest one's length, then to length 1."""
    rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
    return np.column_stack([vectors, rest]) / longest


def learn_rotation(vectors: np.ndarray, bits: int = BITS, steps: int = 25, seed: int = 3) -> np.ndarray:
    """Projection to ``bits`` numbers whose signs lie close to the projected vectors.

    Rotations of the principal axes are learned in turn until there are enough bits.
    """
    random, found = np.random.default_rng(seed), []
    axes = np.linalg.svd(vectors.T @ vectors)[0]
    while sum(f.shape[1] for f in found) < bits:
        rotation = np.linalg.qr(random.normal(size=axes.shape))[0]
        low = vectors @ axes
        for _ in range(steps):
            left, _, right = np.linalg.svd(np.where(low @ rotation >= 0, 1.0, -1.0).T @ low)
            rotation = (left @ right).T
        found.append(axes @ rotation)
    return np.concatenate(found, axis=1)[:, :bits]


def codes_of(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    return np.packbits(vectors @ rotation >= 0, axis=1)


class SubstringIndexes:
    """For each substring of the codes, the rows that hold each of its values."""

    def __init__(self, codes: np.ndarray):
        self.words = [column.copy() for column in codes.view(np.uint64).T]
        self.rows = np.argsort(codes, axis=0, kind="stable").T.copy()
        counts = np.stack([np.bincount(column, minlength=256) for column in codes.T])
        self.ends = np.cumsum(counts, axis=1)
        self.starts = self.ends - counts

    def _distances(self, code: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        return sum(np.bitwise_count(column[rows] ^ word).astype(np.uint16)
                   for column, word in zip(self.words, code.view(np.uint64)))

    def within(self, code: np.ndarray, enough: int) -> np.ndarray:
        """All rows within a radius that holds ``enough`` of them.

        Buckets ever farther from the query's own are probed. Once they list
        more rows than there are, comparing every code costs less and finds the same.
        """
        n, listed = self.rows.shape[1], 0
        found = np.zeros(n, bool)
        for r in range(SUBSTRING + 1):
            table, value = np.nonzero(NEAR[code] == r)
            starts, sizes = self.starts[table, value], self.ends[table, value] - self.starts[table, value]
            ends = np.cumsum(sizes)
            listed += ends[-1]
            if listed > n:
                break
            found[self.rows[np.repeat(table, sizes), np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])]] = True
            rows = np.flatnonzero(found)
            inside = rows[self._distances(code, rows) <= len(code) * (r + 1) - 1]
            if len(inside) >= enough:
                return inside
        distances = self._distances(code, slice(None))
        radius = np.searchsorted(np.cumsum(np.bincount(distances)), min(enough, n))
        return np.flatnonzero(distances <= radius)


def usable(vectors: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """``(id, v)`` of the vectors that can be compared: finite, complete, not zero, and of the commonest length."""
    good = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).cast("array<double>").alias("v"))
            .where(F.col("id").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
                   & F.exists("v", lambda x: x != 0)))
    length = good.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("v") == (length.n if length else 0))


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, ranked: float = RANKED) -> DataFrame:
    """The ``k`` largest inner products of every query with other rows, as ``(query_id, rank, vec_id, score)``.

    Both tables are ``(id, v)`` as from ``usable``. The rotation is learned
    from at most ``TRAINING_VECTORS`` rows, drawn by a hash of their ids; every
    row is indexed. Queries and rows are cut into blocks and each pair of
    blocks is one task that returns ``k`` rows a query; ties go to smaller ids.
    """
    size = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    counted = vectors.agg(F.count(F.lit(1)), F.max(size)).first()
    n, longest = counted[0], counted[1] or 1.0
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(TRAINING_VECTORS).toPandas()
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rotation = learn_rotation(padded(np.stack(sample["v"]), longest))
    ranked_share = ranked / math.sqrt(n)
    row_blocks, query_blocks = math.ceil(n / BLOCK_ROWS), max(1, math.ceil(queries.count() / QUERY_ROWS))

    def run(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": int, "vec_id": int})
        rows = rows.sort_values("id")
        ids, floats = rows["id"].to_numpy(), np.stack(rows["v"])
        index = SubstringIndexes(codes_of(padded(floats, longest), rotation))
        wanted = np.stack(asked["v"])
        # A query's direction alone matters, so it needs no padding.
        codes = codes_of(np.column_stack([wanted, np.zeros(len(wanted))]), rotation)
        parts = []
        for query, vector, code in zip(asked["id"].to_numpy(), wanted, codes):
            near = index.within(code, max(4 * k, math.ceil(ranked_share * len(ids))))
            near = near[ids[near] != query]
            scores = (floats[near] * vector).sum(axis=1)
            best = np.lexsort((ids[near], -scores))[:k]
            parts.append((np.full(len(best), query), ids[near][best], scores[best]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*parts)))))

    def blocks(side: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return (side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)).cast("array<long>"))))

    found = (blocks(queries, "q", query_blocks, "r", row_blocks).groupBy("q", "r")
             .cogroup(blocks(vectors, "r", row_blocks, "q", query_blocks).groupBy("q", "r")).applyInPandas(run, FOUND))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest others of every twentieth stored embedding."""
    vectors = usable(spark.read.parquet(f"{base}/embeddings.parquet"))
    return search(vectors, vectors.where(F.col("id") % 20 == 0))
