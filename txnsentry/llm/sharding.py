"""Divide a corpus into shards of nearly equal size, with copies side by side.

Rows are ordered by a key, by default a hash of the text, so that copies are
neighbours and everything else is shuffled. A sample weighted by size gives
quantiles of the keys as splitters, which cut the rows into many small ranges; a
splitter's own key is a range by itself, so a key held by many rows stands alone.
Ranges whose exact size is too large are subdivided, and a single key larger than
a whole shard is dealt out by chance. The largest ranges are placed first, each on the
shard with the least so far.

Only the sample, the splitters and one size per range reach the driver; their
numbers follow from the number of shards.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.llm.storage import documents, numbered, stored

SHARDS = 8
RANGES_PER_SHARD, SAMPLE_PER_RANGE = 64, 32
# A range above this share of a shard is subdivided.
OVERFULL = 1 / 16


@dataclass(frozen=True)
class Ranges:
    """Consecutive ranges of keys: splitter ``i`` is range ``2i + 1``, the keys between its neighbours the even ones."""

    splitters: np.ndarray

    def of(self, keys: np.ndarray) -> np.ndarray:
        left = np.searchsorted(self.splitters, keys, "left")
        return left + np.searchsorted(self.splitters, keys, "right")

    def column(self, key: Column) -> Column:
        @F.arrow_udf("int")
        def find(keys: pa.Array) -> pa.Array:
            return pa.array(self.of(keys.to_numpy(zero_copy_only=False)).astype(np.int32))
        return find(key)


def sampled_splitters(rows: DataFrame, total: int, n_ranges: int, seed: int) -> np.ndarray:
    """Quantiles of ``_key`` over a sample in which a row counts by its ``_size``; each is a key that occurs."""
    draws = F.floor(F.col("_size") * (n_ranges * SAMPLE_PER_RANGE / total) + F.rand(seed)).cast("int")
    drawn = rows.select("_key", draws.alias("draws")).where("draws > 0").toPandas()
    keys = np.repeat(drawn["_key"].to_numpy(np.int64), drawn["draws"])
    if not len(keys):
        return keys
    return np.unique(np.quantile(keys, np.arange(1, n_ranges) / n_ranges, method="nearest"))


def balanced_ranges(rows: DataFrame, total: int, n_shards: int, seed: int) -> tuple[Ranges, dict[int, int]]:
    """Ranges and their exact sizes; those still overfull hold a single key each."""
    ranges = Ranges(sampled_splitters(rows, total, n_shards * RANGES_PER_SHARD, seed))
    while True:
        sizes = (rows.groupBy(ranges.column(F.col("_key")).alias("range"))
                 .agg(F.sum("_size").alias("size"), F.min("_key").alias("low"), F.max("_key").alias("high")).collect())
        overfull = [r for r in sizes if r["size"] > total / n_shards * OVERFULL and r.low < r.high]
        if not overfull:
            return ranges, {r.range: r["size"] for r in sizes}
        # The middle key and the highest one part what the sample left together.
        middle = [key for r in overfull for key in (r.low + (r.high - r.low) // 2, r.high)]
        ranges = Ranges(np.unique(np.concatenate([ranges.splitters, np.array(middle, np.int64)])))


def placed(sizes: dict[int, int], n_shards: int) -> dict[int, list[int]]:
    """The shard of each range, largest range first; one larger than a shard gets a list of places to deal rows to."""
    fair = sum(sizes.values()) / n_shards
    load = [(0.0, shard) for shard in range(n_shards)]
    places: dict[int, list[int]] = {}
    for size, key in sorted(((size, key) for key, size in sizes.items()), reverse=True):
        parts = 1 if size <= fair else int(size / (fair * OVERFULL)) + 1
        for _ in range(parts):
            held, shard = heapq.heappop(load)
            heapq.heappush(load, (held + size / parts, shard))
            places.setdefault(key, []).append(shard)
    return places


def with_shards(rows: DataFrame, key: Column, size: Column, n_shards: int = SHARDS, seed: int = 5) -> DataFrame:
    """``rows`` with ``shard``, from 0, and ``slot``, the row's gapless place in its shard from 0.

    ``key`` is a 64-bit number and ``size`` a positive one. Rows of one key
    share a shard unless they outweigh a whole one. ``rows`` is stored once
    with all its columns; none may be called ``shard`` or ``slot``. Null keys
    count as 0. An empty table stays empty; fewer rows than shards leave some
    shards without rows.
    """
    rows = stored(rows.select(F.struct("*").alias("_row"), F.coalesce(key, F.lit(0)).cast("long").alias("_key"),
                              size.cast("long").alias("_size"), F.rand(seed).alias("_draw")), "rows-to-shard")
    total = rows.agg(F.sum("_size")).first()[0] or 1
    ranges, sizes = balanced_ranges(rows, total, n_shards, seed)
    places = placed(sizes, n_shards)
    table = F.broadcast(rows.sparkSession.createDataFrame(list(places.items()), "range int, places array<int>"))
    chosen = F.col("places")[F.floor(F.col("_draw") * F.size("places")).cast("int")]
    sharded = (rows.withColumn("range", ranges.column(F.col("_key"))).join(table, "range")
               .select("_row", "_key", "_draw", chosen.alias("shard")))
    ordered = numbered(sharded, [F.col("shard"), F.col("_key"), F.col("_draw")], "_place", "sharded-rows")
    first = F.broadcast(ordered.groupBy("shard").agg(F.min("_place").alias("first")))
    return ordered.join(first, "shard").select("_row.*", "shard", (F.col("_place") - F.col("first")).alias("slot"))


def sharded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Shard and slot of every stored document; shards hold nearly equal numbers of bytes."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sizes = documents(spark, base).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                          F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"))
    return (with_shards(sizes, F.col("key"), F.col("size"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
