"""Passages that repeat across documents, by the windows of 50 words that make them up.

A passage repeats if each window of 50 words in it stands in another document
too. Comparing every window would be costly, so windows are sifted first: each
has a minimiser, the smallest hash among its stretches of 20 words. It follows
from the words alone, so equal windows have equal minimisers, and only windows
whose minimiser occurs in several documents are compared. All holders of a
window are then known, however many they are and whatever surrounds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnsentry.llm.storage import documents, stored

KEY_WORDS, LEAST_WORDS = 20, 50
# Stretches of 20 words in a window.
STRETCH = LEAST_WORDS - KEY_WORDS + 1
# Size of the sieve of shared minimisers, as a power of two. If it fills up, more windows are compared, with the same result.
SIEVE_BITS = 27
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _lowest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every stretch of ``size`` values, by doubling."""
    have = 1
    while 2 * have <= size:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[:len(values) - (size - have)], values[size - have:]) if size > have else values


def windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash and minimiser of each window of a text, in order."""
    words = text.encode("utf-8", "replace").split()
    if len(words) < LEAST_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    joined = {1: np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))}
    for have in (1, 2, 4, 8):
        joined[2 * have] = joined[have][:-have] * FACTOR + (joined[have][have:] ^ joined[have][have:] >> np.uint64(31))
    keys = joined[16][:-4] * FACTOR + joined[4][16:]
    keys = (keys ^ keys >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(32)
    whole = (keys[:-30] * FACTOR + keys[20:-10]) * FACTOR + keys[30:]
    whole ^= whole >> np.uint64(32)
    return whole.view(np.int64), _lowest(keys, STRETCH).view(np.int64)


def shared_minimisers(docs: DataFrame) -> np.ndarray:
    """A sieve of the minimisers that several documents have: the bit at a minimiser's last ``SIEVE_BITS`` bits is set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                ids, texts = (c.to_pylist() for c in batch.slice(a, 500).columns)
                own = [np.unique(windows(text)[1]) for text in texts]
                yield pa.record_batch({"key": np.concatenate(own), "doc_id": np.repeat(np.array(ids, np.int64), list(map(len, own)))})

    place = F.col("key").bitwiseAND((1 << SIEVE_BITS) - 1)
    filled = (docs.mapInArrow(run, "key long, doc_id long").groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
              .where("a < b").groupBy(F.shiftright(place, 6).cast("int").alias("at"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toArrow())
    sieve = np.zeros(1 << SIEVE_BITS - 6, np.int64)
    sieve[filled["at"].to_numpy()] = filled["bits"].to_numpy()
    return sieve.view(np.uint8)


def shared_windows(docs: DataFrame) -> DataFrame:
    """``(doc_id, first_word, other_doc)`` of every window that other documents hold too; ``other_doc`` is the first of them."""
    kept = docs.where("text is not null and doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sieve = shared_minimisers(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                ids, texts = (c.to_pylist() for c in batch.slice(a, 500).columns)
                found = []
                for text in texts:
                    whole, keys = windows(text)
                    place = keys & (1 << SIEVE_BITS) - 1
                    at = np.flatnonzero(sieve[place >> 3] >> (place & 7).astype(np.uint8) & 1)
                    found.append((whole[at], at.astype(np.int32)))
                hashes, at = map(np.concatenate, zip(*found))
                yield pa.record_batch({"hash": hashes, "doc_id": np.repeat(np.array(ids, np.int64), [len(f[1]) for f in found]),
                                       "first_word": at})

    rows = stored(kept.mapInArrow(run, "hash long, doc_id long, first_word int"), "compared-windows")
    # Each task passes on two holders of a window at most, and the join splits frequent windows over tasks.
    rank = F.dense_rank().over(Window.partitionBy("hash").orderBy("doc_id"))
    lowest = (rows.select("hash", "doc_id", rank.alias("rank")).where("rank <= 2")
              .groupBy("hash").agg(F.min("doc_id").alias("one"), F.max("doc_id").alias("two")).where("one < two"))
    return rows.join(stored(lowest, "window-holders"), "hash").select(
        "doc_id", "first_word", F.when(F.col("doc_id") == F.col("one"), F.col("two")).otherwise(F.col("one")).alias("other_doc"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Each document's passages of at least 50 words that other documents hold too.

    ``other_doc`` is the smallest id among the other holders; ``first`` says
    that none of them comes before this document, so that its copy is the one
    to keep. Overlapping matches are joined if they agree in that: what is not
    first can go, and each of its words still stands in an earlier document.
    Words are parted by white space. Null, empty and short texts have no
    passages, nor have rows without an id; rows with equal ids count as one
    document.
    """
    by_doc = Window.partitionBy("doc_id", "first").orderBy("first_word")
    begins = F.coalesce(F.col("first_word") - F.lag("first_word").over(by_doc) > LEAST_WORDS, F.lit(True))
    joined = (shared_windows(docs).withColumn("first", F.col("doc_id") < F.col("other_doc"))
              .withColumn("begins", begins.cast("int")).withColumn("passage", F.sum("begins").over(by_doc)))
    return (joined.groupBy("doc_id", "first", "passage")
            .agg(F.min("first_word").alias("first_word"), (F.max("first_word") + LEAST_WORDS).alias("end_word"),
                 F.min("other_doc").alias("other_doc"))
            .select("doc_id", "first_word", "end_word", "other_doc", (F.col("end_word") - F.col("first_word")).alias("n_words"), "first"))


def document_passages(spark: SparkSession, base: str) -> DataFrame:
    """Repeated passages of all stored documents."""
    return repeated_passages(documents(spark, base))
