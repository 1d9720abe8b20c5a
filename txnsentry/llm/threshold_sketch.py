"""Document fingerprints that keep every shingle hash below a fixed threshold.

A shingle is a stretch of bytes; a fixed fraction of all possible hashes is
retained, so a long text keeps many and a short one few. Fingerprints of parts
merge by union, and the share of one text found in another is estimated without
bias however unequal the two are.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.llm.storage import documents

WIDTH, FRACTION = 24, 16
# Odd multipliers for joining the hashes of neighbouring stretches of 1, 2, 4 and 8 bytes.
FACTORS = [np.uint64(pow(0x9E3779B97F4A7C15, 1 << i, 1 << 64)) for i in range(4)]
ROWS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def sketch(text: str) -> np.ndarray:
    """Retained hashes, ascending and distinct, as 32-bit numbers.

    The text is padded by one shingle less a byte, so that n bytes have n
    shingles. The smallest hash is kept whatever its size, so only an empty text keeps nothing.
    """
    data = text.encode("utf-8", "replace")
    h1 = np.frombuffer(data + bytes(WIDTH - 1), np.uint8).astype(np.uint64) + np.uint64(1)
    rolling = h1
    for size, factor in zip((1, 2, 4), FACTORS):
        rolling = rolling[:-size] * factor + rolling[size:]
    wide = rolling[:-8] * FACTORS[3] + rolling[8:]
    hashes = wide[:-8] * FACTORS[3] + rolling[16:]
    hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    kept = hashes < np.uint64((1 << 64) // FRACTION)
    if len(hashes):
        kept[hashes.argmin()] = True
    return np.unique(hashes[kept] >> np.uint64(28)).astype("<u4")


def merged(*sketches: np.ndarray) -> np.ndarray:
    """The sketch of texts taken together."""
    return np.unique(np.concatenate(sketches))


def contained(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text found in the second; a text that keeps nothing is only in its like."""
    if not len(a):
        return float(not len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a)


def spelled(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.tobytes()).decode()


def with_successors(docs: DataFrame, n_ranges: int) -> DataFrame:
    """``(doc_id, text, guest)`` in descending ranges of ids, one per partition, each ordered.

    A range is followed by the first row of the next one as a guest, and the
    last range by the very first row, so that every row's successor is at hand.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    cuts = docs.agg(F.percentile_approx(F.col("doc_id").cast("long"), [i / n_ranges for i in range(1, n_ranges)], 10_000)
                    ).first()[0] if n_ranges > 1 else None
    cuts = F.array(*[F.lit(c) for c in sorted(set(cuts or []))]).cast("array<long>")
    own = F.when(F.col("doc_id").isNull(), F.size(cuts)).otherwise(F.size(F.filter(cuts, lambda c: c >= F.col("doc_id"))))
    heads = sorted(docs.select(F.col("doc_id").cast("long").alias("doc_id")).groupBy(own.alias("part"))
                   .agg(F.max("doc_id").alias("head")).collect())
    before = {part: heads[i - 1].part for i, (part, _) in enumerate(heads)}
    table = docs.sparkSession.createDataFrame([(part, head, before[part]) for part, head in heads],
                                              "part int, head long, target int")
    at_home = F.struct(F.col("part").alias("part"), F.lit(False).alias("guest"))
    abroad = F.struct(F.col("target").alias("part"), F.lit(True).alias("guest"))
    places = F.when(F.col("doc_id").eqNullSafe(F.col("head")), F.array(at_home, abroad)).otherwise(F.array(at_home))
    return (rows.withColumn("part", own).join(F.broadcast(table), "part").select("doc_id", "text", F.inline(places))
            .repartitionById(len(heads) or 1, F.col("part"))
            .sortWithinPartitions("guest", F.col("doc_id").desc_nulls_last(), "text").select("doc_id", "text", "guest"))


def compare_with_edits(docs: DataFrame, n_ranges: int) -> DataFrame:
    """Fingerprints of each text, of an edited one, and how much of the text is found there and in its successor.

    The edit replaces the last half of the code points by as many from the
    start of the next document in descending order of ids; the last document
    is followed by the first. Null texts are empty; rows with equal ids follow
    in the order of their texts; null ids come last.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in ROWS.split(", ")]
        waiting, found, ended = None, [], False
        for batch in batches:
            for doc, text, guest in zip(*(c.to_pylist() for c in batch.columns)):
                if ended:
                    break
                own = None if guest and waiting is None else sketch(text)
                if waiting is not None:
                    before, old, kept = waiting
                    cut = len(old) // 2
                    edited = old[:len(old) - cut] + text[:cut]
                    changed = sketch(edited)
                    found.append((before, len(old), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
                                  spelled(kept), spelled(changed), contained(kept, changed), contained(kept, own)))
                waiting, ended = (doc, text, own), guest
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) if i else pa.array(c, pa.int64())
                                                  for i, c in enumerate(zip(*found))], names)
                found = []

    return with_successors(docs, n_ranges).mapInArrow(run, ROWS)


def fingerprinted_documents(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all stored documents, compared with an edited text and with the next document."""
    return compare_with_edits(documents(spark, base), int(spark.conf.get("spark.sql.shuffle.partitions")))
