"""Draw the documents that look most like a target collection, by importance resampling.

Texts are bags of hashed features: runs of one to three words. How much more
often a bucket occurs in the target than in the corpus is its gain, kept in one
array, and a document's weight is the sum of its features' gains. Gumbel noise
turns the highest scores into a sample drawn by weight without replacement.

Where the drawn share ends is found without sorting all scores. A quantile
sketch brackets the cutoff, exact counts outside the bracket prove it or widen
it, and only the rows inside are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.llm.storage import documents, numbered, stored

BUCKETS, MIN_WORDS, PERCENT, SEED = 10_000, 20, 5, 42
# Digits, letters and all bytes of characters beyond ASCII make up words; capital letters become small ones.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
WORDS_AT_ONCE = 50_000
SKETCH_ACCURACY = 10_000
WEIGHTS = "doc_id long, n_words long, n_features long, weight long"


def feature_buckets(text: str | None, buckets: int = BUCKETS) -> Iterator[np.ndarray]:
    """Buckets of all runs of one to three words; a long text's come in several arrays.

    A run's checksum carries on from that of its shorter beginning.
    """
    words = (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()
    for a in range(0, len(words), WORDS_AT_ONCE):
        following = [b" " + word for word in words[a + 1:a + WORDS_AT_ONCE + 2]]
        one = list(map(crc32, words[a:a + WORDS_AT_ONCE]))
        two = list(map(crc32, following, one))
        three = map(crc32, following[1:], two)
        yield np.fromiter(chain(one, two, three), np.int64) % buckets


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the single text column fall into each bucket; every task adds up its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for found in feature_buckets(text.as_py(), buckets):
                    counts += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": used, "n": counts[used]})

    counts = np.zeros(buckets, np.int64)
    for bucket, n in texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the corpus, rounded down."""
    n = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + n) / ((corpus + 1.0) * (target.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def document_weights(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """Words, features and summed gains of each ``(doc_id, text)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((3, batch.num_rows), np.int64)
            for i, text in enumerate(batch.column(1)):
                for found in feature_buckets(text.as_py(), len(gain)):
                    rows[1:, i] += len(found), gain[found].sum()
                # n words have 3n - 3 runs, but one word has one and two have three.
                rows[0, i] = rows[1, i] // 3 + 1 if rows[1, i] else 0
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, WEIGHTS)


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """Thousandths of a Gumbel-distributed number that the id and seed decide, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def cutoff(scores: DataFrame, n: int, wanted: int, margin: float = 2 / SKETCH_ACCURACY) -> tuple[int, int | None]:
    """Score and id of the row at place ``wanted`` of ``n``, by falling ``score``, then by ``doc_id``."""
    share = 1 - wanted / n
    while True:
        low, high = scores.agg(F.percentile_approx(
            "score", [max(0.0, share - margin), min(1.0, share + margin)], SKETCH_ACCURACY)).first()[0]
        above, inside = scores.agg(F.count_if(F.col("score") > high),
                                   F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + inside:
            break
        margin *= 4
    bracket = numbered(scores.where(F.col("score").between(low, high)), [F.desc("score"), F.asc("doc_id")],
                       "place", "score-bracket")
    last = bracket.where(F.col("place") == wanted - above - 1).first()
    return last.score, last.doc_id


def ranked_documents(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
                     buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` of every document; ``rank`` counts the drawn ones from 1.

    Of the documents with at least ``min_words`` words, ``percent`` in a
    hundred are drawn, rounded down. Null texts have no features and weigh 0.
    Ties go to smaller ids, null ids before all others; rows that repeat an id
    are documents of their own with the same noise. An empty target gives
    every bucket its gain from the corpus alone. Both tables may have
    further columns, which are ignored.
    """
    gain = gains(bucket_counts(docs.select(F.col("text").cast("string")), buckets),
                 bucket_counts(target.select(F.col("text").cast("string")), buckets))
    scores = stored(document_weights(docs, gain)
                    .withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "document-weights")
    eligible = F.col("n_words") >= min_words
    n = scores.where(eligible).count()
    wanted = n * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scores.select(*columns, F.lit(None).cast("long").alias("rank"))
    score, doc_id = cutoff(scores.where(eligible).select("score", "doc_id"), n, wanted)
    up_to = F.col("doc_id").isNull() | F.coalesce(F.col("doc_id") <= F.lit(doc_id).cast("long"), F.lit(False))
    drawn = eligible & ((F.col("score") > score) | (F.col("score") == score) & up_to)
    order = [F.desc("score"), F.asc("doc_id"), F.asc("weight"), F.asc("n_features")]
    place = F.col("place") + 1
    ranked = numbered(scores.where(drawn).select(*columns), order, "place", "drawn-documents")
    return (ranked.select(*columns, F.when(place <= wanted, place).alias("rank"))
            .unionByName(scores.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))))


def resampled(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The drawn documents themselves, with all columns of ``docs``; rows that share a drawn id come together."""
    drawn = ranked_documents(docs, target, **settings).where("rank is not null").select(F.col("doc_id").alias("drawn_id"))
    return docs.join(drawn, docs["doc_id"].cast("long").eqNullSafe(F.col("drawn_id")), "left_semi")


def benchmark_like_documents(spark: SparkSession, base: str) -> DataFrame:
    """All stored documents with their likeness to the benchmark texts; a twentieth of the longer ones is drawn."""
    return ranked_documents(documents(spark, base), spark.read.parquet(f"{base}/benchmark.parquet"))
