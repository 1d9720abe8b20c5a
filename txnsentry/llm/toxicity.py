"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word is the mean of the vectors of its character n-grams, a document the mean
of its words, and a softmax over two classes reads the document's vector. All
are trained together, so a misspelt word that was never seen scores by the
n-grams it shares with known ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.llm.storage import documents
from txnsentry.llm.tokenizing import slices

BUCKETS, DIMENSIONS, GRAMS = 1 << 21, 4, (3, 4, 5, 6)
TRAINING_DOCUMENTS = 3500
THRESHOLD = 0.3
# A few telling words among hundreds leave a small mean; the softmax reads it at this scale.
SCALE = 100.0
# Texts are scored in stretches of about this size, which bounds a task's memory.
SLICE_BYTES = 1_000_000


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Each text's first word position, every word's code, and the distinct words in lower case."""
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    split = pc.split_pattern(pc.replace_substring(lower, "\n", " "), " ")
    words = pc.utf8_trim(split.flatten(), ".,;:!?\"'()[]{}*-\t\r")
    coded = words.dictionary_encode()
    offsets = split.offsets.to_numpy()
    return offsets - offsets[0], coded.indices.to_numpy(), coded.dictionary.to_numpy(zero_copy_only=False).tolist()


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words' character n-grams, and each word's first position among them."""
    text = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    owner, left = np.repeat(np.arange(len(words)), sizes), np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text))
    hashed, owners = [], []
    rolling = text * np.uint64(0x9E3779B97F4A7C15)
    for n in range(2, max(GRAMS) + 1):
        rolling = rolling[:-1] * np.uint64(0x100000001B3) + text[n - 1:] if len(rolling) else rolling
        # The empty word has no n-gram but its two marks, which stand for it.
        fits = left[:len(rolling)] >= n if n in GRAMS else (sizes[owner[:len(rolling)]] == 2) & (left[:len(rolling)] == 2)
        mixed = (rolling[fits] ^ rolling[fits] >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        hashed.append((mixed >> np.uint64(32)).astype(np.int64) % BUCKETS)
        owners.append(owner[:len(rolling)][fits])
    order = np.argsort(np.concatenate(owners), kind="stable")
    counts = np.bincount(np.concatenate(owners), minlength=len(words))
    return np.concatenate(hashed)[order], np.cumsum(counts) - counts


def _means(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Mean of each stretch of rows; no stretch is empty."""
    counts = np.diff(np.append(starts, len(values)))
    return np.add.reduceat(values, starts, axis=0) / counts.reshape(-1, *[1] * (values.ndim - 1))


@dataclass
class ToxicityModel:
    """What is left of the trained model for scoring: each bucket's share of the log odds, and their bias."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of the toxic class for each text; null and empty ones are the empty word."""
        scores = []
        for part in slices(texts, SLICE_BYTES):
            starts, codes, words = split_words(part)
            grams, firsts = subwords(words)
            odds = _means(_means(self.weights[grams], firsts)[codes], starts[:-1])
            scores.append(1 / (1 + np.exp(-np.clip(odds + self.bias, -30, 30))))
        return np.concatenate(scores) if scores else np.zeros(0)


def _bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(document, bucket, share)``: how much each n-gram weighs in a document's mean of word means."""
    parts = []
    for a in range(0, len(texts), 100):
        starts, codes, words = split_words(texts[a:a + 100])
        grams, firsts = subwords(words)
        per_word = np.diff(np.append(firsts, len(grams)))
        doc_of = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        cells, times = np.unique(doc_of * len(words) + codes, return_counts=True)
        docs, kinds = cells // len(words), cells % len(words)
        sizes = per_word[kinds]
        ends = np.cumsum(sizes)
        chosen = grams[np.repeat(firsts[kinds] - ends + sizes, sizes) + np.arange(ends[-1])]
        keys, place = np.unique(np.repeat(docs, sizes) * BUCKETS + chosen, return_inverse=True)
        share = np.bincount(place, np.repeat(times / np.diff(starts)[docs] / sizes, sizes))
        parts.append(((keys // BUCKETS + a).astype(np.int32), (keys % BUCKETS).astype(np.int32), share.astype(np.float32)))
    return tuple(map(np.concatenate, zip(*parts)))


def telling(docs: np.ndarray, grams: np.ndarray, toxic: np.ndarray, errors: float = 2.0) -> np.ndarray:
    """Log odds that a document with an n-gram is toxic, less ``errors`` standard errors; mostly zero."""
    with_gram = [np.bincount(grams[toxic[docs] == c], minlength=BUCKETS) + 0.5 for c in (0, 1)]
    odds = np.log(with_gram[1] / (toxic.sum() + 1)) - np.log(with_gram[0] / ((1 - toxic).sum() + 1))
    return np.sign(odds) * np.maximum(0, np.abs(odds) - errors * np.sqrt(1 / with_gram[0] + 1 / with_gram[1]))


def train(texts: pa.Array, toxic: np.ndarray, steps: int = 80, rate: float = 0.05, seed: int = 5) -> ToxicityModel:
    """Fit embeddings and softmax together by Adam on the mean cross-entropy.

    The vectors of n-grams that mark one class beyond chance start at their
    log odds and are trained; all others stay zero, as rare ones would only
    learn their documents by heart. With one class or no rows, every text
    scores that class's share, or 0.
    """
    toxic = np.asarray(toxic, np.int64)
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 30.0 if toxic.any() else -30.0)
    docs, grams, shares = _bags(texts)
    start = telling(docs, grams, toxic)
    used = np.flatnonzero(start)
    known = start[grams] != 0
    docs, grams, shares = docs[known], np.searchsorted(used, grams[known]), shares[known] * SCALE
    by_gram = np.argsort(grams, kind="stable")

    def sums(values: np.ndarray, keys: np.ndarray, n: int) -> np.ndarray:
        return np.stack([np.bincount(keys, column, minlength=n) for column in values.T], axis=1)

    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.01, (len(used), DIMENSIONS))
    vectors[:, 0] = start[used]
    softmax = random.normal(0, 0.01, (DIMENSIONS, 2))
    softmax[0] = (-0.5, 0.5)
    parts = [vectors, softmax, np.array([1.5, -1.5])]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    for step in range(1, steps + 1):
        vectors, softmax, bias = parts
        means = sums(vectors[grams] * shares[:, None], docs, len(toxic))
        logits = means @ softmax + bias
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (chance / chance.sum(axis=1, keepdims=True) - np.eye(2)[toxic]) / len(toxic)
        to_docs = error @ softmax.T
        slopes = [sums(to_docs[docs[by_gram]] * shares[by_gram, None], grams[by_gram], len(used)),
                  means.T @ error, error.sum(axis=0)]
        # The vectors move slowly, so that the softmax settles before they fit single documents.
        for part, slope, (mean, square), speed in zip(parts, slopes, moments, (0.02, 1.0, 1.0)):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            part -= speed * rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    vectors, softmax, bias = parts
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = vectors @ (softmax[:, 1] - softmax[:, 0]) * SCALE
    return ToxicityModel(weights, float(bias[1] - bias[0]))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a fixed quarter by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Train on at most ``most`` labelled documents, drawn by a hash of their ids.

    ``labels`` holds ``doc_id`` and ``toxic``; rows with nulls and held-out rows are left out.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("labelled"), "labelled").limit(most))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
    rows = sample.select("text", "toxic").toArrow()
    return train(rows["text"].combine_chunks(), rows["toxic"].to_numpy())


def score(text: Column, model: ToxicityModel) -> Column:
    """Toxicity of a text column between 0 and 1."""
    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))
    return of(text.cast("string"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, unchanged."""
    return docs.where(score(docs["text"], fit(docs, labels)) < threshold)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score, decision and held-out mark of every stored document."""
    docs = documents(spark, base)
    model = fit(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(docs["text"], model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
