"""Text embeddings with a pluggable encoder, computed once per distinct text.

The default encoder hashes word unigrams and character trigrams into a
fixed number of signed buckets and scales the result to unit length. It
captures spelling, not meaning, and needs no model files. Any callable
``list[str] -> np.ndarray (n, dim)`` can replace it; it is created once per
task and fed Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_DIM = 32
DEFAULT_ENCODER_NAME = "hashgram32-v1"


def _features(text: str):
    words = text.split()
    padded = f" {text} "
    return words + [padded[i:i + 3] for i in range(max(0, len(padded) - 2))]


class HashedNgramEncoder:
    """Signed feature hashing of words and character trigrams (whole text)."""

    def __init__(self, dim: int = DEFAULT_DIM, seed: int = 0):
        self.dim = dim
        self.seed = seed

    @property
    def name(self) -> str:
        return f"hashgram{self.dim}-v1"

    def __call__(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float64)
        for row, text in enumerate(texts):
            for feat in _features(text or ""):
                h = xxhash.xxh64_intdigest(feat, seed=self.seed)
                out[row, h % self.dim] += 1.0 if (h >> 63) & 1 else -1.0
        norms = np.sqrt((out * out).sum(axis=1))
        norms[norms == 0] = 1.0
        return (out / norms[:, None]).astype(np.float32)


def embed_distinct(df: DataFrame, text_col: str = "cleaned_description", out_col: str = "embedding",
                   encoder_factory: Callable[[], Callable[[list[str]], np.ndarray]] | None = None) -> DataFrame:
    """Add a vector per row, encoding each distinct text once.

    A null text is encoded as ``''``. Distinct texts are embedded in Arrow
    batches and joined back on the text, so a text repeated across a large
    share of rows costs one encoding.
    """
    if text_col not in df.columns:
        raise ValueError(f"missing text column {text_col!r}")
    factory = encoder_factory or HashedNgramEncoder

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = factory()
        for texts in batches:
            mat = encoder([t if isinstance(t, str) else "" for t in texts.tolist()])
            yield pd.Series(list(mat))

    encode_udf = F.pandas_udf(encode, "array<float>")
    keyed = df.withColumn("_text", F.coalesce(F.col(text_col), F.lit("")))
    texts = keyed.select("_text").distinct()
    vectors = texts.select("_text", encode_udf(F.col("_text")).alias(out_col))
    return keyed.join(vectors, "_text", "left").drop("_text")
