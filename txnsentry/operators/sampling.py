"""Exact-size, repeatable samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, repeatable for ``seed``.

    Rows are ranked by a seeded hash of their content and the first ``n``
    kept: a bounded top-n sort, so the result does not depend on how the
    input is partitioned. Identical rows hash alike and may both be drawn.
    """
    cols = df.columns
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    key2 = F.md5(F.concat_ws("\u0001", F.lit(str(seed)), *[F.col(c).cast("string") for c in cols]))
    return (df.withColumn("_k", key).withColumn("_k2", key2)
            .orderBy("_k", "_k2").limit(n).drop("_k", "_k2"))


def first_rows(df: DataFrame, n: int, order_cols) -> DataFrame:
    """The first ``n`` rows in the given order (a bounded top-n sort)."""
    return df.orderBy(*order_cols).limit(n)
