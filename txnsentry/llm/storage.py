"""Intermediate tables in the folder that every executor shares."""

from __future__ import annotations

import functools
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnsentry.session import stored


def numbered(rows: DataFrame, order: list[Column], name: str, job: str) -> DataFrame:
    """``rows`` with a column ``name``: each one's place, from 0, in the given order.

    The order is that of range-sorted partitions. Each numbers its own rows, and
    the counts of the partitions before it, one number each, give the places.
    """
    part, own = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    parts = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place")), job)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.groupBy(part.alias("part")).count()
               .select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")))
    return (parts.join(F.broadcast(offsets), part == F.col("part"))
            .select("row.*", (own + F.col("before")).alias(name)))


def documents(spark: SparkSession, base: str) -> DataFrame:
    """The stored documents of ``base``."""
    return spark.read.parquet(os.path.join(base, "documents.parquet"))


@functools.lru_cache(maxsize=8)
def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file, read where the job starts and sent with its tasks.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
