"""Frequent ordered patterns in customers' purchases, grown one category at a time.

Purchases are sorted once and kept as stretches: lists of one customer's
categories in order. Every round reads these lists and counts the patterns that
may be frequent; only counts are shuffled. A customer whose purchases fill more
than one stretch is never put together: each stretch says how far it carries a
pattern from each of its beginnings, and these answers are followed in order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsentry.session import stored

PATTERNS = "pattern array<string>, length int, customers long, support double"


def category_stretches(purchases: DataFrame, categories: list[str]) -> DataFrame:
    """``(customer_id, turn, whole, codes)``: each customer's purchases in order, as places in ``categories``.

    ``whole`` tells that a stretch holds all of its customer's purchases. The
    stretches of other customers follow each other by ``turn``.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                customer = pd.factorize(batch.column("customer_id").to_pandas())[0]
                starts = np.flatnonzero(np.diff(customer, prepend=-2))
                # The customers at both ends may go on in the neighbouring batches.
                whole = np.ones(len(starts), bool)
                whole[[0, -1]] = False
                codes = pa.ListArray.from_arrays(pa.array([*starts, len(customer)], pa.int32()), batch.column("code"))
                yield pa.record_batch({"customer_id": batch.column("customer_id").take(pa.array(starts)),
                                       "turn": batch.column("turn").take(pa.array(starts)), "whole": whole, "codes": codes})

    code = F.array_position(F.array(*map(F.lit, categories)), F.col("category")).cast("int") - 1
    rows = (purchases.select("customer_id", "place", code.alias("code")).where("code >= 0")
            .repartitionByRange("customer_id", "place").sortWithinPartitions("customer_id", "place")
            .select("customer_id", "code", F.monotonically_increasing_id().alias("turn")))
    customer_type = purchases.schema["customer_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"customer_id {customer_type}, turn long, whole boolean, codes array<int>")


def _next_places(codes: np.ndarray, n_categories: int) -> np.ndarray:
    """For each category and place, the first place from there on that holds the category, or the end."""
    end = len(codes)
    places = np.full((n_categories, end + 1), end, np.int64)
    places[codes, np.arange(end)] = np.arange(end)
    return np.minimum.accumulate(places[:, ::-1], axis=1)[:, ::-1]


def _whole_customers(patterns: list[tuple[int, ...]], n_categories: int):
    """How many of the customers with one stretch have each pattern; common beginnings are followed once."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(patterns), np.int64)
        for batch in batches:
            sizes = np.diff(batch.column("codes").offsets.to_numpy())
            places, ends = _next_places(batch.column("codes").flatten().to_numpy(), n_categories), np.cumsum(sizes)
            followed, before = [(ends - sizes, ends)], ()
            for i, pattern in enumerate(patterns):
                shared = next((n for n, (a, b) in enumerate(zip(before, pattern)) if a != b), len(before))
                del followed[shared + 1:]
                for category in pattern[shared:]:
                    at, ends = followed[-1]
                    at = places[category, at]
                    found = at < ends
                    followed.append((at[found] + 1, ends[found]))
                counts[i] += len(followed[-1][0])
                before = pattern
        yield pa.record_batch({"number": np.arange(len(patterns)), "customers": counts})
    return run


def _carried(patterns: np.ndarray, n_categories: int):
    """For each stretch, pattern and number of its categories found before, how many are found after the stretch."""
    n, length = patterns.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            answers = []
            for codes in batch.column("codes"):
                places = _next_places(codes.values.to_numpy(), n_categories)
                end, reached = places.shape[1] - 1, np.zeros((n, length), np.int16)
                for first in range(length):
                    at, reached[:, first] = np.zeros(n, np.int64), first
                    for turn in range(first, length):
                        at = places[patterns[:, turn], at]
                        reached[:, first] += at < end
                        at = np.minimum(at + 1, end)
                answers.append(reached.tobytes())
            yield pa.record_batch({"customer_id": batch.column("customer_id"), "turn": batch.column("turn"),
                                   "reached": pa.array(answers, pa.binary())})
    return run


def _followed(n: int, length: int):
    """The patterns that a customer's stretches hold one after the other."""
    def run(stretches: pd.DataFrame) -> pd.DataFrame:
        found = np.zeros(n, np.int64)
        for answer in stretches.sort_values("turn")["reached"]:
            reached = np.frombuffer(answer, np.int16).reshape(n, length)
            found = np.where(found < length, reached[np.arange(n), np.minimum(found, length - 1)], length)
        return pd.DataFrame({"number": np.flatnonzero(found == length), "customers": 1})
    return run


def count_patterns(stretches: DataFrame, patterns: list[tuple[int, ...]], n_categories: int) -> np.ndarray:
    """How many customers have each of the patterns, which are sorted and of one length."""
    schema = "number long, customers long"
    whole = stretches.where("whole").select("codes").mapInArrow(_whole_customers(patterns, n_categories), schema)
    customer_type = stretches.schema["customer_id"].dataType.simpleString()
    cut = (stretches.where("not whole").select("customer_id", "turn", "codes")
           .mapInArrow(_carried(np.array(patterns), n_categories), f"customer_id {customer_type}, turn long, reached binary")
           .groupBy("customer_id").applyInPandas(_followed(len(patterns), len(patterns[0])), schema))
    counts = np.zeros(len(patterns), np.int64)
    for number, customers in whole.unionByName(cut).groupBy("number").agg(F.sum("customers")).collect():
        counts[number] = customers
    return counts


def frequent_sequences(purchases: DataFrame, min_support: float = 0.1) -> DataFrame:
    """``(pattern, length, customers, support)`` of every ordered pattern that enough customers share.

    Takes ``(customer_id, place, category)``; ``place`` orders a customer's
    purchases. A pattern is counted only if it is a frequent one with a category
    added and stays frequent without its first. An empty table has no patterns.
    """
    purchases = stored(purchases.select("customer_id", "place", "category"), "purchases")
    bought = stored(purchases.select("customer_id", "category").distinct(), "bought-categories")
    n = bought.select("customer_id").distinct().count()
    least = min_support * n - 1e-9
    single = bought.groupBy("category").count().where(F.col("count") >= F.lit(least)).orderBy("category").collect()
    found = [([r["category"]], 1, r["count"], r["count"] / n) for r in single]
    categories = [r["category"] for r in single if r["category"] is not None]
    frequent = {(code,) for code in range(len(categories))}
    stretches = stored(category_stretches(purchases, categories), "category-stretches") if categories else None
    while frequent:
        patterns = sorted((*p, code) for p in frequent for code in range(len(categories)) if (*p[1:], code) in frequent)
        counts = count_patterns(stretches, patterns, len(categories)) if patterns else []
        frequent = {p for p, customers in zip(patterns, counts) if customers >= least}
        found += [([categories[code] for code in p], len(p), int(customers), int(customers) / n)
                  for p, customers in zip(patterns, counts) if customers >= least]
    return purchases.sparkSession.createDataFrame(found, PATTERNS)
