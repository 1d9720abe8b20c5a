"""Exact global statistics with bounded memory.

Spark's exact ``percentile`` keeps every distinct value of the column in one
buffer. :func:`exact_percentiles` selects the wanted values instead: a quantile
sketch proposes two of them close to a rank, exact counts show on which side of
each the rank lies, and the range between them is searched next. All columns
and ranks share the passes over the table, and only counts reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

APPROX_ACCURACY = 10_000


def nan_to_null(c):
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


class _Search:
    """The range of values, ends excluded, that still holds the value at a 0-based rank of a column."""

    def __init__(self, col: str, rank: int, n: int):
        self.col, self.rank = F.col(f"`{col}`"), rank
        self.low = self.high = self.found = None
        self.below, self.inside = 0, n

    def proposals(self):
        held = self.col
        if self.low is not None:
            held = F.when(self.col > self.low, held)
        if self.high is not None:
            held = F.when(self.col < self.high, held)
        share, margin = (self.rank - self.below + 0.5) / self.inside, 1.5 / APPROX_ACCURACY
        return F.percentile_approx(held, [max(0.0, share - margin), min(1.0, share + margin)], APPROX_ACCURACY)

    def narrow(self, value, less: int, up_to: int) -> None:
        """Use that ``less`` values lie below ``value`` and ``up_to`` do not lie above it."""
        if less <= self.rank < up_to:
            self.found = value
        elif self.rank < less and (self.high is None or value < self.high):
            self.high, self.inside = value, less - self.below
        elif self.rank >= up_to and (self.low is None or value > self.low):
            self.inside += self.below - up_to
            self.low, self.below = value, up_to


def _values_at(df: DataFrame, ranks: dict[str, set[int]], counts: dict[str, int]) -> dict[tuple[str, int], float]:
    searches = {(c, rank): _Search(c, rank, counts[c]) for c, wanted in ranks.items() for rank in wanted}
    while open_ones := [s for s in searches.values() if s.found is None]:
        pairs = df.agg(*[s.proposals().alias(f"p{i}") for i, s in enumerate(open_ones)]).first()
        sides = df.agg(*[F.count_if(op(s.col, F.lit(v))).alias(f"c{i}_{j}_{k}")
                         for i, (s, pair) in enumerate(zip(open_ones, pairs)) for j, v in enumerate(pair)
                         for k, op in enumerate((lambda c, x: c < x, lambda c, x: c <= x))]).first()
        for i, (search, pair) in enumerate(zip(open_ones, pairs)):
            for value, less, up_to in zip(pair, sides[4 * i:4 * i + 4:2], sides[4 * i + 1:4 * i + 4:2]):
                search.narrow(value, less, up_to)
    return {key: search.found for key, search in searches.items()}


def _percentiles(df: DataFrame, cols: Iterable[str], qs) -> dict[str, list[float | None]]:
    """Interpolated percentiles of every column; nulls are skipped."""
    cols = list(cols)
    if not cols:
        return {}
    counts = dict(zip(cols, df.agg(*[F.count(f"`{c}`") for c in cols]).first()))
    places = {c: [q * (counts[c] - 1) for q in qs] for c in cols if counts[c]}
    found = _values_at(df, {c: {r for p in own for r in (math.floor(p), math.ceil(p))} for c, own in places.items()}, counts)

    def between(c: str, place: float) -> float:
        low, high = found[c, math.floor(place)], found[c, math.ceil(place)]
        return low if low == high else low + (high - low) * (place - math.floor(place))

    return {c: [between(c, p) for p in places[c]] if c in places else [None] * len(qs) for c in cols}


def exact_percentiles(df: DataFrame, col: str, qs):
    """Linearly interpolated percentiles (position ``q * (n - 1)``) of ``col``.

    Nulls are skipped; returns ``None`` for each ``q`` when there is no value.
    """
    return _percentiles(df.select(col), [col], qs)[col]


def column_medians(df: DataFrame, cols) -> dict:
    """Exact medians of several numeric columns (NaN counted as missing)."""
    clean = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    return {c: own[0] for c, own in _percentiles(clean, cols, [0.5]).items()}


def column_modes(df: DataFrame, cols) -> DataFrame:
    """Most frequent non-null value of each text column; ties to the smallest.

    Returns ``(column, mode)`` rows. Counting is a grouped aggregate with
    map-side combining, so no task holds a column's distinct values.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("s")).select("s.column", "s.value").where(F.col("value").isNotNull())
    counts = stacked.groupBy("column", "value").count()
    best = counts.groupBy("column").agg(F.max("count").alias("count"))
    return (counts.join(best, ["column", "count"])
            .groupBy("column").agg(F.min("value").alias("mode")))


def mode_map(df: DataFrame, cols) -> dict:
    """The modes of :func:`column_modes` as a small dict (one value per column)."""
    found = {r["column"]: r["mode"] for r in column_modes(df, cols).collect()}
    return {c: found.get(c) for c in cols}
