"""Cells of nearby vectors, and joins that visit only the cells within reach.

Centres are drawn vectors that lie far from each other; every vector belongs to
its nearest centre, and a cell's radius is the distance to its farthest member.
The few vectors that are far from every centre form cells of their own without
a radius, which keeps the others tight. By the triangle inequality no member is
closer to a point than the distance to the centre less the radius, so cells
beyond a point's reach are skipped without losing a neighbour. The centres are
bounded in number and travel with the tasks.

Points that look into many cells are not copied to each of them. They stay
together in a few large groups of neighbouring cells, and the cells within the
reach of a group stream past it, nearest first. What is shuffled is at most the
table times the number of groups, however far points reach.

Distances are Euclidean. For cosine distance vectors are scaled to length 1
first, where a cosine distance of ``c`` is a Euclidean one of ``sqrt(2 c)``.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnsentry.session import stored

CELL_ROWS = 64
MAX_CELLS = 4096
# Vectors drawn for each centre, and the part of all vectors that may be too far from every centre.
DRAWN, STRAY = 4, 0.01
BLOCK_ROWS = 4096
# Points that one task holds while cells stream past, and those it compares with a cell at a time.
GROUP_ROWS, STEP_ROWS = 131_072, 2048
# Points that are compared with all centres at a time.
TILE_ROWS = 256
# Added to every reach, in parts of the vectors' lengths, so that rounding never hides a cell.
SLACK = 1e-6


def points(values, metric: str) -> np.ndarray:
    """Vectors as rows of doubles; scaled to length 1 for cosine."""
    rows = np.stack([np.asarray(v, np.float64) for v in values]) if len(values) else np.zeros((0, 1))
    if metric == "cosine":
        lengths = np.sqrt((rows * rows).sum(axis=1))
        rows = rows / np.where(lengths == 0, 1.0, lengths)[:, None]
    return rows


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - 2.0 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0.0))


def spread_out(rows: np.ndarray, n: int) -> np.ndarray:
    """Positions of ``n`` rows, each the farthest from those before it (Gonzalez, 1985)."""
    squares, chosen = (rows * rows).sum(axis=1), np.zeros(min(n, len(rows)), np.int64)
    apart = np.full(len(rows), np.inf)
    for i in range(1, len(chosen)):
        last = chosen[i - 1]
        np.minimum(apart, squares + squares[last] - 2.0 * (rows @ rows[last]), out=apart)
        apart[last] = -np.inf
        chosen[i] = apart.argmax()
    return chosen


def side_by_side(rows: np.ndarray, fewest: int = 8) -> np.ndarray:
    """Positions of all rows in an order that keeps near ones together: halved across their longest direction, again and again."""
    parts, order = [np.arange(len(rows))], []
    while parts:
        part = parts.pop()
        if len(part) <= fewest:
            order.append(part)
            continue
        around = rows[part] - rows[part].mean(axis=0)
        along = part[np.argsort(around @ np.linalg.eigh(around.T @ around)[1][:, -1], kind="stable")]
        parts += [along[len(part) // 2:], along[:len(part) // 2]]
    return np.concatenate(order)


@dataclass
class Cells:
    """Cells around ``centres``; further ones, which have only a count and an endless radius, hold vectors far from all centres."""
    centres: np.ndarray
    metric: str
    radii: np.ndarray = field(default_factory=lambda: np.zeros(0))
    counts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    seen: np.ndarray | None = field(default=None, repr=False)

    def nearest(self, vector: Column, k: int = 0) -> Column:
        """The cell that a vector belongs to, its distance from the centre, and one within which it surely has ``k`` members."""
        around = self.around_centres(k)

        @F.pandas_udf("cell int, apart double, reach double")
        def find(vectors: pd.Series) -> pd.DataFrame:
            homes = self.homes(vectors)
            return homes.assign(reach=homes.apart + around[homes.cell])
        return find(vector)

    def homes(self, vectors: pd.Series) -> pd.DataFrame:
        """Cells and distances for a batch of vectors; few of them at a time are compared with all centres."""
        found = [np.zeros((0, 2))]
        centres = np.column_stack([-2.0 * self.centres, (self.centres ** 2).sum(axis=1)]).T
        for a in range(0, len(vectors), TILE_ROWS):
            rows = points(vectors.iloc[a:a + TILE_ROWS], self.metric)
            cell = (np.column_stack([rows, np.ones(len(rows))]) @ centres).argmin(axis=1)
            found.append(np.stack([cell, np.sqrt(((rows - self.centres[cell]) ** 2).sum(axis=1))], axis=1))
        cell, apart = np.concatenate(found).T
        return pd.DataFrame({"cell": cell.astype(np.int32), "apart": apart})

    def around_centres(self, k: int) -> np.ndarray:
        """For each centre a distance within which there are ``k`` members; infinite where that is not known."""
        n, most = len(self.centres), min(k, len(self.centres))
        reach = np.full(n, np.inf if k else 0.0)
        lengths = np.sqrt((self.centres ** 2).sum(axis=1))
        for a in range(0, n if k and len(self.counts) else 0, TILE_ROWS):
            ends = distances(self.centres[a:a + TILE_ROWS], self.centres) + self.radii[:n]
            ends[:, self.counts[:n] == 0] = np.inf
            near = np.argpartition(ends, most - 1, axis=1)[:, :most]
            near = np.take_along_axis(near, np.take_along_axis(ends, near, axis=1).argsort(axis=1), axis=1)
            held, ends = self.counts[near].cumsum(axis=1), np.take_along_axis(ends, near, axis=1)
            reach[a:a + TILE_ROWS] = np.where(held >= k, ends, np.inf).min(axis=1)
        return reach + 4 * SLACK * (reach + lengths.max(initial=0.0))

    def within_reach(self, vector: Column, reach: Column) -> Column:
        """All cells that may hold a member within ``reach`` of a vector; every cell where ``reach`` is null."""
        longest, n = np.sqrt((self.centres ** 2).sum(axis=1)).max(initial=0.0), len(self.centres)

        @F.pandas_udf("array<int>")
        def find(vectors: pd.Series, reaches: pd.Series) -> pd.Series:
            rows = points(vectors, self.metric)
            slack = SLACK * (np.sqrt((rows * rows).sum(axis=1)) + longest)
            limit = reaches.fillna(math.inf).to_numpy(np.float64) + slack
            near = np.pad(distances(rows, self.centres) - self.radii[:n] <= limit[:, None], ((0, 0), (0, len(self.radii) - n)),
                          constant_values=True) & (self.counts > 0)
            return pd.Series([np.flatnonzero(row).astype(np.int32) for row in near])
        return find(vector, reach)

    def reached_from(self, rows: np.ndarray, cell: int, reach: np.ndarray | float) -> np.ndarray:
        """Positions of the points that may have a member of ``cell`` within their ``reach``."""
        if self.seen is not rows:
            self.seen, self.squares = rows, (rows * rows).sum(axis=1)
            self.lengths = np.sqrt(self.squares)
        if cell >= len(self.centres):
            return np.arange(len(rows))
        centre, radius = self.centres[cell], self.radii[cell]
        length = math.sqrt(centre @ centre)
        limit = reach + radius + SLACK * (self.lengths + (length + radius))
        return np.flatnonzero(self.squares - rows @ (2.0 * centre) + length * length <= limit * limit)


def into_cells(members: DataFrame, metric: str, cell_rows: int = CELL_ROWS, vec: str = "v") -> tuple[Cells, DataFrame]:
    """Cells for a table of vectors, and the table with its ``cell`` and the distance ``apart`` from the centre, stored."""
    members = stored(members, "vectors")
    n = members.count()
    n_cells = min(MAX_CELLS, max(1, math.ceil(n / cell_rows)))
    # Distinct vectors, so that a much-repeated one is a centre once.
    drawn = members.select(vec).distinct().orderBy(F.xxhash64(vec)).limit(DRAWN * n_cells).toPandas()
    centres = points(drawn[vec], metric) if len(drawn) else np.zeros((1, 1))
    centres = centres[spread_out(centres, n_cells)]
    cells = Cells(centres[side_by_side(centres)], metric)
    placed = stored(members.withColumn("_near", cells.nearest(F.col(vec))).select("*", "_near.cell", "_near.apart").drop("_near"), "cells")
    farthest = placed.agg(F.percentile_approx("apart", 1 - STRAY)).first()[0]
    stray, wide = F.col("apart") > F.lit(farthest), max(1, math.ceil(n * STRAY / BLOCK_ROWS))
    placed = placed.withColumns({
        "cell": F.when(stray, F.lit(len(centres)) + F.pmod(F.xxhash64(vec), F.lit(wide))).otherwise(F.col("cell")).cast("int"),
        "apart": F.when(stray, F.lit(math.inf)).otherwise(F.col("apart"))})
    found = placed.groupBy("cell").agg(F.max("apart").alias("radius"), F.count(F.lit(1)).alias("n")).collect()
    cells.radii = np.pad(np.zeros(len(centres)), (0, wide), constant_values=math.inf)
    cells.counts = np.zeros(len(cells.radii), np.int64)
    for row in found:
        cells.radii[row.cell], cells.counts[row.cell] = row.radius, row.n
    return cells, placed


def meet_in_cells(visitors: DataFrame, members: DataFrame, visitor_id: str, member_id: str,
                  block_rows: int = BLOCK_ROWS):
    """Cogrouped blocks of visitors and members of one ``cell`` each, of about ``block_rows`` rows a side at most.

    A crowded cell is cut into blocks by hashed ids and every pair of its blocks meets once.
    """
    def parts(rows: DataFrame, name: str) -> DataFrame:
        return F.broadcast(rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias(name)))

    blocks = F.broadcast(parts(visitors, "_vn").join(parts(members, "_mn"), "cell"))

    def cut(rows: DataFrame, key: str, own: str, n_own: str, other: str, n_other: str) -> DataFrame:
        return (rows.join(blocks, "cell").withColumn(own, F.pmod(F.xxhash64(key), F.col(n_own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(n_other) - 1))).drop("_vn", "_mn"))

    keys = ("cell", "_vb", "_mb")
    return (cut(visitors, visitor_id, "_vb", "_vn", "_mb", "_mn").groupBy(*keys)
            .cogroup(cut(members, member_id, "_mb", "_mn", "_vb", "_vn").groupBy(*keys)))


def past_every_cell(visitors: DataFrame, members: DataFrame, block_rows: int = BLOCK_ROWS, cells: Cells | None = None,
                    shared: bool = False) -> DataFrame:
    """Groups of visitors, each followed by all members in the order of their cells, for ``groups_and_cells``.

    Both tables have the columns ``id``, ``v`` and ``value``, members also ``cell``. Where ``cells`` are given,
    visitors have a ``cell`` too, and a ``span``: how far from its centre they look for members. Then visitors of
    neighbouring cells form a group, and only the cells that one of them may look into follow, nearest first.
    With ``shared``, several tasks hold the same visitors and each meets its share of the members; fewer rows are
    moved then, and what the tasks find for a visitor has to be put together.
    """
    spark = visitors.sparkSession
    tasks = 2 * spark.sparkContext.defaultParallelism

    def groups(n: int) -> int:
        return max(1, math.ceil(n / GROUP_ROWS), min(tasks, math.ceil(n / block_rows)))

    if cells:
        n_visitors, span = np.zeros(len(cells.radii), np.int64), np.zeros(len(cells.radii))
        for cell, n, farthest in visitors.groupBy("cell").agg(F.count(F.lit(1)), F.max("span")).collect():
            n_visitors[cell], span[cell] = n, farthest
        total, first = max(1, int(n_visitors.sum())), np.cumsum(n_visitors) - n_visitors
        n_groups = groups(total)
        shares = math.isqrt(n_groups) if shared else 1
        n_groups = max(math.ceil(n_groups / shares), math.ceil(total / GROUP_ROWS))
        places = pd.DataFrame({"cell": np.arange(len(span), dtype=np.int32), "first": first, "held": n_visitors})
        place = F.col("first") + F.pmod(F.xxhash64("id"), F.col("held"))
        grouped = visitors.join(F.broadcast(spark.createDataFrame(places[n_visitors > 0], "cell int, first long, held long")), "cell") \
            .withColumn("group", F.floor(place * n_groups / total).cast("int"))
        looks = _looks(cells, np.flatnonzero(n_visitors), first * n_groups // total, (first + n_visitors - 1) * n_groups // total, span, n_groups)
        looks["blocks"] = -(-cells.counts[looks["cell"]] // block_rows)
        hosts = members.join(F.broadcast(spark.createDataFrame(looks, "group int, turn int, cell int, blocks long")), "cell")
        if shares > 1:
            # Cells are dealt to the shares in turn, crowded ones in blocks.
            share = F.pmod(F.col("turn") + F.pmod(F.xxhash64("id"), F.col("blocks")), F.lit(shares)).cast("int")
            grouped = grouped.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
            grouped, hosts = (rows.withColumn("group", F.col("group") * shares + own) for rows, own in ((grouped, F.col("share")), (hosts, share)))
            n_groups *= shares
    else:
        n_groups = groups(visitors.count())
        grouped = visitors.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(n_groups)).cast("int"))
        hosts = members.withColumns({"group": F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))), "turn": F.lit(0)})
    rows = grouped.select("group", F.lit(-1).alias("turn"), F.lit(-1).alias("cell"), "id", "v", "value").unionByName(
        hosts.select("group", "turn", "cell", "id", "v", "value"))
    return rows.repartitionById(n_groups, F.col("group")).sortWithinPartitions("group", "turn", "cell")


def _looks(cells: Cells, visiting: np.ndarray, start: np.ndarray, end: np.ndarray, span: np.ndarray, n_groups: int) -> pd.DataFrame:
    """The cells that each group looks into, in turns from its own ones outwards; ``visiting`` cells have visitors in groups ``start`` to ``end``."""
    n, found = len(cells.centres), [np.zeros((0, 3), np.int64)]
    length = np.sqrt((cells.centres ** 2).sum(axis=1))
    for group in range(n_groups):
        mine = visiting[(start[visiting] <= group) & (end[visiting] >= group)]
        placed = mine[mine < n]
        away, reached = np.full(len(cells.radii), np.inf), np.full(len(cells.radii), len(mine) > len(placed))
        if len(placed):
            apart = distances(cells.centres[placed], cells.centres)
            slack = SLACK * (length + cells.radii[:n] + (length[placed] + span[placed])[:, None])
            away[:n] = apart.min(axis=0)
            reached[:n] |= (apart - cells.radii[:n] <= span[placed][:, None] + slack).any(axis=0)
            reached[n:] = True
        near = np.flatnonzero(reached & (cells.counts > 0))
        near = near[np.argsort(away[near], kind="stable")]
        found.append(np.stack([np.full(len(near), group), np.arange(len(near)), near], axis=1))
    return pd.DataFrame(np.concatenate(found).astype(np.int32), columns=["group", "turn", "cell"])


def sorted_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Neighbouring rows of one group and cell: ``(group, cell, ids, vectors, values)``."""
    for batch in batches:
        if batch.num_rows:
            group, cell, ids, value = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("group", "cell", "id", "value"))
            starts = np.flatnonzero(np.diff(group, prepend=-1) | np.diff(cell, prepend=-2)).tolist()
            for a, b in itertools.pairwise([*starts, len(ids)]):
                vectors = batch.column("v").slice(a, b - a).flatten().to_numpy(zero_copy_only=False)
                yield int(group[a]), int(cell[a]), ids[a:b], vectors.astype(np.float64).reshape(b - a, -1), value[a:b]


def groups_and_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """``(ids, vectors, values, cells)`` of each group of visitors; ``cells`` yields ``(cell, ids, vectors, values)``."""
    for _, runs in itertools.groupby(sorted_runs(batches), key=lambda run: run[0]):
        visitors, first = [], None
        for run in runs:
            if run[1] >= 0:
                first = run
                break
            visitors.append(run[2:])
        if visitors and first:
            yield *map(np.concatenate, zip(*visitors)), (run[1:] for run in itertools.chain([first], runs))
