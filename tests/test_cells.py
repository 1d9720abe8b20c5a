"""Searches that visit only nearby cells, against brute force over all pairs."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from txnsentry.operators import clustering, knn
from txnsentry.operators.cells import Cells, into_cells, past_every_cell


@pytest.fixture(scope="module")
def clustered():
    """Forty tight clusters, one vector held by a third of the rows, some far outliers and a scaled copy."""
    random = np.random.default_rng(5)
    centres = random.normal(size=(40, 8)) * 10
    rows = centres[random.integers(0, 40, 600)] + random.normal(size=(600, 8)) * 0.05
    return np.concatenate([rows, np.repeat(rows[:1], 300, axis=0), random.normal(size=(5, 8)) * 1000, rows[:1] * 2])


@pytest.fixture(scope="module")
def table(spark, clustered):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(clustered)], "vec_id long, embedding array<double>")


@pytest.mark.parametrize("metric,exclude_self", [("cosine", False), ("l2", True), ("l2", False)])
def test_pruned_search_equals_brute_force(table, clustered, metric, exclude_self):
    found = knn.knn_join(table, table, k=7, metric=metric, exclude_self=exclude_self, broadcast_limit_bytes=0,
                         cell_rows=30).toPandas()
    if metric == "cosine":
        unit = clustered / np.linalg.norm(clustered, axis=1)[:, None]
        apart = 1 - unit @ unit.T
    else:
        apart = ((clustered[:, None] - clustered[None]) ** 2).sum(axis=2)
    if exclude_self:
        np.fill_diagonal(apart, np.inf)
    assert len(found) == 7 * len(clustered)
    found = found.sort_values(["query_id", "rank"])
    assert np.allclose(found.distance.to_numpy().reshape(-1, 7), np.sort(apart, axis=1)[:, :7], atol=1e-9)
    assert np.allclose(found.distance, apart[found.query_id, found.neighbor_id], atol=1e-9)
    assert not found.duplicated(["query_id", "neighbor_id"]).any()


def test_most_cells_are_skipped(table, clustered):
    cells, members = into_cells(table.select("vec_id", F.col("embedding").alias("v")), "l2", cell_rows=20)
    visited = members.select(F.size(cells.within_reach(F.col("v"), F.lit(1.0))).alias("n")).agg(F.sum("n")).first()[0]
    assert visited < 0.2 * len(clustered) * (cells.counts > 0).sum()


def test_points_are_not_copied_to_the_cells_that_they_reach(table):
    rows = table.select(F.col("vec_id").alias("id"), F.col("embedding").alias("v"), F.lit(None).cast("double").alias("value"))
    streams = past_every_cell(rows, rows.withColumn("cell", (F.col("id") % 50).cast("int")))
    assert streams.count() == 2 * rows.count()


def test_groups_meet_only_cells_within_their_span(table):
    distinct = table.groupBy(F.col("embedding").alias("v")).agg(F.min("vec_id").alias("id"))
    cells, members = into_cells(distinct, "l2", cell_rows=5)
    rows = members.select("id", "v", F.lit(None).cast("double").alias("value"), "cell", (F.col("apart") + 1.0).alias("span"))
    n, moved = rows.count(), past_every_cell(rows, rows, 75, cells)
    groups = moved.select("group").distinct().count()
    assert groups > 6 and moved.where("turn < 0").count() == n
    assert moved.where("turn >= 0").count() < n * groups / 2


def test_vectors_are_prepared_once(spark, table):
    prepared = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(vec_id):
        prepared.add(1)
        return vec_id

    into_cells(table.select(counted("vec_id").alias("id"), F.col("embedding").alias("v")), "l2")
    assert prepared.value == table.count()


@pytest.mark.parametrize("scale", [1.0, 1e19, 1e-22])
def test_single_precision_loses_no_pair(scale):
    random = np.random.default_rng(8)
    queries = random.normal(size=(300, 16)) * scale
    others = np.concatenate([random.normal(size=(300, 16)) * scale, queries[:50] + 1e-3 * scale])
    apart = ((queries[:, None] - others[None]) ** 2).sum(axis=2)
    limit = np.sort(apart, axis=1)[:, 4]
    rows, cols = map(np.concatenate, zip(*knn.pairs_within(queries, others, limit)))
    assert set(zip(*np.nonzero(apart <= limit[:, None]))) <= set(zip(rows, cols))
    assert len(rows) < 6 * len(queries)


def test_many_centres_do_not_fill_the_memory():
    random = np.random.default_rng(6)
    cells, vectors = Cells(random.normal(size=(4096, 8)), "l2"), pd.Series(list(random.normal(size=(10_000, 8))))
    tracemalloc.start()
    homes = cells.homes(vectors)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(homes) == 10_000 and peak < 10_000 * 4096 * 8
    assert homes.cell[9_999] == ((cells.centres - vectors[9_999]) ** 2).sum(axis=1).argmin()


def test_small_tables(table):
    for n in (0, 1, 3):
        few = table.limit(n)
        assert knn.knn_join(few, few, k=5, broadcast_limit_bytes=0).count() == n * n
    assert knn.knn_join(table.limit(2), table.limit(0), k=5, broadcast_limit_bytes=0).count() == 0


def test_clusters_do_not_depend_on_the_cells(table, clustered):
    unit = clustered / np.linalg.norm(clustered, axis=1)[:, None]
    near = 1 - unit @ unit.T <= 0.01
    core = near.sum(axis=1) >= 5
    label = np.where(core, np.arange(len(near)), -1)
    for _ in range(len(near)):
        spread = np.where(near & core[None, :], label[None, :], len(near)).min(axis=1)
        after = np.where(core, spread, label)
        if (after == label).all():
            break
        label = after
    border = np.where(near & core[None, :], label[None, :], len(near)).min(axis=1)
    final = np.where(border < len(near), border, -1)
    numbers = {old: i for i, old in enumerate(sorted(set(final) - {-1}))} | {-1: -1}
    found = clustering.dbscan(table, eps=0.01, cell_rows=30, block_rows=50).toPandas().set_index("vec_id").cluster
    assert found.loc[range(len(near))].tolist() == [numbers[i] for i in final]


def test_core_vectors_leave_once_they_have_enough_neighbours():
    rows = 1.0 + np.random.default_rng(9).normal(size=(500, 8)) * 1e-3
    batch = pa.RecordBatch.from_pydict({
        "group": np.zeros(1000, np.int32), "cell": np.concatenate([np.full(500, -1), np.repeat(np.arange(10), 50)]).astype(np.int32),
        "id": np.tile(np.arange(500), 2), "v": pa.array(np.tile(rows, (2, 1)).tolist()), "value": np.ones(1000, np.int64)})
    cells = Cells(np.ones((10, 8)) / np.sqrt(8), "cosine", np.ones(10), np.full(10, 50))
    [counted] = clustering._degree_kernel(cells, 0.1, 5)([batch])
    assert set(counted.column("degree").to_pylist()) == {50}


def test_adjacency_is_that_of_double_precision():
    unit = knn.unit_rows(np.random.default_rng(10).normal(size=(400, 8)))
    alike = unit @ unit.T
    eps = 1 - np.sort(alike.ravel())[-9000] + 1e-9  # single precision cannot tell this pair from the limit
    rows, cols = map(np.concatenate, zip(*clustering._adjacent(unit, unit, np.arange(400), eps)))
    assert set(zip(rows, cols)) == set(zip(*np.nonzero(alike >= 1 - eps)))
