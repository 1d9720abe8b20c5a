"""Density clustering (DBSCAN by cosine distance) and cluster-based scores.

The ε-neighbourhood is never materialised as a pair table. Vectors are grouped
into cells of nearby ones; all cells stream past a few large groups of vectors,
and a vector is compared with the cells that may hold another within ε. That
happens three times:

1. degree pass: per vector, the vectors within ε (self included) are counted
   up to ``min_samples``, which make it a core vector;
2. forest pass: each group of cores is joined as far as the cores that
   stream past connect it, and every one of these is linked to the group once,
   so a dense clump costs a handful of edges instead of all its pairs;
3. the forests are joined into components with large-star / small-star
   rounds (Kiveris et al., 2014), stored each round;
4. border pass: each non-core vector takes the smallest component label
   among its adjacent cores.

Clusters are numbered 0, 1, ... by their smallest core id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnsentry.functions.vectors import cosine_distance
from txnsentry.operators.cells import BLOCK_ROWS, CELL_ROWS, Cells, groups_and_cells, into_cells, past_every_cell
from txnsentry.operators.knn import tiles_below, unit_rows
from txnsentry.session import stored


def _adjacent(Q: np.ndarray, C: np.ndarray, some: np.ndarray, eps: float):
    """Pairs of ``some`` rows of ``Q`` and of all rows of ``C`` within ``eps``, a tile at a time; rows have length 1.

    Single-precision products tell most pairs apart; those too near to ``eps`` for them are computed again in double.
    """
    doubt, least = 8 * (Q.shape[1] + 6) * 2.0 ** -24, 1.0 - eps
    left = np.column_stack([-Q[some], np.full(len(some), least - doubt)]).astype(np.float32)
    right = np.column_stack([C, np.ones(len(C))]).astype(np.float32).T
    for row, col, short in tiles_below(left, right):
        near = short <= -2 * doubt
        again = np.flatnonzero(~near)
        near[again] = (Q[some[row[again]]] * C[col[again]]).sum(axis=1) >= least
        yield some[row[near]], col[near]


def _degree_kernel(cells: Cells, eps: float, enough: int):
    """Counts the vectors within ``eps`` of each one, which leaves once it has ``enough`` of them."""
    def run(batches):
        for ids, Q, own, hosts in groups_and_cells(batches):
            Q, degree = unit_rows(Q), np.where(own >= enough, own, 0).astype(np.float64)
            for cell, _, C, copies in hosts:
                near = cells.reached_from(Q, cell, math.sqrt(2 * eps))
                for row, col in _adjacent(Q, unit_rows(C), near[degree[near] < enough], eps):
                    np.add.at(degree, row, copies[col])
            yield pa.RecordBatch.from_pydict({"id": ids, "degree": degree.astype(np.int64)})
    return run


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots after the trees of ``a[i]`` and ``b[i]`` are joined for every ``i``; a root is the smallest node of its tree."""
    while True:
        differ = root[a] != root[b]
        if not differ.any():
            return root
        a, b = root[a[differ]], root[b[differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def _forest_kernel(cells: Cells, eps: float):
    def run(batches):
        for ids, Q, _, hosts in groups_and_cells(batches):
            Q, root = unit_rows(Q), np.arange(len(ids))
            for cell, cids, C, _ in hosts:
                beside = np.full(len(cids), -1)
                for row, col in _adjacent(Q, unit_rows(C), cells.reached_from(Q, cell, math.sqrt(2 * eps)), eps):
                    fresh = beside[col] < 0
                    beside[col[fresh]] = row[fresh]
                    root = _join(root, row, beside[col])
                met = beside >= 0
                yield pa.RecordBatch.from_pydict({"src": cids[met], "dst": ids[root[beside[met]]]})
            yield pa.RecordBatch.from_pydict({"src": ids, "dst": ids[root]})
    return run


def _border_kernel(cells: Cells, eps: float):
    none = np.iinfo(np.int64).max

    def run(batches):
        for ids, Q, _, hosts in groups_and_cells(batches):
            Q, best = unit_rows(Q), np.full(len(ids), none)
            for cell, _, C, labels in hosts:
                for row, col in _adjacent(Q, unit_rows(C), cells.reached_from(Q, cell, math.sqrt(2 * eps)), eps):
                    np.minimum.at(best, row, labels[col])
            yield pa.RecordBatch.from_pydict({"id": ids[best < none], "label": best[best < none]})
    return run


def connected_components(edges: DataFrame) -> DataFrame:
    """Minimum-id label of every node that appears in ``(src, dst)`` edges.

    Alternates large-star and small-star rounds until the edge set stops
    changing; each round's edges are stored to cut the lineage.
    """
    e = (edges.where(F.col("src") != F.col("dst"))
         .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())
    e = stored(e, "component-edges")
    while True:
        both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        m = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
        large = (both.join(m, "src").where(F.col("dst") > F.col("src"))
                 .select(F.col("dst").alias("src"), F.col("m").alias("dst")))
        large = large.where(F.col("src") != F.col("dst")).distinct()
        lb = large.unionByName(large.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        lower = lb.where(F.col("dst") < F.col("src"))
        m2 = lower.groupBy("src").agg(F.min("dst").alias("m"))
        small = (lower.join(m2, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
                 .unionByName(m2.select("src", F.col("m").alias("dst"))))
        small = (small.where(F.col("src") != F.col("dst"))
                 .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
        small = stored(small.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")), "component-edges")
        same = small.count() == e.count() and small.join(e, ["src", "dst"], "left_anti").isEmpty()  # both hold an edge once
        e = small
        if same:
            both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            return both.groupBy(F.col("src").alias("node")).agg(
                F.least(F.min("dst"), F.col("src")).alias("label"))


def ordered_index(values: DataFrame, col: str, n_buckets: int = 64) -> DataFrame:
    """0-based position of each distinct value of ``col`` in ascending order.

    Avoids one global window: values are cut into ranges at sketch
    quantiles, ranges get offsets from a table of ``n_buckets`` counts, and
    positions are numbered within each range.
    """
    d = values.select(col).distinct()
    cuts = d.agg(F.percentile_approx(col, [i / n_buckets for i in range(1, n_buckets)], 1000)).first()[0]
    cuts = sorted(set(cuts or []))
    bucket = F.lit(0)
    for c in cuts:
        bucket = bucket + (F.col(col) > F.lit(c)).cast("int")
    d = d.withColumn("_b", bucket)
    counts = d.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    # A window over at most n_buckets rows of range counts.
    offsets = counts.select("_b", F.coalesce(F.sum("_n").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_o"))
    w = Window.partitionBy("_b").orderBy(col)
    return (d.join(F.broadcast(offsets), "_b")
            .select(col, (F.col("_o") + F.row_number().over(w) - 1).alias("index")))


def dbscan(vectors: DataFrame, eps: float = 0.3, min_samples: int = 5, id_col: str = "vec_id",
           vec_col: str = "embedding", cell_rows: int = CELL_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(vec_id, cluster)`` for every vector; noise is -1. Ids are unique.

    Equal vectors take part once, counted as often as they occur.
    """
    spark = vectors.sparkSession
    v = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).alias("v"))
    distinct = v.groupBy("v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    cells, points = into_cells(distinct, "cosine", cell_rows)
    if not cells.counts.any():
        return spark.createDataFrame([], f"{id_col} long, cluster int")

    def rows(some: DataFrame, value: str) -> DataFrame:
        span = F.col("apart") + F.lit(math.sqrt(2 * eps))
        return some.select("id", "v", F.col(value).cast("long").alias("value"), "cell", span.alias("span"))

    every = rows(points, "copies")
    degree = past_every_cell(every, every, block_rows, cells, shared=True) \
        .mapInArrow(_degree_kernel(cells, eps, min_samples), "id long, degree long").groupBy("id").agg(F.sum("degree").alias("degree"))
    flagged = stored(points.join(degree, "id", "left").withColumn(
        "core", F.coalesce(F.col("degree"), F.lit(0)) >= F.lit(min_samples)).drop("degree"), "core-vectors")
    cores = rows(flagged.where("core"), "copies")
    comp = connected_components(past_every_cell(cores, cores, block_rows, cells, shared=True).mapInArrow(
        _forest_kernel(cells, eps), "src long, dst long"))
    core_labels = cores.select("id").join(comp.withColumnRenamed("node", "id"), "id", "left") \
        .select("id", F.coalesce("label", "id").alias("label"))
    labelled = stored(flagged.join(core_labels, "id", "left")
                      .select("id", "v", "cell", "apart", "core", F.coalesce("label", F.lit(-1)).alias("label")), "labelled-vectors")
    border = past_every_cell(rows(labelled.where(~F.col("core")), "label"), rows(labelled.where("core"), "label"), block_rows, cells, shared=True) \
        .mapInArrow(_border_kernel(cells, eps), "id long, label long").groupBy("id").agg(F.min("label").alias("blabel"))
    final = labelled.join(border, "id", "left").select(
        "v", F.when(F.col("core"), F.col("label")).otherwise(F.col("blabel")).alias("label"))
    index = ordered_index(final.where(F.col("label").isNotNull()), "label")
    clusters = final.join(index, "label", "left").select("v", F.coalesce("index", F.lit(-1)).cast("int").alias("cluster"))
    return v.join(clusters, "v").select(F.col("id").alias(id_col), "cluster")


def cluster_scores(vectors: DataFrame, clusters: DataFrame, threshold: float = 0.35, id_col: str = "vec_id",
                   vec_col: str = "embedding", broadcast_limit: int = 100_000) -> DataFrame:
    """Cluster size, cosine distance to the cluster centroid, flag and capped score.

    Noise rows take the number of noise rows as their size, distance 1.0 and
    the flag. Centroids are element-wise means of raw vectors, computed as a
    grouped aggregate per (cluster, position).
    """
    rows = vectors.select(id_col, vec_col).join(clusters, id_col)
    sizes = rows.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    members = rows.where(F.col("cluster") >= 0)
    per_pos = (members.select("cluster", F.posexplode(vec_col).alias("pos", "x"))
               .groupBy("cluster", "pos").agg(F.avg(F.col("x").cast("double")).alias("m")))
    centroids = per_pos.groupBy("cluster").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "m"))), lambda s: s["m"]).alias("centroid"))
    n_clusters = sizes.count()
    if n_clusters <= broadcast_limit:
        centroids = F.broadcast(centroids)
    joined = rows.join(sizes, "cluster").join(centroids, "cluster", "left")
    dist = F.when(F.col("cluster") == -1, F.lit(1.0)).otherwise(
        cosine_distance(F.transform(vec_col, lambda x: x.cast("double")), F.col("centroid")))
    return joined.select(
        id_col, "cluster", F.col("cluster_size").cast("long").alias("cluster_size"),
        dist.alias("distance_to_centroid"),
        (F.col("cluster") == -1).alias("is_anomalous_cluster"),
        F.when(dist.isNotNull(), F.least(F.lit(1.0), dist / F.lit(threshold))).alias("anomaly_score_cluster"))


def combine_scores(knn_scores: DataFrame, cluster_scores_df: DataFrame, id_col: str = "vec_id") -> DataFrame:
    """Mean of the two scores (null if either is) and OR of the two flags."""
    c = cluster_scores_df.select(id_col, "anomaly_score_cluster", "is_anomalous_cluster")
    k = knn_scores.select(id_col, "anomaly_score", "is_anomalous")
    j = k.join(c, id_col, "full")
    return j.select(
        id_col, "anomaly_score", "is_anomalous", "anomaly_score_cluster", "is_anomalous_cluster",
        ((F.col("anomaly_score") + F.col("anomaly_score_cluster")) / 2).alias("combined_anomaly_score"),
        (F.coalesce("is_anomalous", F.lit(False)) | F.coalesce("is_anomalous_cluster", F.lit(False)))
        .alias("combined_is_anomalous"))
