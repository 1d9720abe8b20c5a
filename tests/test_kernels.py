"""Small hand-built cases and brute-force checks of the core operators."""

import datetime as dt

import numpy as np

from txnsentry.functions import stats
from txnsentry.operators import clustering, knn, sampling


def _vectors(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows], "vec_id long, embedding array<float>")


def test_blocked_join_equals_broadcast_join(spark, sf001):
    vecs = spark.read.parquet(f"{sf001}/txn_vectors.parquet").where("size(embedding) = 32")
    from txnsentry.operators.scoring import l2_vectors
    vecs = l2_vectors(vecs)
    a = knn.knn_join(vecs, vecs, k=10, metric="l2")
    b = knn.knn_join(vecs, vecs, k=10, metric="l2", broadcast_limit_bytes=0, cell_rows=50)
    key = ["query_id", "rank"]
    ra = {(r["query_id"], r["rank"]): round(r["distance"], 9) for r in a.collect()}
    rb = {(r["query_id"], r["rank"]): round(r["distance"], 9) for r in b.collect()}
    assert ra == rb and len(ra) > 0, key


def test_copies_give_zero_distance_and_self_is_neighbour(spark):
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(11)]
    df = _vectors(spark, rows)
    out = knn.knn_join(df, df, k=10, metric="cosine").collect()
    assert len(out) == 110
    assert all(abs(r["distance"]) < 1e-12 for r in out)
    by_q = {}
    for r in out:
        by_q.setdefault(r["query_id"], []).append(r["neighbor_id"])
    assert by_q[0] == list(range(10))


def test_dbscan_small_case(spark):
    base = [1.0, 0.0, 0.0, 0.0]
    rows = [(i, base) for i in range(5)] + [(5, [0.0, 1.0, 0.0, 0.0]), (6, [0.0, 0.0, 1.0, 0.0])]
    df = _vectors(spark, rows)
    clusters = clustering.dbscan(df, eps=0.3, min_samples=5)
    got = {r["vec_id"]: r["cluster"] for r in clusters.collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: -1, 6: -1}
    scores = {r["vec_id"]: r for r in clustering.cluster_scores(df, clusters).collect()}
    assert scores[0]["cluster_size"] == 5 and abs(scores[0]["distance_to_centroid"]) < 1e-12
    assert scores[5]["cluster_size"] == 2 and scores[5]["anomaly_score_cluster"] == 1.0


def test_selected_percentiles_equal_exact(spark, monkeypatch):
    monkeypatch.setattr(stats, "APPROX_ACCURACY", 20)
    values = [float(x) for x in np.random.default_rng(1).normal(size=5001)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    exact = np.quantile(values, [0.5, 0.9, 0.99])
    got = stats.exact_percentiles(df, "x", [0.5, 0.9, 0.99])
    assert np.allclose(got, exact, rtol=0, atol=1e-12)


def test_sample_is_exact_and_partition_independent(spark, sf001):
    txns = spark.read.parquet(f"{sf001}/card_txns.parquet")
    a = sampling.sample_rows(txns, 1000, 42)
    b = sampling.sample_rows(txns.repartition(7), 1000, 42)
    ra, rb = sorted(map(repr, a.collect())), sorted(map(repr, b.collect()))
    assert len(ra) == 1000 and ra == rb
    assert a.exceptAll(txns).count() == 0
