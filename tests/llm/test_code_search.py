"""Vector search against brute force, with vectors that cannot be compared."""

import numpy as np
from pyspark.sql import functions as F

from txnsentry.llm import code_search


def test_recall_scores_and_odd_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 16))
    vectors[700:720] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0])]
    table = code_search.usable(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    assert table.count() == 1500
    found = code_search.search(table, table.where(F.col("id") % 50 == 0)).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = (vectors * vectors[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:20]
        hits += len(set(best) & set(own.vec_id))
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21)) and np.allclose(own.score, scores[own.vec_id])
        assert own.score.is_monotonic_decreasing
    assert hits >= 0.9 * 20 * 30
    assert code_search.search(table.limit(0), table.limit(0)).count() == 0
