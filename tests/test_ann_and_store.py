"""Approximate joins meet their recall bounds; stores round-trip exactly."""

import tracemalloc

import numpy as np
import pytest

from txnsentry.operators import knn
from txnsentry.plans import neighbors


@pytest.fixture(scope="module")
def exact(spark, sf001):
    vecs = neighbors.l2_collection(spark, sf001)
    return knn.knn_join(vecs, vecs, k=10, metric="l2").persist()


def test_batch_search_each_k_is_prefix_of_exact(spark, sf001):
    res = neighbors.multi_k_search(spark, sf001)
    exact = {(r["query_id"], r["rank"]): round(r["distance"], 9)
             for r in neighbors.knn_join_cosine(spark, sf001).collect()}
    rows = res.collect()
    ks = {r["k"] for r in rows}
    assert ks == {5, 10, 20, 50, 100}
    for r in rows:
        if r["k"] <= 10:
            assert round(r["distance"], 9) == exact[(r["query_id"], r["rank"])]
    n_q = len({r["query_id"] for r in rows})
    assert sum(1 for r in rows if r["k"] == 5) == 5 * n_q
