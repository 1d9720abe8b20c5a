"""Neighbour jobs against their reference SQL at sf0.01."""

import pytest

from tests.oracle import assert_matches
from txnsentry.plans import neighbors as jobs

CASES = [
    (jobs.knn_join_cosine, jobs.COSINE_NEIGHBOURS_SQL),
    (jobs.knn_join_l2, jobs.L2_NEIGHBOURS_SQL),
    (jobs.knn_search, jobs.ONES_QUERY_SEARCH_SQL),
    (jobs.knn_anomaly_score, jobs.NEIGHBOUR_SCORES_SQL),
    (jobs.knn_similarity_score, jobs.NEIGHBOUR_SIMILARITY_SQL),
    (jobs.attach_scores, jobs.ATTACHED_SCORES_SQL),
    (jobs.filter_flagged, jobs.FLAGGED_TRANSACTIONS_SQL),
    (jobs.top_anomalous_transactions, jobs.TOP_ANOMALOUS_SQL),
    (jobs.l2_normalize, jobs.NORMALIZED_VECTORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_neighbour_job_matches_sql(spark, sf001, duck001, job, sql):
    assert_matches(job(spark, sf001), duck001, sql)
