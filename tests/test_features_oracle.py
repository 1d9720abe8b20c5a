"""Feature jobs against their reference SQL at sf0.01."""

import pytest

from tests.oracle import assert_matches
from txnsentry.plans import features as jobs

CASES = [
    (jobs.clean_text, jobs.CLEANED_DESCRIPTIONS_SQL),
    (jobs.calendar_features, jobs.CALENDAR_FEATURES_SQL),
    (jobs.time_since_previous, jobs.PREVIOUS_TRANSACTION_GAP_SQL),
    (jobs.customer_amount_stats, jobs.CUSTOMER_AMOUNT_STATS_SQL),
    (jobs.amount_zscore, jobs.AMOUNT_ZSCORE_SQL),
    (jobs.merchant_frequency, jobs.MERCHANT_FREQUENCY_SQL),
    (jobs.impute_median, jobs.MEDIAN_FILLED_AMOUNT_SQL),
    (jobs.impute_mode, jobs.MODE_FILLED_COLUMNS_SQL),
    (jobs.preprocess, jobs.FILLED_FEATURE_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feature_job_matches_sql(spark, sf001, duck001, job, sql):
    assert_matches(job(spark, sf001), duck001, sql)
