"""Quality jobs against their reference SQL at sf0.01."""

import pytest

from tests.oracle import assert_matches
from txnsentry.plans import quality as jobs

CASES = [
    (jobs.rule_not_null, jobs.MISSING_DESCRIPTION_SQL),
    (jobs.rule_unique, jobs.REPEATED_ID_SQL),
    (jobs.rule_range, jobs.AMOUNT_OUT_OF_RANGE_SQL),
    (jobs.rule_string_length, jobs.DESCRIPTION_LENGTH_SQL),
    (jobs.rule_datetime, jobs.UNPARSABLE_DATE_SQL),
    (jobs.embedding_profile, jobs.VECTOR_PROFILE_SQL),
    (jobs.embedding_duplicates, jobs.VECTOR_DUPLICATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_job_matches_sql(spark, sf001, duck001, job, sql):
    assert_matches(job(spark, sf001), duck001, sql)


def test_validation_report_counts_agree_with_violations(spark, sf001):
    viol = jobs.validate(spark, sf001)
    report = jobs.validation_report(spark, sf001)
    counts = {(r["field"], r["rule_type"], r["params"]): r["n"]
              for r in viol.groupBy("field", "rule_type", "params").count().withColumnRenamed("count", "n").collect()}
    rows = report.collect()
    assert len(rows) == 12
    for r in rows:
        key = (r["field"], r["rule_type"], r["params"])
        assert r["failures"] == counts.get(key, 0)
        assert r["is_valid"] == (r["failures"] == 0)
        assert len(r["first_failures"]) == min(10, r["failures"])
    missing = [r for r in rows if r["field"] == "timestamp"]
    assert missing[0]["failures"] == 1 and missing[0]["first_failures"] == [None]
