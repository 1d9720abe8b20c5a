"""Reports on merchants, alerts and the detector's threshold."""

import random

import pyarrow.parquet as pq
import pytest

from tests.oracle import assert_matches, duckdb_over
from txnsentry.plans import history


@pytest.mark.parametrize("job,sql", [(history.compromised_merchants, history.COMPROMISED_MERCHANTS_SQL),
                                     ])
def test_job_matches_sql(spark, sf001, duck001, job, sql):
    assert_matches(job(spark, sf001), duck001, sql)


def test_exposure_when_the_next_fraud_is_at_the_same_merchant(spark, tmp_path):
    draw = random.Random(6)
    rows = [(f"t{i}", draw.choice("ab"), draw.choice("xyz"), f"2025-0{draw.randint(1, 4)}-{draw.randint(10, 28)} 0{draw.randint(0, 2)}:00:00",
             draw.random() < 0.3) for i in range(150)]
    table = spark.createDataFrame(rows, "transaction_id string, customer_id string, merchant_id string, date string, is_fraud boolean")
    table = table.withColumn("date", table["date"].cast("timestamp_ntz"))
    pq.write_table(table.toArrow(), tmp_path / "card_txns.parquet")
    assert_matches(history.compromised_merchants(spark, str(tmp_path)), duckdb_over(str(tmp_path)), history.COMPROMISED_MERCHANTS_SQL)
