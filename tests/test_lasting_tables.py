"""Tables that outlive a run, and text files that keep every value."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.oracle import assert_matches
from txnsentry.operators import quality
from txnsentry.plans import quality as quality_jobs
from txnsentry.sources.tables import TRANSACTION_SCHEMA, read_csv, read_transactions, write_csv


def files_in(folder):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns
            for at, _, names in os.walk(folder) for name in names if "_SUCCESS" not in name}


def test_csv_keeps_every_value(spark, sf001, tmp_path):
    texts = [None, "", " ", "  a\t", 'say "x", then', "\n", "a\r\nb", "\\", "\\n", "\\N", "\\s\\", "\\\n", "null", "é日 ", "#x", '"', '""']
    at = dt.datetime(2025, 1, 2, 3, 4, 5, 678901)
    rows = [(t, t, t, None if i % 5 == 0 else at, [None, float("nan"), 0.1, -1e300, float("inf")][i % 5], t, t,
             [None, True, False][i % 3], at) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, TRANSACTION_SCHEMA)
    write_csv(table, str(tmp_path / "t"))
    found = read_transactions(spark, str(tmp_path / "t"), fmt="csv").collect()
    assert sorted(map(repr, found)) == sorted(map(repr, table.collect()))
    one = table.select("description")
    write_csv(one, str(tmp_path / "one"))
    assert sorted(map(repr, read_csv(spark, str(tmp_path / "one"), one.schema).collect())) == sorted(map(repr, one.collect()))
    stored = spark.read.parquet(f"{sf001}/card_txns.parquet")
    write_csv(stored, str(tmp_path / "all"))
    columns = [F.coalesce(F.xxhash64(F.struct(c)), F.lit(0)) for c in stored.columns]
    digest = F.sum(F.xxhash64(*columns, *[F.col(c).isNull() for c in stored.columns]).cast("decimal(38,0)"))
    again = read_transactions(spark, str(tmp_path / "all"), fmt="csv")
    assert again.agg(digest).first() == stored.select(again.columns).agg(digest).first()


def test_rules_come_back_from_their_file(spark, tmp_path):
    quality.save_rules(spark, quality.DEFAULT_RULES, str(tmp_path / "rules"))
    loaded = quality.load_rules(spark, str(tmp_path / "rules"))
    assert len(loaded) == 6 and all(rule in loaded for rule in quality.DEFAULT_RULES)


def test_history_report_matches_sql(spark, sf001, duck001):
    assert_matches(quality_jobs.validate_csv_history(spark, sf001), duck001, quality_jobs.HISTORY_RULES_SQL)
