"""Data-quality jobs over the raw feed and the stored vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.operators import quality
from txnsentry.operators.quality import Rule
from txnsentry.session import run_folder
from txnsentry.sources.tables import read_table, read_transactions, write_csv, write_json


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "txn_feed")


def _single_rule(spark, base, rule: Rule, extra=None) -> DataFrame:
    feed = _feed(spark, base)
    if rule.rule_type == "unique":
        return quality.unique_failures(feed.select("transaction_id", "received_at"), rule.field)
    bad = feed.where(quality.failure_expr(feed, rule))
    return bad.select("transaction_id", "received_at", *(extra or []))


def rule_not_null(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows without a description."""
    return _single_rule(spark, base, Rule("description", "not_null"))


def rule_unique(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows whose id already arrived earlier."""
    return _single_rule(spark, base, Rule("transaction_id", "unique"))


def rule_range(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows whose amount is not a plain number in [0, 1,000,000]."""
    return _single_rule(spark, base, Rule("amount", "range", {"min": "0", "max": "1000000"}), ["amount"])


def rule_string_length(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows whose description has fewer than 5 or more than 1,000 characters."""
    rule = Rule("description", "string_length", {"min": "5", "max": "1000"})
    return _single_rule(spark, base, rule, [F.length("description").cast("int").alias("description_length")])


def rule_datetime(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows whose date text is not exactly 'yyyy-MM-dd HH:mm:ss'."""
    rule = Rule("date", "datetime", {"format": "%Y-%m-%d %H:%M:%S"})
    return _single_rule(spark, base, rule, ["date"])


def _stored_rules(spark: SparkSession, base: str) -> list[Rule]:
    return quality.rules_from_table(read_table(spark, base, "validation_rules"))


def validate(spark: SparkSession, base: str) -> DataFrame:
    """Every violation of the stored rule set by the feed."""
    return quality.violations(_feed(spark, base), _stored_rules(spark, base))


def validate_csv_history(spark: SparkSession, base: str) -> DataFrame:
    """Save the transaction history as CSV, check what is read back with the default rules, and report each rule.

    The rules are saved as a JSON file first and loaded from it; the report is written as JSON.
    """
    out = run_folder(spark, "validate_csv_history")
    write_csv(read_table(spark, base, "card_txns"), f"{out}/transactions")
    quality.save_rules(spark, quality.DEFAULT_RULES, f"{out}/rules")
    rules = quality.load_rules(spark, f"{out}/rules")
    history = read_transactions(spark, f"{out}/transactions", fmt="csv")
    write_json(quality.rule_outcomes(quality.violations(history, rules), rules), f"{out}/report")
    return spark.read.schema("field string, rule_type string, failures long, is_valid boolean").json(f"{out}/report")


def validation_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-rule summary of the rule run, written as JSON."""
    rules = _stored_rules(spark, base)
    viol = quality.violations(_feed(spark, base), rules)
    report = quality.validation_report(viol, rules).persist()
    write_json(report, f"{run_folder(spark, 'validation_report')}/report")
    return report


def embedding_profile(spark: SparkSession, base: str) -> DataFrame:
    """Counts, lengths, NaN/infinity presence and element statistics of the vectors."""
    return quality.embedding_profile(read_table(spark, base, "txn_vectors"))


def embedding_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """All-zero, distinct and repeated vector counts."""
    return quality.embedding_duplicates(read_table(spark, base, "txn_vectors"))


# Reference SQL (DuckDB dialect) stating what each job returns, used by the tests.

MISSING_DESCRIPTION_SQL = """
SELECT transaction_id, received_at FROM txn_feed WHERE description IS NULL
"""

REPEATED_ID_SQL = """
SELECT transaction_id, received_at FROM (
  SELECT transaction_id, received_at,
         row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) AS rn
  FROM txn_feed) WHERE rn > 1
"""

AMOUNT_OUT_OF_RANGE_SQL = r"""
SELECT transaction_id, received_at, amount FROM txn_feed
WHERE amount IS NOT NULL AND NOT (
  regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]+)?')
  AND TRY_CAST(trim(amount) AS DOUBLE) BETWEEN 0 AND 1000000)
"""

HISTORY_RULES_SQL = """
WITH failures AS (
  SELECT 'transaction_id' AS field, 'not_null' AS rule_type, count(*) FILTER (transaction_id IS NULL) AS failures FROM card_txns
  UNION ALL SELECT 'transaction_id', 'unique', count(*) - count(DISTINCT transaction_id)
                   - CAST(bool_or(transaction_id IS NULL) AS INTEGER) FROM card_txns
  UNION ALL SELECT 'amount', 'range', count(*) FILTER (NOT isnan(amount) AND (amount < 0 OR amount > 1000000)) FROM card_txns
  UNION ALL SELECT 'description', 'not_null', count(*) FILTER (description IS NULL) FROM card_txns
  UNION ALL SELECT 'description', 'string_length',
                   count(*) FILTER (length(description) < 5 OR length(description) > 1000) FROM card_txns
  UNION ALL SELECT 'timestamp', 'datetime', 1)
SELECT *, failures = 0 AS is_valid FROM failures
"""

DESCRIPTION_LENGTH_SQL = """
SELECT transaction_id, received_at, CAST(length(description) AS INTEGER) AS description_length
FROM txn_feed WHERE length(description) < 5 OR length(description) > 1000
"""

UNPARSABLE_DATE_SQL = """
SELECT transaction_id, received_at, date FROM txn_feed
WHERE date IS NULL OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
   OR try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NULL
"""

VECTOR_PROFILE_SQL = """
WITH v AS (SELECT embedding FROM txn_vectors),
e AS (SELECT CAST(unnest(embedding) AS DOUBLE) AS x FROM v WHERE embedding IS NOT NULL),
f AS (SELECT x FROM e WHERE NOT isnan(x) AND NOT isinf(x))
SELECT (SELECT count(*) FROM v) AS n_rows,
       (SELECT count(embedding) FROM v) AS n_vectors,
       (SELECT CAST(min(len(embedding)) AS INTEGER) FROM v WHERE embedding IS NOT NULL) AS min_dim,
       (SELECT CAST(max(len(embedding)) AS INTEGER) FROM v WHERE embedding IS NOT NULL) AS max_dim,
       (SELECT bool_or(isnan(x)) FROM e) AS has_nan,
       (SELECT bool_or(isinf(x)) FROM e) AS has_inf,
       (SELECT min(x) FROM f) AS min_value, (SELECT max(x) FROM f) AS max_value,
       (SELECT avg(x) FROM f) AS mean_value, (SELECT stddev_pop(x) FROM f) AS std_value
"""

VECTOR_DUPLICATES_SQL = """
WITH c AS (SELECT list_transform(embedding, lambda x: x + 0.0) AS e FROM txn_vectors
           WHERE embedding IS NOT NULL
             AND NOT coalesce(list_bool_or(list_transform(embedding, lambda x: isnan(x))), false))
SELECT count(*) AS n_checked,
       count(*) FILTER (WHERE coalesce(list_bool_and(list_transform(e, lambda x: x = 0)), true)) AS n_zero,
       (SELECT count(*) FROM (SELECT DISTINCT e FROM c)) AS n_distinct,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT e FROM c)) AS n_repeated
FROM c
"""


def ingest_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Typed table of the latest valid version of each feed transaction.

    The feed is read with its fixed schema, every invalid row is written to a
    quarantine table with the names of its failed checks, and the typed
    table is written; the same input always gives the same table.
    """
    from txnsentry.operators import ingest
    from txnsentry.sources.tables import read_feed, table_path

    out = run_folder(spark, "ingest_transactions")
    checked = ingest.check_feed(read_feed(spark, table_path(base, "txn_feed"))).persist()
    ingest.quarantined_rows(checked).write.parquet(f"{out}/quarantine")
    ingest.latest_by_key(ingest.typed_rows(checked)).write.parquet(f"{out}/transactions")
    checked.unpersist()
    return spark.read.parquet(f"{out}/transactions")
