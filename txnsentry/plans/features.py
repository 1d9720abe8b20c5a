"""Feature jobs over the labelled transaction history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.functions import stats
from txnsentry.operators import features, sampling
from txnsentry.session import run_folder
from txnsentry.sources.tables import read_table, write_csv, write_parquet

SAMPLE_SIZE = 1000
SAMPLE_SEED = 42


def _txns(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "card_txns")


def clean_text(spark: SparkSession, base: str, stop_words=()) -> DataFrame:
    """Lower-case letter tokens of every description."""
    df = features.clean_text(_txns(spark, base), stop_words=stop_words)
    return df.select("transaction_id", "cleaned_description")


def calendar_features(spark: SparkSession, base: str) -> DataFrame:
    """Weekday, hour and weekend flag of each transaction."""
    df = features.calendar_features(_txns(spark, base))
    return df.select("transaction_id", "date", "day_of_week", "hour", "is_weekend")


def time_since_previous(spark: SparkSession, base: str) -> DataFrame:
    """Previous transaction time of the same customer and the gap in hours."""
    df = features.time_since_previous(
        _txns(spark, base).select("transaction_id", "customer_id", "date"))
    return df.select("transaction_id", "customer_id", "date", "prev_tx_time", "time_since_prev_tx")


def customer_amount_stats(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean and sample standard deviation of amounts per customer."""
    return features.customer_amount_stats(_txns(spark, base))


def amount_zscore(spark: SparkSession, base: str) -> DataFrame:
    """Each amount standardised against its customer."""
    df = features.amount_zscore(_txns(spark, base).select("transaction_id", "customer_id", "amount"))
    return df.select("transaction_id", "customer_id",
                     stats.nan_to_null("amount").alias("amount"), "amount_zscore")


def merchant_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Rows per (customer, merchant) pair."""
    return features.merchant_frequency(_txns(spark, base))


def impute_median(spark: SparkSession, base: str) -> DataFrame:
    """Missing amounts filled with the global median amount."""
    df = _txns(spark, base).select("transaction_id", "amount")
    return features.impute_median(df, ["amount"])


def impute_mode(spark: SparkSession, base: str) -> DataFrame:
    """Missing merchant, description and category filled with each column's mode."""
    df = _txns(spark, base).select("transaction_id", "merchant_id", "description", "category")
    return features.impute_mode(df, ["merchant_id", "description", "category"])


PREPROCESS_TYPES = {c: "double" for c in features.NUMERIC_FEATURES}


def preprocess(spark: SparkSession, base: str) -> DataFrame:
    """The full feature table, filled, written as CSV with a header."""
    df = features.preprocess(_txns(spark, base))
    df = df.select(*[F.col(c).cast(PREPROCESS_TYPES[c]).alias(c) if c in PREPROCESS_TYPES else F.col(c)
                     for c in df.columns]).persist()
    write_csv(df, f"{run_folder(spark, 'preprocess')}/features")
    return df


def sample_rows(spark: SparkSession, base: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly n rows of the history without replacement, repeatable for the seed."""
    return sampling.sample_rows(_txns(spark, base), n, seed)


def write_with_sample(spark: SparkSession, base: str, n: int = SAMPLE_SIZE,
                      seed: int = SAMPLE_SEED) -> DataFrame:
    """Write the whole history and a sample of it; return the written sample."""
    out = run_folder(spark, "write_with_sample")
    txns = _txns(spark, base)
    write_parquet(txns, f"{out}/transactions")
    write_parquet(sampling.sample_rows(spark.read.parquet(f"{out}/transactions"), n, seed), f"{out}/sample")
    return spark.read.parquet(f"{out}/sample")


# Reference SQL (DuckDB dialect) stating what each job returns, used by the tests.

CLEANED_DESCRIPTIONS_SQL = r"""
WITH s AS (
  SELECT transaction_id,
         trim(regexp_replace(lower(coalesce(description, '')), '[^a-z]+', ' ', 'g')) AS t
  FROM card_txns)
SELECT transaction_id,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(t,
    '\bcannot\b', 'can not', 'g'), '\bgimme\b', 'gim me', 'g'), '\bgonna\b', 'gon na', 'g'),
    '\bgotta\b', 'got ta', 'g'), '\blemme\b', 'lem me', 'g'), '\bwanna\b', 'wan na', 'g')
  AS cleaned_description
FROM s
"""

CALENDAR_FEATURES_SQL = """
SELECT transaction_id, date,
       CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
       CAST(hour(date) AS INTEGER) AS hour,
       CASE WHEN date IS NULL THEN NULL WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM card_txns
"""

PREVIOUS_TRANSACTION_GAP_SQL = """
WITH d AS (
  SELECT transaction_id, customer_id, date,
         lag(date) OVER (PARTITION BY customer_id ORDER BY date, transaction_id) AS prev_tx_time
  FROM card_txns WHERE date IS NOT NULL)
SELECT transaction_id, customer_id, date, prev_tx_time,
       (epoch_us(date) - epoch_us(prev_tx_time)) / 3.6e9 AS time_since_prev_tx
FROM d
UNION ALL
SELECT transaction_id, customer_id, date, NULL, NULL FROM card_txns WHERE date IS NULL
"""

CUSTOMER_AMOUNT_STATS_SQL = """
WITH a AS (SELECT customer_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount FROM card_txns)
SELECT customer_id, count(amount) AS n_amounts, avg(amount) AS customer_avg_amount,
       stddev_samp(amount) AS customer_std_amount
FROM a GROUP BY customer_id
"""

AMOUNT_ZSCORE_SQL = """
WITH a AS (SELECT transaction_id, customer_id,
                  CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount FROM card_txns),
s AS (SELECT customer_id, avg(amount) AS m, stddev_samp(amount) AS sd FROM a GROUP BY customer_id)
SELECT a.transaction_id, a.customer_id, a.amount,
       (a.amount - s.m) / CASE WHEN s.sd = 0 THEN 1 ELSE s.sd END AS amount_zscore
FROM a JOIN s USING (customer_id)
"""

MERCHANT_FREQUENCY_SQL = """
SELECT customer_id, merchant_id, count(*) AS merchant_frequency
FROM card_txns WHERE merchant_id IS NOT NULL GROUP BY customer_id, merchant_id
"""

MEDIAN_FILLED_AMOUNT_SQL = """
WITH m AS (SELECT median(amount) AS med FROM card_txns WHERE NOT isnan(amount))
SELECT transaction_id,
       CASE WHEN amount IS NULL OR isnan(amount) THEN (SELECT med FROM m) ELSE amount END AS amount
FROM card_txns
"""

MODE_FILLED_COLUMNS_SQL = """
WITH mm AS (SELECT merchant_id AS v FROM card_txns WHERE merchant_id IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
md AS (SELECT description AS v FROM card_txns WHERE description IS NOT NULL
       GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
mc AS (SELECT category AS v FROM card_txns WHERE category IS NOT NULL
       GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1)
SELECT transaction_id,
       coalesce(merchant_id, (SELECT v FROM mm)) AS merchant_id,
       coalesce(description, (SELECT v FROM md)) AS description,
       coalesce(category, (SELECT v FROM mc)) AS category
FROM card_txns
"""

FILLED_FEATURE_TABLE_SQL = r"""
WITH base AS (
  SELECT *, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt,
         row_number() OVER () AS rid FROM card_txns),
stats AS (
  SELECT customer_id, avg(amt) AS m, stddev_samp(amt) AS sd FROM base GROUP BY customer_id),
freq AS (
  SELECT customer_id, merchant_id, count(*) AS f FROM base WHERE merchant_id IS NOT NULL
  GROUP BY customer_id, merchant_id),
prev AS (
  SELECT rid, lag(date) OVER (PARTITION BY customer_id ORDER BY date, transaction_id) AS p
  FROM base WHERE date IS NOT NULL),
feat AS (
  SELECT b.transaction_id, b.customer_id, b.merchant_id, b.date, b.amt AS amount, b.description, b.category,
         b.is_fraud, b.received_at,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           trim(regexp_replace(lower(coalesce(b.description, '')), '[^a-z]+', ' ', 'g')),
           '\bcannot\b', 'can not', 'g'), '\bgimme\b', 'gim me', 'g'), '\bgonna\b', 'gon na', 'g'),
           '\bgotta\b', 'got ta', 'g'), '\blemme\b', 'lem me', 'g'), '\bwanna\b', 'wan na', 'g')
           AS cleaned_description,
         CAST(isodow(b.date) - 1 AS DOUBLE) AS day_of_week, CAST(hour(b.date) AS DOUBLE) AS hour,
         CASE WHEN b.date IS NULL THEN NULL WHEN isodow(b.date) >= 6 THEN 1.0 ELSE 0.0 END AS is_weekend,
         b.rid
  FROM base b),
joined AS (
  SELECT f.*, s.m AS customer_avg_amount, s.sd AS customer_std_amount,
         (f.amount - s.m) / CASE WHEN s.sd = 0 THEN 1 ELSE s.sd END AS amount_zscore,
         CAST(q.f AS DOUBLE) AS merchant_frequency
  FROM feat f LEFT JOIN stats s USING (customer_id)
  LEFT JOIN freq q ON q.customer_id = f.customer_id AND q.merchant_id = f.merchant_id),
withgap AS (
  SELECT j.*, g.p AS prev_tx_time,
         (epoch_us(j.date) - epoch_us(g.p)) / 3.6e9 AS time_since_prev_tx
  FROM joined j LEFT JOIN prev g USING (rid)),
med AS (
  SELECT median(amount) AS amount, median(day_of_week) AS day_of_week, median(hour) AS hour,
         median(is_weekend) AS is_weekend, median(time_since_prev_tx) AS time_since_prev_tx,
         median(customer_avg_amount) AS customer_avg_amount, median(customer_std_amount) AS customer_std_amount,
         median(amount_zscore) AS amount_zscore, median(merchant_frequency) AS merchant_frequency
  FROM withgap),
mode_of AS (
  SELECT
    (SELECT customer_id FROM base WHERE customer_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS cu,
    (SELECT merchant_id FROM base WHERE merchant_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS me,
    (SELECT description FROM base WHERE description IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS de,
    (SELECT category FROM base WHERE category IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS ca)
SELECT w.transaction_id, coalesce(w.customer_id, mo.cu) AS customer_id, coalesce(w.merchant_id, mo.me) AS merchant_id,
       w.date, coalesce(w.amount, md.amount) AS amount, coalesce(w.description, mo.de) AS description,
       coalesce(w.category, mo.ca) AS category, w.is_fraud, w.received_at, w.cleaned_description,
       coalesce(w.day_of_week, md.day_of_week) AS day_of_week, coalesce(w.hour, md.hour) AS hour,
       coalesce(w.is_weekend, md.is_weekend) AS is_weekend, w.prev_tx_time,
       coalesce(w.time_since_prev_tx, md.time_since_prev_tx) AS time_since_prev_tx,
       coalesce(w.customer_avg_amount, md.customer_avg_amount) AS customer_avg_amount,
       coalesce(w.customer_std_amount, md.customer_std_amount) AS customer_std_amount,
       coalesce(w.amount_zscore, md.amount_zscore) AS amount_zscore,
       coalesce(w.merchant_frequency, md.merchant_frequency) AS merchant_frequency
FROM withgap w, med md, mode_of mo
"""
