"""Jobs over the stored vector collection: exact search and neighbour scores.

Each job takes a session and the folder holding the stored tables and
returns a DataFrame.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.functions.vectors import normalized, usable_for_l2
from txnsentry.operators import knn, scoring
from txnsentry.session import run_folder
from txnsentry.sources.tables import read_table

K = 10
DISTANCE_THRESHOLD = 0.35
SIMILARITY_THRESHOLD = 0.95
SEARCH_KS = (5, 10, 20, 50, 100)


def cosine_collection(spark: SparkSession, base: str) -> DataFrame:
    return scoring.cosine_vectors(read_table(spark, base, "txn_vectors"))


def l2_collection(spark: SparkSession, base: str) -> DataFrame:
    return scoring.l2_vectors(read_table(spark, base, "txn_vectors"))


def knn_join_cosine(spark: SparkSession, base: str) -> DataFrame:
    """Exact 10 nearest neighbours by cosine distance, self included."""
    vecs = cosine_collection(spark, base)
    return knn.knn_join(vecs, vecs, k=K, metric="cosine")


def knn_join_l2(spark: SparkSession, base: str) -> DataFrame:
    """Exact 10 nearest neighbours by squared Euclidean distance on raw vectors."""
    vecs = l2_collection(spark, base)
    return knn.knn_join(vecs, vecs, k=K, metric="l2")


def knn_search(spark: SparkSession, base: str, query: list[float] | None = None) -> DataFrame:
    """Top 10 by cosine for one query vector (all ones unless given)."""
    query = query if query is not None else [1.0] * 32
    return knn.knn_search(spark, cosine_collection(spark, base), query, k=K)


def knn_anomaly_score(spark: SparkSession, base: str) -> DataFrame:
    """Mean cosine distance to the 10 nearest neighbours, flagged above 0.35."""
    vecs = cosine_collection(spark, base)
    nbrs = knn.knn_join(vecs, vecs, k=K, metric="cosine")
    return scoring.knn_anomaly_scores(nbrs, vecs, threshold=DISTANCE_THRESHOLD)


def knn_similarity_score(spark: SparkSession, base: str) -> DataFrame:
    """Mean cosine similarity to the 10 nearest neighbours, flagged above 0.95."""
    vecs = cosine_collection(spark, base)
    nbrs = knn.knn_join(vecs, vecs, k=K, metric="cosine")
    return scoring.knn_similarity_scores(nbrs, vecs, threshold=SIMILARITY_THRESHOLD)


def l2_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Unit-length vectors for cosine search; zero vectors stay zero."""
    vecs = read_table(spark, base, "txn_vectors").where(usable_for_l2("embedding"))
    return vecs.select("vec_id", normalized("embedding").alias("embedding"))


def attach_scores(spark: SparkSession, base: str) -> DataFrame:
    """Neighbour scores joined back onto the transaction rows."""
    return scoring.attach_scores(read_table(spark, base, "card_txns"),
                                 knn_anomaly_score(spark, base))


def filter_flagged(spark: SparkSession, base: str) -> DataFrame:
    """Transactions flagged anomalous once scores are attached."""
    return scoring.filter_flagged(attach_scores(spark, base))


def top_anomalous_transactions(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The vectors least like their neighbours, with transaction details."""
    return scoring.top_anomalous(knn_anomaly_score(spark, base),
                                 read_table(spark, base, "card_txns"), n=n)


def multi_k_search(spark: SparkSession, base: str, n_queries: int = 1000) -> DataFrame:
    """Batch cosine search of the 1,000 lowest-id vectors at several k.

    Each k is run and written separately and timed; the queries-per-second
    figures go to a ``search_timing`` table beside the results.
    """
    vecs = cosine_collection(spark, base).select("vec_id", "embedding").cache()
    vecs.count()
    queries = vecs.orderBy("vec_id").limit(n_queries).cache()
    n_q = queries.count()
    out = run_folder(spark, "multi_k_search")
    timings = []
    for k in SEARCH_KS:
        start = time.perf_counter()
        res = knn.knn_join(queries, vecs, k=k, metric="cosine")
        res.select("query_id", "rank", "neighbor_id", "distance") \
           .write.mode("overwrite").parquet(f"{out}/results/k={k}")
        elapsed = time.perf_counter() - start
        timings.append((k, n_q, elapsed, n_q / elapsed if elapsed > 0 else None))
    queries.unpersist()
    vecs.unpersist()
    spark.createDataFrame(timings, "k int, n_queries long, seconds double, queries_per_second double") \
        .write.mode("overwrite").parquet(f"{out}/search_timing")
    res = spark.read.parquet(f"{out}/results")
    return res.select(F.col("k").cast("int"), "query_id", "rank", "neighbor_id", "distance")


# Reference SQL (DuckDB dialect) stating what each job returns, used by the tests.
# Exact pairs are formed in SQL only as a check; the jobs never build them.

USABLE_VECTORS_CTE = """
usable AS (
  SELECT vec_id, transaction_id, CAST(embedding AS DOUBLE[]) AS e FROM txn_vectors
  WHERE embedding IS NOT NULL AND len(embedding) = 32
    AND list_bool_and(list_transform(embedding, lambda x: NOT isnan(x) AND NOT isinf(x)))
    AND list_bool_or(list_transform(embedding, lambda x: x <> 0)))"""

COSINE_NEIGHBOURS_CTE = USABLE_VECTORS_CTE + """,
pairs AS (
  SELECT q.vec_id AS query_id, c.vec_id AS neighbor_id, 1 - list_cosine_similarity(q.e, c.e) AS distance
  FROM usable q, usable c),
nbrs AS (
  SELECT query_id, neighbor_id, CAST(rank AS INTEGER) AS rank, distance FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(distance, 12), neighbor_id) AS rank
    FROM pairs) WHERE rank <= 10)"""

SCORES_CTE = COSINE_NEIGHBOURS_CTE + """,
scores AS (
  SELECT u.vec_id, u.transaction_id, avg(n.distance) AS avg_distance,
         list(n.neighbor_id ORDER BY n.rank) AS nearest_neighbors,
         list(n.distance ORDER BY n.rank) AS nearest_distances,
         avg(n.distance) > 0.35 AS is_anomalous, least(1.0, avg(n.distance) / 0.35) AS anomaly_score
  FROM usable u JOIN nbrs n ON n.query_id = u.vec_id GROUP BY u.vec_id, u.transaction_id)"""

COSINE_NEIGHBOURS_SQL = "WITH " + COSINE_NEIGHBOURS_CTE + "\nSELECT * FROM nbrs"

NEIGHBOUR_SCORES_SQL = "WITH " + SCORES_CTE + "\nSELECT * FROM scores"

NEIGHBOUR_SIMILARITY_SQL = "WITH " + COSINE_NEIGHBOURS_CTE + """
SELECT query_id AS vec_id, avg(1 - distance) AS avg_similarity, avg(1 - distance) > 0.95 AS is_anomalous,
       least(1.0, avg(1 - distance) / 0.95) AS anomaly_score
FROM nbrs GROUP BY query_id"""

L2_NEIGHBOURS_SQL = """
WITH usable AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM txn_vectors
  WHERE embedding IS NOT NULL AND len(embedding) = 32
    AND list_bool_and(list_transform(embedding, lambda x: NOT isnan(x) AND NOT isinf(x)))),
pairs AS (
  SELECT q.vec_id AS query_id, c.vec_id AS neighbor_id,
         list_sum(list_transform(list_zip(q.e, c.e), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS distance
  FROM usable q, usable c)
SELECT query_id, neighbor_id, CAST(rank AS INTEGER) AS rank, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id) AS rank FROM pairs)
WHERE rank <= 10"""

ONES_QUERY_SEARCH_SQL = "WITH " + USABLE_VECTORS_CTE + """
SELECT CAST(rank AS INTEGER) AS rank, vec_id, distance FROM (
  SELECT vec_id, distance, row_number() OVER (ORDER BY round(distance, 12), vec_id) AS rank FROM (
    SELECT vec_id, 1 - list_cosine_similarity(e, list_transform(range(32), lambda i: 1.0::DOUBLE)) AS distance
    FROM usable)) WHERE rank <= 10"""

ATTACHED_SCORES_SQL = "WITH " + SCORES_CTE + """
SELECT t.*, s.vec_id, s.avg_distance, s.is_anomalous, s.anomaly_score
FROM card_txns t LEFT JOIN scores s ON s.transaction_id = t.transaction_id"""

FLAGGED_TRANSACTIONS_SQL = "WITH " + SCORES_CTE + """
SELECT t.*, s.vec_id, s.avg_distance, s.is_anomalous, s.anomaly_score
FROM card_txns t JOIN scores s ON s.transaction_id = t.transaction_id WHERE s.is_anomalous"""

TOP_ANOMALOUS_SQL = "WITH " + SCORES_CTE + """,
top AS (SELECT CAST(row_number() OVER (ORDER BY avg_distance DESC, vec_id) AS INTEGER) AS rank,
               vec_id, transaction_id, avg_distance FROM scores ORDER BY avg_distance DESC, vec_id LIMIT 100),
tx AS (SELECT transaction_id, any_value(customer_id) AS customer_id, any_value(amount) AS amount,
              any_value(description) AS description FROM card_txns GROUP BY transaction_id)
SELECT top.rank, top.vec_id, top.transaction_id, top.avg_distance, tx.customer_id, tx.amount, tx.description
FROM top LEFT JOIN tx USING (transaction_id)"""

NORMALIZED_VECTORS_SQL = """
WITH u AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM txn_vectors
  WHERE embedding IS NOT NULL AND len(embedding) = 32
    AND list_bool_and(list_transform(embedding, lambda x: NOT isnan(x) AND NOT isinf(x))))
SELECT vec_id, CASE WHEN sqrt(list_sum(list_transform(e, lambda x: x * x))) = 0 THEN CAST(e AS FLOAT[])
       ELSE CAST(list_transform(e, lambda x: x / sqrt(list_sum(list_transform(e, lambda y: y * y)))) AS FLOAT[])
       END AS embedding
FROM u"""
