"""Neighbour-based anomaly scores and their attachment to transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnsentry.functions.vectors import usable_for_cosine, usable_for_l2


def cosine_vectors(vectors: DataFrame, vec_col: str = "embedding", dim: int = 32) -> DataFrame:
    """Rows whose vector can take part in cosine search."""
    return vectors.where(usable_for_cosine(vec_col, dim))


def l2_vectors(vectors: DataFrame, vec_col: str = "embedding", dim: int = 32) -> DataFrame:
    """Rows whose vector can take part in Euclidean search (zero vectors included)."""
    return vectors.where(usable_for_l2(vec_col, dim))


def _neighbour_lists(neighbors: DataFrame) -> DataFrame:
    ordered = F.sort_array(F.collect_list(F.struct("rank", "neighbor_id", "distance")))
    return neighbors.groupBy("query_id").agg(
        F.avg("distance").alias("_avg"),
        ordered.alias("_nb"))


def knn_anomaly_scores(neighbors: DataFrame, vectors: DataFrame, threshold: float = 0.35,
                       id_col: str = "vec_id", key_col: str = "transaction_id") -> DataFrame:
    """Mean neighbour distance per vector, its flag and its capped score.

    ``is_anomalous`` is ``avg_distance > threshold``; ``anomaly_score`` is
    ``min(1, avg_distance / threshold)``. A vector without neighbours gets a
    mean of 1.0, so it is flagged.
    """
    lists = _neighbour_lists(neighbors)
    base = vectors.select(F.col(id_col).alias("vec_id"), F.col(key_col).alias("transaction_id"))
    joined = base.join(lists, base["vec_id"] == lists["query_id"], "left")
    avg = F.coalesce(F.col("_avg"), F.lit(1.0))
    nb = F.coalesce(F.col("_nb"), F.array().cast("array<struct<rank:int,neighbor_id:bigint,distance:double>>"))
    return joined.select(
        "vec_id", "transaction_id",
        avg.alias("avg_distance"),
        F.transform(nb, lambda x: x["neighbor_id"]).alias("nearest_neighbors"),
        F.transform(nb, lambda x: x["distance"]).alias("nearest_distances"),
        (avg > F.lit(threshold)).alias("is_anomalous"),
        F.least(F.lit(1.0), avg / F.lit(threshold)).alias("anomaly_score"))


def knn_similarity_scores(neighbors: DataFrame, vectors: DataFrame, threshold: float = 0.95,
                          id_col: str = "vec_id") -> DataFrame:
    """Mean cosine similarity to the neighbours, read as a score.

    Flags ``avg_similarity > threshold``: the most typical rows. This is the
    similarity reading of the neighbour score, kept for parity with stores
    that report inner products instead of distances.
    """
    agg = neighbors.groupBy("query_id").agg(F.avg(F.lit(1.0) - F.col("distance")).alias("_sim"))
    base = vectors.select(F.col(id_col).alias("vec_id"))
    joined = base.join(agg, base["vec_id"] == agg["query_id"], "left")
    sim = F.coalesce(F.col("_sim"), F.lit(1.0))
    return joined.select(
        "vec_id", sim.alias("avg_similarity"),
        (sim > F.lit(threshold)).alias("is_anomalous"),
        F.least(F.lit(1.0), sim / F.lit(threshold)).alias("anomaly_score"))


def attach_scores(transactions: DataFrame, scores: DataFrame,
                  score_cols=("vec_id", "avg_distance", "is_anomalous", "anomaly_score"),
                  key: str = "transaction_id") -> DataFrame:
    """Left join of transactions to score rows on the key; repeats multiply rows."""
    right = scores.where(F.col(key).isNotNull()).select(key, *score_cols)
    return transactions.join(right, key, "left").select(
        *transactions.columns, *score_cols)


def filter_flagged(df: DataFrame, flag_cols=("combined_is_anomalous", "is_anomalous",
                                             "is_anomalous_cluster")) -> DataFrame:
    """Rows whose first present flag column is true; no flag column gives no rows."""
    for name in flag_cols:
        if name in df.columns:
            return df.where(F.col(name) == F.lit(True))
    return df.limit(0)


def top_anomalous(scores: DataFrame, transactions: DataFrame, n: int = 100,
                  detail_cols=("customer_id", "amount", "description")) -> DataFrame:
    """The ``n`` rows with the largest mean distance, with transaction details.

    The top ``n`` is taken first (a bounded sort), so only ``n`` ids are
    looked up in the transaction table.
    """
    top = (scores.orderBy(F.col("avg_distance").desc(), F.col("vec_id").asc()).limit(n)
           .select("vec_id", "transaction_id", "avg_distance"))
    # A global window over at most n rows: the limit bounds this single task.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("avg_distance").desc(), F.col("vec_id").asc())).cast("int"))
    ids = ranked.select("transaction_id").where(F.col("transaction_id").isNotNull()).distinct()
    details = (transactions.join(F.broadcast(ids), "transaction_id", "left_semi")
               .groupBy("transaction_id")
               .agg(*[F.first(c, ignorenulls=False).alias(c) for c in detail_cols]))
    return ranked.join(details, "transaction_id", "left").select(
        "rank", "vec_id", "transaction_id", "avg_distance", *detail_cols)
