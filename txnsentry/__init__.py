"""txnsentry: transaction anomaly detection on Spark.

Plain ``DataFrame -> DataFrame`` operators for cleaning card transactions,
deriving per-customer features, embedding descriptions, exact and
approximate nearest-neighbour joins, outlier scoring, evaluation, alert
management, column protection and rate limiting, plus batch and streaming
jobs that bind them to stored tables.
"""

__all__ = ["session"]
