"""Small hand-worked cases: strict parsing, null scores, empty logs, folder tables and time zones."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from txnsentry.functions.text import is_plain_decimal, strict_timestamp, wall_clock
from txnsentry.operators import clustering, quality, registry
from txnsentry.sources.tables import read_table


def test_decimals_end_at_the_end(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), (" 1.5 ",), ("1,5",)], "t string")
    # Trimming takes spaces only, so a line feed stays and is no part of a number.
    assert [r[0] for r in rows.select(is_plain_decimal("t")).collect()] == [True, False, True, False]


def test_times_do_not_depend_on_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(wall_clock(dt.datetime(2026, 1, 1)).cast("string").alias("a"),
                                    strict_timestamp(F.lit("2025-03-09 02:30:00")).cast("string").alias("b"),
                                    strict_timestamp(F.lit("2025-02-30 02:30:00")).alias("c")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == ("2026-01-01 00:00:00", "2025-03-09 02:30:00", None)


def test_no_cluster_score_without_a_distance(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    clusters = spark.createDataFrame([(1, 0), (2, 0)], "vec_id long, cluster int")
    rows = clustering.cluster_scores(vectors, clusters).collect()
    assert [r.anomaly_score_cluster for r in rows] == [None, None]


def test_empty_logs_keep_their_metrics(spark, sf001):
    log, hosts = (read_table(spark, sf001, t).limit(0) for t in ("run_log", "host_samples"))
    assert registry.run_metrics_summary(log, hosts).count() == 10


def test_profile_without_vectors_has_no_nan(spark):
    rows = quality.embedding_profile(spark.createDataFrame([(None,)], "embedding array<float>")).first()
    assert rows.has_nan is False and rows.has_inf is False
