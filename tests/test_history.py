"""Features against earlier history and frequent sequences, against plain loops."""

import datetime as dt
import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F

from txnsentry.operators.history import history_features
from txnsentry.operators.sequences import category_stretches, frequent_sequences
from txnsentry.plans import history as jobs

TXN = "transaction_id string, customer_id string, merchant_id string, date timestamp_ntz, amount double"


def made_up(seed, n, prefix):
    draw = random.Random(seed)
    start = dt.datetime(2025, 3, 1)
    return [(f"{prefix}{i}", draw.choice("aaab") if draw.random() < 0.9 else None, draw.choice(["m", "n", None]),
             start + dt.timedelta(hours=draw.randint(0, 100)), draw.choice([1e9, 5.0, 7.25, None, float("nan"), 20.0]))
            for i in range(n)]


def plain_features(new, past):
    past = {p[0]: p for p in past if p[3]}.values()
    for id_, customer, merchant, date, amount in new:
        own = [p for p in past if customer is not None and p[1] == customer and p[3] < date]
        amounts = [p[4] for p in own if p[4] is not None and p[4] == p[4]]
        last = max((p[3] for p in own), default=None)
        mean = statistics.fmean(amounts) if amounts else None
        std = statistics.stdev(amounts) if len(amounts) > 1 else None
        score = None if std is None or amount is None else (amount - mean) / (std if std >= 1e-9 else 1)
        yield (id_, len(own), last, last and (date - last).total_seconds() / 3600, mean, std, score,
               sum(p[2] == merchant for p in own if merchant))


def test_features_see_only_what_came_before(spark):
    past = made_up(1, 120, "p")
    past += past[:10] + [("undated", "a", "m", None, 3.0)]
    new = [n[:4] + (n[4] if n[4] == n[4] else 1.0,) for n in made_up(2, 60, "n")]
    later = [("later", "a", "m", dt.datetime(2025, 4, 1), 1e12)]
    expected = {r[0]: r[1:] for r in plain_features(new, past)}
    for extra in ([], later):
        rows = history_features(spark.createDataFrame(new, TXN), spark.createDataFrame(past + extra, TXN)).collect()
        assert len(rows) == len(new)
        for r in rows:
            got = (r.n_history, r.prev_tx_time, r.time_since_prev_tx, r.customer_avg_amount, r.customer_std_amount,
                   r.amount_zscore, r.merchant_frequency)
            for value, wanted in zip(got, expected[r.transaction_id], strict=True):
                assert value == (pytest.approx(wanted, rel=1e-9, abs=1e-9) if isinstance(wanted, float) else wanted)


def test_feed_features_cover_every_ingested_row(spark, sf001):
    rows = jobs.feed_history_features(spark, sf001)
    found = rows.agg(F.count("*"), F.countDistinct("transaction_id"), F.max("n_history")).first()
    assert found[0] == found[1] == jobs.ingest_transactions(spark, sf001).count() and found[2] > 0


def test_sequences_equal_all_subsequences(spark):
    draw = random.Random(3)
    bought = {f"c{c}": [(dt.datetime(2025, 1, draw.randint(1, 4)), f"t{c}-{i}", draw.choice("xyz"))
                        for i in range(draw.randint(1, 7))] for c in range(40)}
    bought["hot"] = [(dt.datetime(2025, 1, 1 + i % 20), f"h{i}", "x") for i in range(60)]
    counts = {}
    for own in bought.values():
        order = [category for *_, category in sorted(own)]
        for pattern in {p for n in range(1, 8) for p in itertools.combinations(order[:7], n)}:
            counts[pattern] = counts.get(pattern, 0) + 1
    rows = [(c, (date, t), category) for c, own in bought.items() for date, t, category in own]
    table = spark.createDataFrame(rows, "customer_id string, place struct<date: timestamp_ntz, transaction_id: string>, category string")
    found = frequent_sequences(table, 0.2).collect()
    expected = {p: n for p, n in counts.items() if n >= 0.2 * len(bought)}
    assert {tuple(r.pattern): r.customers for r in found} == expected and max(map(len, expected)) >= 3
    assert all(r.length == len(r.pattern) and r.support == r.customers / len(bought) for r in found)
    assert frequent_sequences(table.limit(0)).count() == 0


def test_a_customer_in_many_stretches_is_followed_through_them(spark):
    draw = random.Random(4)
    bought = {c: [(i, draw.choice("xyz")) for i in range(n)] for c, n in [("long", 90), ("none", 1), *((f"c{c}", 4) for c in range(8))]}
    bought["late"] = [(i, "x") for i in range(50)] + [(50, "y"), (51, "z"), (52, "y")]
    rows = [(c, place, category) for c, own in bought.items() for place, category in own]
    table = spark.createDataFrame(rows, "customer_id string, place long, category string")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        stretches = category_stretches(table, ["x", "y", "z"]).collect()
        found = {tuple(r.pattern): r.customers for r in frequent_sequences(table.where("place < 60"), 0.25).collect()}
    finally:
        spark.conf.set(size, before)
    # Each purchase is kept once, whatever its customer buys otherwise.
    assert sum(len(s.codes) for s in stretches) == len(rows) and sum(s.customer_id == "long" for s in stretches) > 10

    def held(pattern, own):
        categories = iter(category for place, category in own if place < 60)
        return all(category in categories for category in pattern)

    for length in range(1, 5):
        counts = {p: sum(held(p, own) for own in bought.values()) for p in itertools.product("xyz", repeat=length)}
        assert {p: n for p, n in found.items() if len(p) == length} == {p: n for p, n in counts.items() if n >= 0.25 * len(bought)}
