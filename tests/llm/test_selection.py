"""Resampling, sharding and the conversation trie against plain versions of what they compute."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from txnsentry.llm import conversation_trie, importance_resampling, sharding

DOCS = "doc_id long, text string, score string, rank string, place string, part long, row string"
TURNS = "conv_id long, turn long, role string, text string, node string, depth long"


def words(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices("abcdeXéß9", k=draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    copies = [words(draw, 30)] * 60
    return [None, "", " - ", "one", "Two words", *copies, *(words(draw, draw.randint(15, 90)) for _ in range(120)),
            words(draw, 120_001), "x" * 300_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "s", "r", "p", 1, "w") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def plain_buckets(text, buckets):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(found), [crc32(" ".join(found[i:i + n]).encode()) % buckets for n in (1, 2, 3)
                        for i in range(len(found) - n + 1)]


def test_resampling_equals_a_plain_ranking(docs, texts, spark):
    target = spark.createDataFrame([(0, texts[70]), (1, None), (2, texts[71])], "item_id long, text string")
    found = importance_resampling.ranked_documents(docs, target, percent=30, buckets=500).collect()
    own = [plain_buckets(t, 500) for t in texts]
    corpus, wanted = Counter(), Counter()
    for _, buckets in own:
        corpus.update(buckets)
    for text in (texts[70], texts[71]):
        wanted.update(plain_buckets(text, 500)[1])
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 500) / ((corpus[b] + 1) * (wanted.total() + 500))))
            for b in range(500)]
    scores = []
    for i, (n, buckets) in enumerate(own):
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        scores.append((i, n, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    long_enough = sorted((s for s in scores if s[1] >= 20), key=lambda s: (-s[4], s[0]))
    rank = {s[0]: i + 1 for i, s in enumerate(long_enough[:len(long_enough) * 30 // 100])}
    assert {tuple(r) for r in found} == {(i, n, w, s, rank.get(i)) for i, _, n, w, s in scores}
    drawn = importance_resampling.resampled(docs, target, percent=30, buckets=500)
    assert drawn.columns == docs.columns and {r.doc_id for r in drawn.collect()} == set(rank)


def test_cutoff_is_found_among_many_equal_scores(spark):
    scores = spark.range(5000).select(F.floor(F.col("id") / 1000).alias("score"), (5000 - F.col("id")).alias("doc_id"))
    ordered = sorted(((-r.score, r.doc_id) for r in scores.collect()))
    for wanted in (1, 1499, 2000, 5000):
        score, doc_id = importance_resampling.cutoff(scores, 5000, wanted, margin=1e-9)
        assert (-score, doc_id) == ordered[wanted - 1]


def test_resampling_odd_tables(spark, docs):
    nobody = docs.limit(0)
    assert importance_resampling.ranked_documents(nobody, docs).count() == 0
    repeated = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (7, "a b c d"), (7, "a b c d")],
                                     "doc_id long, text string")
    rows = importance_resampling.ranked_documents(repeated, nobody, percent=75, min_words=2).collect()
    assert len(rows) == 4 and sorted(r.rank for r in rows if r.rank) == [1, 2, 3]


def test_shards_are_even_gapless_and_keep_copies_together(docs, texts):
    rows = docs.drop("text").join(docs.select("doc_id", F.xxhash64("text").alias("key"),
                                              (F.length(F.coalesce("text", F.lit(""))) + 1).alias("size")), "doc_id")
    rows = rows.where("size < 1000")
    found = sharding.with_shards(rows, F.col("key"), F.col("size"), n_shards=4).toPandas()
    assert len(found) == len(texts) - 2 and found.doc_id.is_unique
    bytes_held = found.groupby("shard")["size"].sum()
    assert bytes_held.max() - bytes_held.min() <= 0.1 * bytes_held.mean()
    assert found.groupby("key").shard.nunique().max() == 1
    for _, own in found.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))


def test_a_key_larger_than_a_shard_is_dealt_out(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 10 < 6, 5).otherwise(F.col("id")).alias("key"), F.lit(3).alias("size"))
    held = sharding.with_shards(rows, F.col("key"), F.col("size"), n_shards=4).groupBy("shard").count().collect()
    assert len(held) == 4 and max(r["count"] for r in held) < 5500
    same = spark.range(4000).select(F.lit(1).alias("key"), F.lit(1).alias("size"))
    assert sharding.with_shards(same, F.col("key"), F.col("size"), n_shards=4).groupBy("shard").count().count() == 4


def test_a_range_that_the_sample_missed_is_subdivided(spark, monkeypatch):
    rows = spark.range(1000).select(F.col("id").alias("_key"), F.lit(1).alias("_size"))
    monkeypatch.setattr(sharding, "sampled_splitters", lambda *_: sharding.np.zeros(0, sharding.np.int64))
    _, sizes = sharding.balanced_ranges(rows, 1000, 4, 1)
    assert sum(sizes.values()) == 1000 and max(sizes.values()) <= 16


def test_sharding_odd_tables(spark):
    rows = spark.createDataFrame([(None, 1)] * 2 + [(3, 1)], "key long, size long")
    found = sharding.with_shards(rows, F.col("key"), F.col("size")).collect()
    assert len(found) == 3 and all(r.slot < 2 for r in found)
    assert sharding.with_shards(rows.limit(0), F.col("key"), F.col("size")).count() == 0


def plain_trie(convs):
    members, children = defaultdict(list), defaultdict(set)
    for conv in sorted(convs):
        for depth in range(len(convs[conv]) + 1):
            members[tuple(convs[conv][:depth])].append(conv)
            if depth:
                children[tuple(convs[conv][:depth - 1])].add(tuple(convs[conv][:depth]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    return {(own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children[node]), leaves[node],
             saved[node], hashlib.sha256(",".join(str(c) for c in own if len(convs[c]) == len(node)).encode()).hexdigest())
            for node, own in members.items()}


@pytest.mark.parametrize("most_convs", [3, 1000])
def test_trie_equals_a_plain_one_whatever_the_shards(spark, most_convs):
    draw = random.Random(9)
    # Chat turns made up for the test.
    said = [("user", "hi"), ("user", "é" * 9), ("assistant", "hello"), (None, "hi"), ("user", None), ("", "")]
    convs = {c: draw.choices(said, k=draw.randint(1, 5)) for c in range(60)}
    convs |= {c: said[:3] for c in range(60, 90)} | {95: said * 40}
    rows = [(c, t or None, role, text, "x", 1) for c, own in convs.items() for t, (role, text) in enumerate(own)]
    turns = conversation_trie.turns_in_order(spark.createDataFrame(rows, TURNS).repartition(4))
    found = conversation_trie.trie_report(turns, most_convs).collect()
    assert {tuple(r) for r in found} == plain_trie({c: [(r or "", x or "") for r, x in own] for c, own in convs.items()})
    assert len(found) == len(set(found))


def test_trie_odd_tables(spark):
    repeated = spark.createDataFrame([(1, None, "user", "a")] * 2 + [(2, 5, "user", "a")], "conv_id long, turn long, role string, text string")
    found = conversation_trie.trie_report(conversation_trie.turns_in_order(repeated)).orderBy("depth").collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.saved_tokens) for r in found] == [(1, 0, 2, 1), (1, 1, 2, 1), (1, 2, 1, 0)]
    assert conversation_trie.trie_report(conversation_trie.turns_in_order(repeated.limit(0))).count() == 0
