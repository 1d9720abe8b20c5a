"""Near-duplicate documents by SimHash, with pivot distance tables.

Documents get a 64-bit fingerprint of their word shingles; near copies differ
in few bits. Equal fingerprints are merged first. The distances of a
fingerprint to fixed reference fingerprints (pivots) bound its distance to any
other: if two differ by more than the limit on one pivot, they differ by more
than the limit in all. Within the groups that share enough equal bits, rows are
ordered by their distance to the first pivot, so that each meets only those
within the limit there; the largest difference over the other pivots discards
most of the rest, and an exact count of differing bits verifies the survivors.

A group yields a spanning forest of its links, not its pairs, and the forests
are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.llm.storage import documents, stored
from txnsentry.operators.clustering import connected_components

SHINGLE_WORDS, MAX_BITS, PIVOTS = 3, 3, 16
HASH_SEED = 42
GROUP_ROWS = 200_000


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text: bit by bit, the majority of its shingles' 64-bit hashes."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:n].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[-n:].tolist())], np.uint64)
    counts = np.zeros(64, np.int64)
    for a in range(0, n, 50_000):
        counts += np.unpackbits(hashes[a:a + 50_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") \
            .sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column as a signed 64-bit number; 0 for null and for texts without words."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, words) for t in texts.to_pylist()], pa.int64())
    return of(text.cast("string"))


def pivots(n: int = PIVOTS) -> np.ndarray:
    return np.random.default_rng(11).integers(0, 1 << 64, n, np.uint64, endpoint=False)


def shared_bit_masks(max_bits: int) -> list[int]:
    """Masks such that two fingerprints with at most ``max_bits`` differing bits agree under one of them.

    The 64 bits are cut into twice as many blocks as may differ; differing
    bits touch at most half of the blocks, so some half is untouched.
    """
    cuts = np.linspace(0, 64, 2 * max(1, max_bits) + 1).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, len(blocks) // 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def forest(codes: np.ndarray, groups: np.ndarray, table: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that span each group's components; rows are ordered by group, then by ``table``'s first column."""
    parent = np.arange(len(codes))
    links: list[tuple[int, int]] = []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    left, lag = np.arange(len(codes)), 0
    while len(left):
        lag += 1
        left = left[left + lag < len(codes)]
        right = left + lag
        near = (groups[left] == groups[right]) & (table[right, 0] - table[left, 0] <= max_bits)
        left, right = left[near], right[near]
        apart = parent[left] != parent[right]
        a, b = left[apart], right[apart]
        close = np.abs(table[a] - table[b]).max(axis=1, initial=0) <= max_bits
        a, b = a[close], b[close]
        same = np.bitwise_count(codes[a] ^ codes[b]) <= max_bits
        joined = False
        for i, j in zip(a[same].tolist(), b[same].tolist()):
            x, y = root(i), root(j)
            if x != y:
                parent[max(x, y)] = min(x, y)
                links.append((i, j))
                joined = True
        while joined:
            above = parent[parent]
            joined = not np.array_equal(above, parent)
            parent = above
    found = np.array(links, np.int64).reshape(-1, 2)
    return codes[found[:, 0]].view(np.int64), codes[found[:, 1]].view(np.int64)


def links(codes: DataFrame, max_bits: int = MAX_BITS, n_pivots: int = PIVOTS) -> DataFrame:
    """``(src, dst)`` links that connect all distinct fingerprints ``code`` within ``max_bits`` of each other."""
    points = pivots(n_pivots)
    first = int(points[:1].view(np.int64)[0])
    masks = F.array(*[F.lit(m) for m in shared_bit_masks(max_bits)])
    keyed = (codes.select("code", F.bit_count(F.col("code").bitwiseXOR(F.lit(first))).alias("distance"),
                          F.posexplode(masks).alias("mask", "bits"))
             .select("code", "distance", F.xxhash64("mask", F.col("code").bitwiseAND(F.col("bits"))).alias("key")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(code: np.ndarray, key: np.ndarray) -> pa.RecordBatch:
            with_others = np.zeros(len(key), bool)
            with_others[1:] = key[1:] == key[:-1]
            with_others[:-1] |= with_others[1:]
            code, key = code[with_others].view(np.uint64), key[with_others]
            table = np.bitwise_count(code[:, None] ^ points[None, :]).astype(np.int8)
            return pa.record_batch(dict(zip(("src", "dst"), forest(code, key, table, max_bits))))

        held = [np.zeros((2, 0), np.int64)]
        for batch in batches:
            held.append(np.stack([batch["code"].to_numpy(), batch["key"].to_numpy()]))
            if sum(h.shape[1] for h in held) >= GROUP_ROWS:
                rows = np.concatenate(held, axis=1)
                last = int(np.searchsorted(rows[1], rows[1, -1]))  # its group may go on in the next batch
                yield linked(*np.ascontiguousarray(rows[:, :last]))
                held = [rows[:, last:]]
        yield linked(*np.ascontiguousarray(np.concatenate(held, axis=1)))

    return (keyed.repartition("key").sortWithinPartitions("key", "distance").select("code", "key")
            .mapInArrow(run, "src long, dst long"))


def near_duplicate_groups(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(code, label, component_id)``: each distinct fingerprint's group and the smallest ``doc_id`` in it.

    Takes ``(doc_id, code)``. Null ids count only where a group has no other.
    ``label`` is a fingerprint of the group; groups may share a ``component_id`` where ids are used again.
    """
    codes = stored(fingerprints.groupBy("code").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    components = connected_components(links(codes, max_bits))
    labelled = (codes.join(components, F.col("code") == F.col("node"), "left")
                .select("code", "doc_id", F.coalesce("label", "code").alias("label")))
    smallest = labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "label").select("code", "label", "component_id")


def without_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with the columns of ``docs``.

    Texts without words are copies of each other. A repeated row stays once.
    Where a whole group lacks ids, one of its rows stays. An id that stands on
    texts of several groups stays once in each.
    """
    tagged = stored(docs.select(F.struct("*").alias("doc"), fingerprint(docs["text"], words).alias("code")), "fingerprints")
    groups = near_duplicate_groups(tagged.select(F.col("doc.doc_id").alias("doc_id"), "code"), max_bits)
    member = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "code")
    best = (tagged.select(F.col("doc.doc_id").alias("doc_id"), "code").join(groups, "code")
            .groupBy("label").agg(F.min(member).alias("keep")).select("keep.*"))
    kept = tagged.join(best, (tagged["code"] == best["code"]) & F.col("doc.doc_id").eqNullSafe(best["doc_id"]),
                       "left_semi")
    return (kept.withColumn("doc_id", F.col("doc.doc_id")).dropDuplicates(["doc_id", "code"])
            .select("doc.*"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every stored document."""
    docs = documents(spark, base)
    codes = stored(docs.select("doc_id", fingerprint(docs["text"]).alias("code")), "fingerprints")
    return (codes.join(near_duplicate_groups(codes), "code")
            .select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"))
