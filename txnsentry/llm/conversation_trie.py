"""The trie of conversation beginnings: which turns many conversations open with, and what sharing them saves.

Conversations are cut, in the order of their ids, into shards of bounded size.
A shard holds vertical bitmaps: for each position and turn, the set of
conversations with that turn there. A node's conversations intersected with the
bitmaps of the next position are its children; following them depth first
yields the shard's nodes, their counts and the conversations that end there.

Shards share nodes near the root. What a node adds to the totals above it is
counted in the shard of its smallest conversation, so that sums over shards
count every node once. Only digests of turns are moved, not their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnsentry.llm.storage import stored

SHARD_CONVERSATIONS, SHARD_TURNS = 2048, 100_000
LOCAL_NODES = ("shard long, place long, parent long, last long, node binary, depth long, conv_id long, "
               "n_convs long, n_chars long, has_children boolean, ends array<long>")
TOTALS = "node binary, parent_conv_id long, n_children long, n_leaves long, saved long"


def turn_digest(role: Column, text: Column) -> Column:
    """128 bits that stand for a turn; null role or text is empty."""
    role, text = (F.coalesce(c.cast("string"), F.lit("")) for c in (role, text))
    return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))


def turns_in_order(conversations: DataFrame) -> DataFrame:
    """``(conv_id, position, turn_key, n_chars)`` with positions from 1, ordered by ``turn``, null first.

    Equal turn numbers follow in the order of roles, then of digests.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "turn_key")
    return (conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                                 F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                                 turn_digest(F.col("role"), F.col("text")).alias("turn_key"),
                                 F.coalesce(F.length(F.col("text").cast("string")), F.lit(0)).cast("long").alias("n_chars"))
            .select("conv_id", F.row_number().over(order).cast("long").alias("position"), "turn_key", "n_chars"))


def shard_nodes(convs: list[int], turns: list[list[tuple[bytes, int]]]) -> list[tuple]:
    """Nodes of one shard in depth-first order, as rows of ``LOCAL_NODES``.

    ``convs`` ascend; bit ``i`` of a bitmap is conversation ``convs[i]``.
    """
    index: list[dict[bytes, int]] = []
    for i, own in enumerate(turns):
        for depth, (key, _) in enumerate(own):
            if depth == len(index):
                index.append({})
            index[depth][key] = index[depth].get(key, 0) | 1 << i
    rows: list[list] = []
    open_nodes = [(-1, 0, b"", 0, (1 << len(convs)) - 1)]
    while open_nodes:
        parent, depth, node, n_chars, members = open_nodes.pop()
        place, left, ends = len(rows), members, []
        first = (members & -members).bit_length() - 1
        while left:
            i = (left & -left).bit_length() - 1
            if len(turns[i]) == depth:
                ends.append(convs[i])
                left ^= 1 << i
                continue
            key, size = turns[i][depth]
            child = members & index[depth][key]
            left &= ~child
            open_nodes.append((place, depth + 1, hashlib.md5(node + key).digest(), size, child))
        rows.append([convs[0], place, parent, place, node, depth, convs[first], members.bit_count(), n_chars,
                     len(ends) < members.bit_count(), ends or None])
    for row in reversed(rows):
        if row[2] >= 0:
            rows[row[2]][3] = max(rows[row[2]][3], row[3])
    return list(map(tuple, rows))


def local_tries(turns: DataFrame, most_convs: int = SHARD_CONVERSATIONS, most_turns: int = SHARD_TURNS) -> DataFrame:
    """Nodes of all shards. A turn without key stands for a conversation without turns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            names = [column.split()[0] for column in LOCAL_NODES.split(", ")]
            types = [pa.int64()] * 4 + [pa.binary()] + [pa.int64()] * 4 + [pa.bool_(), pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays(list(map(pa.array, zip(*shard_nodes(convs, held)), types)), names)

        convs: list[int] = []
        held: list[list[tuple[bytes, int]]] = []
        n_turns = 0
        for batch in batches:
            for conv, key, size in zip(*(c.to_pylist() for c in batch.columns)):
                if not convs or convs[-1] != conv:
                    if len(convs) == most_convs or n_turns >= most_turns:
                        yield found()
                        convs, held, n_turns = [], [], 0
                    convs.append(conv)
                    held.append([])
                if key is not None:
                    held[-1].append((key, size))
                    n_turns += 1
        if convs:
            yield found()

    return (turns.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "position")
            .select("conv_id", "turn_key", "n_chars").mapInArrow(run, LOCAL_NODES))


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """What each shard adds to its nodes' totals.

    A shard's nodes are numbered depth first, so a subtree is a range of places and its totals are
    differences of running sums.
    """
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        column = {name: table[name].to_numpy() for name in ("parent", "last", "n_convs", "all_convs", "n_chars",
                                                            "smallest", "conv_id", "is_leaf")}
        first = column["conv_id"] == column["smallest"]
        inner = column["parent"] >= 0
        below = column["last"] + 1
        here = np.arange(len(below))

        def under(values: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(values)])
            return sums[below] - sums[here]

        return pa.table({
            "node": table["node"],
            "parent_conv_id": pa.array(column["smallest"][column["parent"]], mask=~inner),
            "n_children": np.bincount(column["parent"][inner & first], minlength=len(here)),
            "n_leaves": under(first & column["is_leaf"]),
            "saved": under(np.where(first, column["all_convs"] - 1, 0) * column["n_chars"])})

    return nodes.groupBy("shard").applyInArrow(run, TOTALS)


def prefix_trie(turns: DataFrame, most_convs: int = SHARD_CONVERSATIONS) -> tuple[DataFrame, DataFrame]:
    """The trie of ``(conv_id, position, turn_key, n_chars)``: its nodes, and the conversations that end at each.

    Nodes are ``(conv_id, depth, parent_conv_id, n_convs, n_children,
    n_leaves, saved)``: the smallest conversation through the node names it
    together with its depth, ``n_leaves`` counts childless nodes in its subtree
    and ``saved`` the characters that need no second copy there when shared
    turns are stored once. Ends are ``(conv_id, depth, shard, ends)`` with one
    ascending list per node and shard; shards ascend too.

    A conversation is held in one task. Rows with a null ``turn_key`` make sure
    that conversations without turns are counted. An empty table has no nodes.
    """
    local = stored(local_tries(turns, most_convs), "conversation-shards")
    node = Window.partitionBy("node")
    merged = stored(local.drop("ends").withColumn("smallest", F.min("conv_id").over(node))
                    .withColumn("all_convs", F.sum("n_convs").over(node))
                    .withColumn("is_leaf", ~F.bool_or("has_children").over(node)), "conversation-nodes")
    totals = subtree_totals(merged).groupBy("node").agg(
        F.max("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved")])
    names = merged.where(F.col("conv_id") == F.col("smallest")).select("node", "conv_id", "depth",
                                                                     F.col("all_convs").alias("n_convs"))
    nodes = names.join(totals, "node").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                                              "n_leaves", "saved")
    ends = (local.where("ends is not null").select("node", "shard", "ends").join(names, "node")
            .select("conv_id", "depth", "shard", "ends"))
    return nodes, ends


def end_digests(ends: DataFrame) -> DataFrame:
    """``(conv_id, depth, ends_sha256)``: SHA-256 of each node's ended conversations, ascending and comma-joined.

    A node's lists pass through one running digest and are never joined.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest, done = None, hashlib.sha256(), []

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), ["conv_id", "depth", "ends_sha256"])

        for batch in batches:
            for conv, depth, ended in zip(*(c.to_pylist() for c in batch.columns)):
                listed = ",".join(map(str, ended))
                if node == (conv, depth):
                    digest.update(f",{listed}".encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv, depth), hashlib.sha256(listed.encode())
            if done:
                yield rows()
                done = []
        if node:
            done = [(*node, digest.hexdigest())]
            yield rows()

    return (ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "shard")
            .select("conv_id", "depth", "ends").mapInArrow(run, "conv_id long, depth long, ends_sha256 string"))


def trie_report(turns: DataFrame, most_convs: int = SHARD_CONVERSATIONS) -> DataFrame:
    """One row per node of ``prefix_trie`` with a digest of the conversations that end there."""
    nodes, ends = prefix_trie(turns, most_convs)
    return (nodes.join(end_digests(ends), ["conv_id", "depth"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
