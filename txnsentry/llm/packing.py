"""Pack documents into fixed-length training sequences of balanced attention cost.

Attention within a document costs time linear plus quadratic in its length, so
two full sequences can differ several-fold in work. Documents are placed
longest first, each in the sequence that is cheapest so far among those with
room for it. A document that fits nowhere whole is cut, longest gap first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.llm.storage import documents, tokenizer_json
from txnsentry.llm.tokenizing import shared_encoder

# Work per token outside attention, in units of the attention work between two tokens.
LINEAR_COST = 6144.0
# A task also holds a block of sequences, so it remembers fewer encoded words than others do.
CACHED_PIECES = 400_000
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def sequence_lengths(tokens: int, capacity: int) -> np.ndarray:
    """Full sequences, then powers of two that hold the rest without padding."""
    rest = tokens % capacity
    tail = [1 << b for b in reversed(range(capacity.bit_length())) if rest >> b & 1]
    return np.array([capacity] * (tokens // capacity) + tail, np.int64)


def assign(lengths: np.ndarray, capacity: int, linear_cost: float = LINEAR_COST) -> list[tuple[int, int, int, int, int]]:
    """``(document, start, length, sequence, offset)`` of every piece; together they fill every sequence."""
    sizes = sequence_lengths(int(lengths.sum()), capacity)
    room, cost = sizes.copy(), np.zeros(len(sizes))
    placed = []

    def put(doc: int, start: int, length: int, seq: int) -> None:
        placed.append((doc, start, length, seq, int(sizes[seq] - room[seq])))
        room[seq] -= length
        cost[seq] += linear_cost * length + float(length) ** 2

    pieces = [(min(capacity, int(n) - at), doc, at) for doc, n in enumerate(lengths) for at in range(0, int(n), capacity)]
    for length, doc, start in sorted(pieces, key=lambda p: (-p[0], p[1], p[2])):
        while length:
            fits = room >= length
            seq = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            part = min(length, int(room[seq]))
            put(doc, start, part, seq)
            start, length = start + part, length - part
    return placed


def pack_documents(docs: DataFrame, tokenizer_text: str, capacity: int = 4096, end_id: int = 2,
                   sequences_at_once: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of every document with their token ids and their place in a sequence.

    Each task packs the rows it reads in blocks of about ``sequences_at_once``
    full sequences, so no text is shuffled and memory stays bounded. ``ids``
    holds little-endian unsigned 32-bit ids. A sequence is ``capacity`` tokens
    long or, at the end of a block, a smaller power of two; none is padded.

    A null or empty text is its end token alone; a null id stays null; a
    repeated row is packed as often as it occurs; an empty table gives no
    rows; other columns are ignored.
    """
    block_tokens = capacity * sequences_at_once

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_text, CACHED_PIECES)
        context = TaskContext.get()
        next_sequence = (context.partitionId() if context else 0) << 36
        names, tokens, held = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence, names, tokens, held
            lengths = np.array([len(t) for t in tokens], np.int64)
            placed = sorted(assign(lengths, capacity))
            for a in range(0, len(placed), 5000):
                doc, start, length, seq, offset = (np.array(c, np.int64) for c in zip(*placed[a:a + 5000]))
                yield pa.record_batch({
                    "doc_id": pa.array([names[d] for d in doc], pa.int64()), "start": start, "length": length,
                    "ids": pa.array([tokens[d][s:s + n].tobytes() for d, s, n in zip(doc, start, length)], pa.binary()),
                    "doc_tokens": lengths[doc], "sequence_id": next_sequence + seq, "offset": offset})
            next_sequence += 1 + max(p[3] for p in placed)
            names, tokens, held = [], [], 0

        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                names.append(name)
                tokens.append(np.append(ids, np.uint32(end_id)))
                held += len(ids) + 1
                if held >= block_tokens:
                    yield from flush()
        if tokens:
            yield from flush()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where every piece of every stored document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack_documents(documents(spark, base), tokenizer_json("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
