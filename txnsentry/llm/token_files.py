"""Token ids as Arrow files of equal-length sequences that training jobs map into memory.

A shard is an Arrow file whose batches hold two fixed-size lists per row: the
ids and a mask, one bit each, that is set on tokens and not on the padding at
the shard's end. Any
sequence is found by its number without reading or copying the others. A small
Arrow file beside it says where each document begins.

Each task writes shards under names of its own attempt and only tasks that
succeed report theirs, so lost or repeated tasks leave no half-written shard in
the list.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.llm.storage import documents, tokenizer_json
from txnsentry.llm.tokenizing import shared_encoder
from txnsentry.session import run_folder

SHARDS = "first_doc long, tokens_path string, index_path string, n_tokens long"
TOKENS = "doc_id long, start long, n_tokens long, ids binary"


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder else "file://" + folder)


class _ShardWriter:
    """Writes ids as rows of ``length``, a batch of rows at a time."""

    def __init__(self, sink, length: int, id_type: pa.DataType, rows: int = 1024):
        self.schema = pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.length, self.full, self.dtype = length, rows * length, id_type.to_pandas_dtype()
        self.held, self.n_held = [], 0

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids.astype(self.dtype))
        self.n_held += len(ids)
        if self.n_held >= self.full:
            flat = np.concatenate(self.held)
            whole = len(flat) // self.length * self.length
            self._write(flat[:whole], whole)
            self.held, self.n_held = [flat[whole:]], len(flat) - whole

    def _write(self, flat: np.ndarray, n_tokens: int) -> None:
        mask = np.arange(len(flat)) < n_tokens
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(v), self.length) for v in (flat, mask)]
        self.file.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if self.n_held:
            flat = np.concatenate(self.held)
            self._write(np.pad(flat, (0, -len(flat) % self.length)), len(flat))
        self.file.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer_text: str, end_id: int = 2, length: int = 2048,
                      id_type: pa.DataType = pa.uint16(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all documents in ascending id order; the list of shards, in that order, is returned.

    The list has one row per task. ``id_type`` must hold the vocabulary's
    largest id. A null text is empty, an empty one is its end token alone,
    null ids come first, rows with equal ids stand next to each other, other
    columns are ignored, and an empty table writes no shard.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, at = shared_encoder(tokenizer_text), None, 0
        names, sizes = [], []
        files, root = _opened(folder)
        for batch in batches:
            if batch.num_rows and writer is None:
                name = f"{root}/{uuid.uuid4().hex}"
                sink = files.open_output_stream(name + ".arrow")
                writer = _ShardWriter(sink, length, id_type)
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                writer.add(np.append(ids, np.uint32(end_id)))
                names.append(doc)
                sizes.append(len(ids) + 1)
        if writer is None:
            return
        writer.close()
        sink.close()
        ends = np.cumsum(np.array(sizes, np.int64))
        index = pa.table({"doc_id": pa.array(names, pa.int64()), "start": ends - sizes, "n_tokens": pa.array(sizes, pa.int64())})
        with files.open_output_stream(name + ".index.arrow") as sink, pa.ipc.new_file(sink, index.schema) as file:
            file.write_table(index, max_chunksize=10_000)
        yield pa.record_batch({"first_doc": pa.array([names[0]], pa.int64()), "tokens_path": [name + ".arrow"],
                               "index_path": [name + ".index.arrow"], "n_tokens": pa.array([int(ends[-1])], pa.int64())})

    files, root = _opened(folder)
    files.create_dir(root)
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    shards = ordered.mapInArrow(run, SHARDS).collect()
    shards.sort(key=lambda s: (s.first_doc is not None, s.first_doc))
    starts = np.cumsum([0] + [s.n_tokens for s in shards])
    rows = [(int(start), *shard) for start, shard in zip(starts, shards)]
    return docs.sparkSession.createDataFrame(rows, "shard_start long, " + SHARDS)


def read_token_files(shards: DataFrame, folder: str) -> DataFrame:
    """Every document's ids (little-endian, unsigned 32 bits) and its start among all tokens, read from the files."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = _opened(folder)
        local = isinstance(files, fs.LocalFileSystem)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            opened = [pa.memory_map(p) if local else files.open_input_file(p)
                      for p in (shard["tokens_path"], shard["index_path"])]
            tokens, index = map(pa.ipc.open_file, opened)
            held, first, turn = np.zeros(0, np.uint32), 0, 0
            for part in map(index.get_batch, range(index.num_record_batches)):
                starts, sizes = part["start"].to_numpy(), part["n_tokens"].to_numpy()
                for a in range(0, len(starts), 2000):
                    start, size = starts[a:a + 2000], sizes[a:a + 2000]
                    views = [held[start[0] - first:]]
                    first, have = int(start[0]), len(views[0])
                    while first + have < start[-1] + size[-1]:
                        ids = tokens.get_batch(turn)["ids"].values.to_numpy()
                        views.append(ids.astype("<u4"))
                        have, turn = have + len(ids), turn + 1
                    held = np.concatenate(views)
                    found = [held[s - first:s - first + n].tobytes() for s, n in zip(start, size)]
                    yield pa.record_batch({"doc_id": part["doc_id"][a:a + 2000], "start": start + shard["shard_start"],
                                           "n_tokens": size, "ids": pa.array(found, pa.binary())})
            for file in opened:
                file.close()

    n = max(1, shards.count())
    return shards.repartition(n).mapInArrow(run, TOKENS)


def token_file_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Write all stored documents as token files, read them back and give each one's place and checksum."""
    folder = run_folder(spark, "token-files")
    shards = write_token_files(documents(spark, base), folder, tokenizer_json("byte_bpe_50k.json"))
    return read_token_files(shards, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
