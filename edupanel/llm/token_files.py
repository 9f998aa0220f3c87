"""Token ids in binary shard files: blocks of ids cut into planes, each plane compressed.

A shard holds the ids of consecutive documents. Blocks of BLOCK ids are transposed into
byte planes (all lowest bytes, then all second bytes, ...) or bit planes, which turns the
rarely changing high bytes or bits into long equal runs, and zstandard compresses each
plane by itself. Layout of a file, little-endian:

    planes of block 0, planes of block 1, ...
    index: zstandard frame of int64 [documents, blocks, planes, then for each document its
           id, 1 if the id is null, and its number of ids, then the size of every plane]
    int64: size of the index; 8 bytes: MAGIC

A reader that needs some documents finds their blocks from the index alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edupanel.llm.encoding import batch_encoder, text_slices, with_end
from edupanel.llm.staging import staged
from edupanel.session import run_folder

BLOCK = 1 << 18
MAGIC = b"TOKPLAN1"


def to_planes(ids: np.ndarray, bits: bool = False) -> np.ndarray:
    """The planes of a block of unsigned 32-bit ids, lowest byte or bit first, one per row."""
    byte_planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    if not bits:
        return np.ascontiguousarray(byte_planes)
    return np.packbits(np.unpackbits(byte_planes[:, None, :], axis=1, bitorder="little").reshape(32, -1), axis=1)


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids whose byte planes (4) or bit planes (32) are given."""
    rows = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    if len(planes) == 32:
        bits = np.unpackbits(rows, axis=1, count=n).reshape(4, 8, n)
        rows = np.packbits(bits, axis=1, bitorder="little")[:, 0]
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


class ShardWriter:
    """Writes one shard; ``add`` takes documents in order."""

    def __init__(self, out: pa.NativeFile, bits: bool):
        self.out, self.bits = out, bits
        self.compress = zstandard.ZstdCompressor(level=3).compress
        self.waiting, self.n_waiting = [], 0
        self.documents: list[np.ndarray] = []
        self.sizes: list[int] = []

    def add(self, doc_ids: np.ndarray, missing: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        self.documents.append(np.stack([doc_ids, missing, counts]).astype("<i8"))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK:
            self._write(self.n_waiting // BLOCK * BLOCK)

    def _write(self, n: int) -> None:
        ids = np.concatenate(self.waiting)
        for start in range(0, n, BLOCK):
            for plane in to_planes(ids[start:min(start + BLOCK, n)], self.bits):
                packed = self.compress(plane.tobytes())
                self.out.write(packed)
                self.sizes.append(len(packed))
        self.waiting, self.n_waiting = [ids[n:]], len(ids) - n

    def close(self) -> None:
        if self.n_waiting:
            self._write(self.n_waiting)
        documents = np.concatenate(self.documents, axis=1)
        planes = 32 if self.bits else 4
        head = [documents.shape[1], len(self.sizes) // planes, planes]
        index = self.compress(np.concatenate([head, documents.ravel(), self.sizes]).astype("<i8").tobytes())
        self.out.write(index + len(index).to_bytes(8, "little") + MAGIC)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None,
                      id_column: str = "doc_id", text_column: str = "text", bits: bool = False) -> DataFrame:
    """Encode every text and write the ids to shard files in ascending order of the id column.

    Returns the manifest, one row per shard: shard, path, n_documents, n_tokens, start (ids
    in the shards before it). Every text is followed by ``end_id``; a null text is empty. Rows
    with a null id come first, rows with equal ids are ordered by their text; other columns are
    ignored. An empty table gives an empty manifest. ``folder`` must be a new or shared folder
    that all executors reach; by default one is made under the checkpoint folder.

    A task writes a file of its own name, and the manifest, which Spark commits, names only the
    files of tasks that succeeded: repeated or lost tasks leave no trace in it.
    """
    spark = docs.sparkSession
    folder = folder or run_folder(spark, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, n_documents, n_tokens = batch_encoder(tokenizer), None, 0, 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                if writer is None:
                    shard = TaskContext.get().partitionId()
                    store, base = fs.FileSystem.from_uri(folder)
                    store.create_dir(base, recursive=True)
                    name = f"part-{shard:06d}-{uuid.uuid4().hex}.tokens"
                    out = store.open_output_stream(f"{base}/{name}")
                    writer = ShardWriter(out, bits)
                ids, counts = with_end(*encoder.encode(part.column("text")), end_id)
                keys = part.column("id")
                writer.add(keys.fill_null(0).to_numpy(), keys.is_null().to_numpy(zero_copy_only=False), counts, ids)
                n_documents, n_tokens = n_documents + len(counts), n_tokens + len(ids)
        if writer is not None:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pydict({"shard": [shard], "path": [f"{folder}/{name}"],
                                              "n_documents": [n_documents], "n_tokens": [n_tokens]})

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    manifest = staged(ordered.mapInArrow(write, "shard long, path string, n_documents long, n_tokens long"),
                      "token-manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _read_shard(path: str, start: int) -> Iterator[pa.RecordBatch]:
    store, base = fs.FileSystem.from_uri(path)
    expand = zstandard.ZstdDecompressor().decompress
    with store.open_input_file(base) as file:
        size = file.size()
        tail = file.read_at(16, size - 16)
        if tail[8:] != MAGIC:
            raise ValueError(f"{path} is not a token file")
        n_index = int.from_bytes(tail[:8], "little")
        index = np.frombuffer(expand(file.read_at(n_index, size - 16 - n_index)), "<i8")
        n, blocks, planes = index[:3]
        doc_ids, missing, counts = index[3:3 + 3 * n].reshape(3, n)
        sizes = index[3 + 3 * n:].reshape(blocks, planes)
        ends = np.cumsum(counts)
        done, ids, block, offset = 0, np.empty(0, np.uint32), 0, 0
        first = 0  # position in the shard of ids[0]
        while done < n:
            length = min(BLOCK, int(ends[-1]) - block * BLOCK)
            data = memoryview(file.read_at(int(sizes[block].sum()), offset))
            cuts = [0, *np.cumsum(sizes[block]).tolist()]
            ids = np.concatenate([ids, from_planes([expand(data[a:b]) for a, b in zip(cuts, cuts[1:])], length)])
            offset, block = offset + cuts[-1], block + 1
            ready = int(np.searchsorted(ends, first + len(ids), "right"))
            if ready > done:
                stop = int(ends[ready - 1]) - first
                at = np.concatenate([[0], ends[done:ready] - first])
                data = pa.Array.from_buffers(pa.binary(), ready - done, [
                    None, pa.py_buffer((at * 4).astype(np.int32)), pa.py_buffer(ids[:stop].tobytes())])
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids[done:ready], mask=missing[done:ready] == 1), pa.array(start + first + at[:-1]),
                    pa.array(counts[done:ready]), data], ["id", "start", "n_tokens", "ids"])
                ids, first, done = ids[stop:], first + stop, ready


def read_token_files(manifest: DataFrame) -> DataFrame:
    """The documents in the files that ``manifest`` names: id, start (ids of all documents
    before it), n_tokens, and ids (binary, unsigned 32-bit little-endian)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _read_shard(row["path"], row["start"])

    files = manifest.select("path", "start")
    return files.repartition(max(1, files.count())).mapInArrow(read, "id long, start long, n_tokens long, ids binary")
