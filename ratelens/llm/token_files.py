"""Token files in patched frame-of-reference blocks.

A file holds the ids of consecutive documents, each closed by an end id, cut
into blocks of equal length. A block stores its smallest id once and the
differences to it in as many bits as most of them need; the few that need more
are patched from a list of exceptions. Layout, all little-endian::

    "PFR1"
    blocks      u32 ids, u32 smallest, u8 width, u32 exceptions,
                packed low bits, u16 exception positions, u32 exception values
    index       u64 block starts, i64 document ids, u64 document ends (in ids)
    trailer     u64 blocks, u64 documents, u64 index start, u32 block length, "PFR1"

The block starts let a reader jump to any id without unpacking what is before it.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.encoding import id_memory, ids_crc32, share_tokenizer, tokenizer_file
from ratelens.llm.texts import read_documents, slices
from ratelens.sources.store import default_root

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
MAGIC = b"PFR1"
# stands for a missing document id in files, which have no NULL
NO_ID = (1 << 63) - 1
BLOCK_IDS = 2048
WIDTH_PERCENTILE = 90
HEAD, TRAILER = struct.Struct("<IIBI"), struct.Struct("<QQQI4s")


def pack_blocks(ids: np.ndarray, block_ids: int = BLOCK_IDS, percentile: int = WIDTH_PERCENTILE) -> list[bytes]:
    """Pack ids (below 2**32) into blocks of ``block_ids``; the last one may be shorter."""
    whole = len(ids) // block_ids * block_ids
    out: list[bytes] = []
    for rows in (ids[:whole].reshape(-1, block_ids), ids[whole:].reshape(1, -1)):
        if not rows.size:
            continue
        n = rows.shape[1]
        low = rows.min(axis=1).astype("<u4")
        diff = (rows - low[:, None]).astype("<u4")
        rank = min(n - 1, n * percentile // 100)
        widths = np.frexp(np.partition(diff, rank, axis=1)[:, rank].astype(np.float64))[1]
        used = max(1, -(-int(widths.max()) // 8))
        bits = np.unpackbits(diff.view(np.uint8).reshape(len(rows), n, 4)[:, :, :used], axis=2, bitorder="little")
        patched = diff.astype(np.uint64) >> widths.astype(np.uint64)[:, None] > 0
        for i, width in enumerate(widths.tolist()):
            at = np.flatnonzero(patched[i])
            packed = np.packbits(bits[i, :, :width], bitorder="little").tobytes()
            out.append(HEAD.pack(n, int(low[i]), width, len(at)) + packed + at.astype("<u2").tobytes() + diff[i, at].tobytes())
    return out


def unpack_block(data: bytes | memoryview, start: int = 0) -> np.ndarray:
    """The ids of the block that begins at ``start``."""
    n, low, width, patches = HEAD.unpack_from(data, start)
    at = start + HEAD.size
    size = (n * width + 7) // 8
    bits = np.zeros((n, 32), dtype=np.uint8)
    if width:
        bits[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=n * width, bitorder="little").reshape(n, width)
    diff = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    at += size
    if patches:
        diff[np.frombuffer(data, "<u2", patches, at)] = np.frombuffer(data, "<u4", patches, at + 2 * patches)
    return diff + np.uint32(low)


class TokenFileWriter:
    """Writes one token file to an open stream, holding a few blocks and the document index only."""

    def __init__(self, stream, block_ids: int = BLOCK_IDS):
        if not 1 <= block_ids <= 1 << 16:
            raise ValueError("a block holds 1 to 65536 ids")
        self.stream, self.block_ids = stream, block_ids
        self.at = self.stream.write(MAGIC) or len(MAGIC)
        self.starts: list[int] = []
        self.docs: list[int] = []
        self.ends: list[int] = []
        self.held: list[np.ndarray] = []
        self.waiting = self.total = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.waiting += len(ids)
        self.total += len(ids)
        self.docs.append(doc_id)
        self.ends.append(self.total)
        if self.waiting >= 32 * self.block_ids:
            self._flush(self.waiting // self.block_ids * self.block_ids)

    def _flush(self, count: int) -> None:
        ids = np.concatenate(self.held) if self.held else np.zeros(0, "<u4")
        for first in range(0, count, 32 * self.block_ids):
            for block in pack_blocks(ids[first:min(count, first + 32 * self.block_ids)], self.block_ids):
                self.starts.append(self.at)
                self.stream.write(block)
                self.at += len(block)
        self.held, self.waiting = [ids[count:]], len(ids) - count

    def finish(self) -> None:
        self._flush(self.waiting)
        for values, kind in ((self.starts, "<u8"), (self.docs, "<i8"), (self.ends, "<u8")):
            self.stream.write(np.array(values, dtype=kind).tobytes())
        self.stream.write(TRAILER.pack(len(self.starts), len(self.docs), self.at, self.block_ids, MAGIC))


def read_file(source) -> Iterator[tuple[int, int, np.ndarray]]:
    """(doc_id, first id's position in the file, ids) of every document of an open, seekable token file."""
    size = source.seek(0, 2) or source.tell()
    source.seek(size - TRAILER.size)
    blocks, docs, index, _, magic = TRAILER.unpack(source.read(TRAILER.size))
    if magic != MAGIC:
        raise ValueError("not a token file")
    source.seek(index)
    table = source.read(8 * (blocks + 2 * docs))
    starts = np.append(np.frombuffer(table, "<u8", blocks), np.uint64(index)).tolist()
    doc_ids = np.frombuffer(table, "<i8", docs, 8 * blocks).tolist()
    ends = np.frombuffer(table, "<u8", docs, 8 * (blocks + docs)).tolist()
    held, first, block = np.zeros(0, "<u4"), 0, 0
    begin = 0
    for doc_id, end in zip(doc_ids, ends):
        if first + len(held) < end:
            more = [held[begin - first:]]
            first, have = begin, len(held) - (begin - first)
            while first + have < end:
                source.seek(starts[block])
                more.append(unpack_block(source.read(starts[block + 1] - starts[block])))
                have += len(more[-1])
                block += 1
            held = np.concatenate(more)
        yield doc_id, begin, held[begin - first:end - first]
        begin = end


def file_system(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """The Arrow file system of a shared folder given as Spark names it, and the path in it."""
    from pyarrow import fs

    scheme, found, rest = folder.partition(":")
    if not found or scheme == "file":
        return fs.LocalFileSystem(), "/" + (rest if found else folder).lstrip("/")
    return fs.FileSystem.from_uri(("s3" if scheme in ("s3a", "s3n") else scheme) + ":" + rest)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Encode documents and write them in ascending doc_id order as token files under ``folder``.

    ``folder`` must be new and on storage that all executors share. Each task
    writes one file under a name of its own; the returned listing (part, file,
    n_docs, n_tokens; also kept as ``folder``/listing) names the files of the
    tasks that Spark accepted, so a repeated or lost task adds nothing.

    A NULL or empty text is an end id alone. Rows that repeat a doc_id are
    written each, ordered by their text's hash. Those without a doc_id come last. Other
    columns are ignored; an empty table gives no files.
    """
    spark = docs.sparkSession
    shared = share_tokenizer(spark, tokenizer)
    text = F.coalesce(F.col("text"), F.lit(""))
    ordered = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), text.cast("binary").alias("text"), F.xxhash64(text).alias("tie"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        store, root = file_system(folder)
        name = f"tokens-{part:06d}-{uuid.uuid4().hex}.pfr"
        end = np.array([end_id], dtype="<u4")
        writer = stream = None
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for first, last in slices(texts):
                if writer is None:
                    store.create_dir(root, recursive=True)
                    stream = store.open_output_stream(f"{root}/{name}")
                    writer = TokenFileWriter(stream, block_ids)
                for doc_id, tokens in zip(ids[first:last], id_memory(shared).encode(texts[first:last])):
                    writer.add(doc_id, np.append(tokens, end))
        if writer is not None:
            writer.finish()
            stream.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "n_docs": [len(writer.docs)], "n_tokens": [writer.total]})

    listing = ordered.select("doc_id", "text").mapInArrow(write, "part bigint, file string, n_docs bigint, n_tokens bigint")
    listing.write.parquet(f"{folder}/listing")
    return spark.read.parquet(f"{folder}/listing")


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """The documents of token files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and the ids.

    ``with_ids=False`` leaves the ids themselves out. Files are read in
    parallel, one document after the other.
    """
    # one row per file
    files = spark.read.parquet(f"{folder}/listing").orderBy("part").collect()
    kind = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + (", ids array<bigint>" if with_ids else "")
    starts = np.cumsum([0] + [f.n_tokens for f in files]).tolist()
    listed = spark.createDataFrame([(f.file, s) for f, s in zip(files, starts)], "file string, start bigint")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows: list[tuple] = []
                held = 0
                with store.open_input_file(f"{root}/{name}") as source:
                    for doc_id, at, ids in read_file(source):
                        rows.append((doc_id, start + at, len(ids), ids_crc32(ids)) + ((ids.astype(np.int64),) if with_ids else ()))
                        held += len(ids) if with_ids else 1
                        if held >= 1 << 17:
                            yield table(rows)
                            rows, held = [], 0
                if rows:
                    yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows))
        arrays = [pa.array(c, type=pa.int64()) for c in columns[:4]]
        names = ["doc_id", "start", "n_tokens", "ids_crc32"]
        if with_ids:
            arrays.append(pa.array(columns[4], type=pa.list_(pa.int64())))
            names.append("ids")
        return pa.RecordBatch.from_arrays(arrays, names=names)

    rows = listed.repartition(max(1, len(files)), "file").mapInArrow(read, kind)
    return rows.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files in the shared folder and list them as the files hold them."""
    return tokenize_documents(read_documents(spark, folder))


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Write documents as token files in a new shared folder and list what the files hold."""
    spark = docs.sparkSession
    out = default_root(spark, "token-files")
    write_token_files(docs, out, tokenizer_file(VOCABULARY))
    return read_token_files(spark, out, with_ids=False)
