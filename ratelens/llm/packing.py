"""Packing documents into training sequences by reciprocal-capacity classes.

A piece of ``n`` ids is of class ``k`` if ``k`` such pieces fit into a sequence,
but not ``k + 1``. Every sequence of a class takes exactly ``k`` pieces, so it is
complete as soon as they are counted: workers fill their sequences by themselves,
without looking for the best fit and without knowing of each other.

Space is lost where a piece is much shorter than the ``k``-th part of a sequence.
Such a piece gives off the ``k + 1``-th part of a sequence, which leaves no gap in
its own class, and the short rest goes on to a class of many pieces.

What a worker has left at the end, fewer than ``k`` pieces of each class, is
filled in further rounds by ever fewer workers. The last one closes the remaining
sequences, each piece going into the first with enough room.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.components import new_folder, stored
from ratelens.llm.encoding import load_tokenizer, share_tokenizer, tokenizer_file
from ratelens.llm.texts import read_documents, slices

VOCABULARY = "word_bpe_49k.json"
CAPACITY = 4096
END_ID = 2
# a piece is cut if it would waste more than this share of its document
WASTE = 1 / 64
LEAST_PIECE = 16
# workers whose leftovers one worker of the next round takes
MERGED = 64
WORDS_KEPT = 500_000

PIECE = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary, worker int"
NAMES = [c.split()[0] for c in PIECE.split(", ")]
KINDS = {"bigint": pa.int64(), "binary": pa.binary(), "int": pa.int32()}


def cut_lengths(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces into which a document of so many ids is cut, in order."""
    lengths, rest = [capacity] * (tokens // capacity), tokens % capacity
    while rest:
        fits = capacity // rest
        size = next((s for s in (capacity // (fits + 1), capacity // (fits + 2)) if rest - s >= LEAST_PIECE), 0)
        if not size or capacity / fits - rest <= WASTE * tokens:
            return lengths + [rest]
        lengths.append(size)
        rest -= size
    return lengths


class Sequences:
    """The sequences that one worker is filling, one open sequence for each class.

    Pieces are lists in the order of ``NAMES``; their sequence and offset are set here.
    """

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[list]] = {}

    def close(self, pieces: list[list]) -> list[list]:
        offset = 0
        for piece in pieces:
            piece[5], piece[6] = self.next_id, offset
            offset += piece[2]
        self.next_id += 1
        return pieces

    def add(self, piece: list) -> list[list]:
        """Take a piece; returns the pieces of its sequence once that is full."""
        fits = self.capacity // piece[2]
        held = self.open.setdefault(fits, [])
        held.append(piece)
        return self.close(self.open.pop(fits)) if len(held) == fits else []

    def left(self) -> list[list]:
        return list(chain.from_iterable(self.open.values()))

    def close_rest(self) -> list[list]:
        """Put what is left, long pieces first, into the first sequence that has room."""
        bins: list[list[list]] = []
        room = np.zeros(0, dtype=np.int64)
        for piece in sorted(self.left(), key=lambda p: -p[2]):
            fit = np.flatnonzero(room >= piece[2])
            if not len(fit):
                bins.append([])
                room = np.append(room, self.capacity)
                fit = [len(bins) - 1]
            bins[fit[0]].append(piece)
            room[fit[0]] -= piece[2]
        return list(chain.from_iterable(map(self.close, bins)))


class WordIds:
    """Token ids of texts in a vocabulary that drops white space, so that each word encodes by itself."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        known, words = self.known, [t.split() for t in texts]
        new = list(set(chain.from_iterable(words)).difference(known))
        encoded = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in new], add_special_tokens=False)
        known.update(zip(new, [array("I", e.ids).tobytes() for e in encoded]))
        return [b"".join([known[w] for w in ws]) for ws in words]


@lru_cache(maxsize=1)
def _word_ids(text: str) -> WordIds:
    return WordIds(load_tokenizer(text))


def _batch(pieces: list[list]) -> pa.RecordBatch:
    columns = zip(*pieces) if pieces else [[]] * len(NAMES)
    return pa.RecordBatch.from_arrays([pa.array(c, KINDS[k.split()[1]]) for c, k in zip(columns, PIECE.split(", "))], names=NAMES)


def _fill(pieces: Iterable[list], capacity: int, turn: int, last: bool) -> Iterator[pa.RecordBatch]:
    """Pieces with their sequence; those left without one follow at the end."""
    worker = TaskContext.get().partitionId()
    # rounds and workers number their sequences apart
    sequences = Sequences(capacity, (turn << 56) + (worker << 32))
    done: list[list] = []
    for piece in pieces:
        done += sequences.add(piece)
        if len(done) >= 10_000:
            yield _batch(done)
            done = []
    rest = sequences.close_rest() if last else sequences.left()
    for piece in rest:
        piece[8] = worker
    yield _batch(done + rest)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """Cut documents into pieces and place them in sequences of at most ``capacity`` ids.

    ``tokenizer`` is the path of a tokenizers JSON file that drops white space. Every
    document is closed by ``end_id``. Returns one row per piece: doc_id, start (ids of its
    document before it), length, ids_crc32, doc_tokens, sequence_id (unique, with
    gaps between workers), offset (in its sequence) and the ids, as little-endian
    32-bit integers, which ``with_ids=False`` leaves out.

    A NULL or empty text is an end id alone. Rows that repeat a doc_id are packed
    each, and so are rows without one. Other columns are ignored; an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    root, shared = new_folder(spark, "packing"), share_tokenizer(spark, tokenizer)
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for first, stop in slices(texts):
                for doc_id, ids in zip(doc_ids[first:stop], _word_ids(shared.value).encode(texts[first:stop])):
                    ids += end
                    start, total = 0, len(ids) // 4
                    for length in cut_lengths(total, capacity):
                        part = ids[4 * start:4 * (start + length)]
                        yield [doc_id, start, length, zlib.crc32(part), total, None, None, part if with_ids else None, None]
                        start += length

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    filled = stored(texts.mapInArrow(lambda batches: _fill(pieces(batches), capacity, 0, False), PIECE), f"{root}/round-0")
    packed, turn = filled.where("sequence_id IS NOT NULL"), 0
    while (most := filled.where("sequence_id IS NULL").agg(F.max("worker")).first()[0]) is not None:
        turn, workers = turn + 1, most // MERGED + 1
        rows = filled.where("sequence_id IS NULL").repartition(workers, F.floor(F.col("worker") / MERGED))

        def refill(batches: Iterator[pa.RecordBatch], turn: int = turn, last: bool = workers == 1) -> Iterator[pa.RecordBatch]:
            held = (list(row) for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
            return _fill(held, capacity, turn, last)

        filled = stored(rows.mapInArrow(refill, PIECE), f"{root}/round-{turn}")
        packed = packed.union(filled.where("sequence_id IS NOT NULL"))
    return packed.drop("worker", *["ids"] * (not with_ids))


def padded_length(length: Column, capacity: int = CAPACITY) -> Column:
    """The length to which a sequence is padded: the full one, unless its own is a power of two."""
    return F.when(F.bit_count(length) == 1, length).otherwise(capacity)


def packed_sequences(pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0) -> DataFrame:
    """The sequences themselves: sequence_id, length without padding, and the padded ids as binary.

    ``pieces`` are those of ``pack_documents``. A sequence's pieces, at most ``capacity``, meet in one row.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part.ids))
    pad = F.unhex(F.repeat(F.lit(np.array([pad_id], dtype="<u4").tobytes().hex()), (padded_length(F.col("length"), capacity) - F.col("length")).cast("int")))
    return joined.select("sequence_id", "length", F.concat(ids, pad).alias("ids"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_documents(spark, folder), tokenizer_file(VOCABULARY), with_ids=False)
