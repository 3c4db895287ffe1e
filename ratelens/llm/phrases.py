"""Removal of passages that an earlier document already has.

Two documents share a passage of ``WINDOW`` words or more exactly when they
share a window of that many consecutive words. Hashing every window of every
document would move more data than the documents themselves, so windows are only
looked at where a recurring phrase lies in them:

1. of the phrases (runs of ``PHRASE`` words) in each window, the one with the
   smallest hash is filed; equal windows file the same phrase;
2. phrases filed by two documents or more are recurring ones;
3. documents with such phrases are streamed in shards. Each shard compiles its
   phrases into an Aho-Corasick automaton over word numbers, which finds all
   their occurrences in one pass, and the windows around them are hashed;
4. a window that starts in a smaller document as well is confirmed, and its words go.

Documents whose words all equal an earlier document's are settled before step 2,
so that large groups of copies cost one row each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.components import new_folder, stored
from ratelens.llm.joins import join_counted
from ratelens.llm.texts import map_texts, ranges, read_documents, slices

WINDOW = 50
PHRASE = 16
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
NO_WORDS = hashlib.sha256(b"").hexdigest()


class Numbered:
    """The words of consecutive texts as numbers, with a 64-bit hash of each different word."""

    def __init__(self, texts: list[list[bytes]]):
        numbers = {w: i for i, w in enumerate(set(chain.from_iterable(texts)))}
        self.starts = ranges(np.array([len(t) for t in texts], dtype=np.int64))
        self.ids = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), dtype=np.int64, count=int(self.starts[-1]))
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), dtype=np.uint64, count=len(numbers))[self.ids]

    def runs(self, length: int, base: int = BASES[0]) -> np.ndarray:
        """A hash of the ``length`` words from each word on, as far as they exist."""
        out, done, power, block, size = None, 0, base, self.hashes, 1
        while size <= length:
            if length & size:
                part = block[done:]
                n = len(self.ids) - done - size + 1
                if n <= 0:
                    return np.zeros(0, np.uint64)
                # the words so far move up by as many places as the new ones take
                out = part[:n] if out is None else out[:n] * np.uint64(power) + part[:n]
                done += size
            if 2 * size <= length:
                block = block[: max(0, len(block) - size)] * np.uint64(power) + block[size:]
            power = power * power % (1 << 64)
            size *= 2
        return out ^ (out >> np.uint64(31))

    def inside(self, length: int) -> np.ndarray:
        """Whether the ``length`` words from each word on belong to one text."""
        n = len(self.ids)
        ends = np.repeat(self.starts[1:], np.diff(self.starts))
        return (np.arange(n) + length <= ends)[: max(0, n - length + 1)]


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - (width - size)], values[width - size:]) if width > size else values


def filed_phrases(words: Numbered, window: int, phrase: int) -> np.ndarray:
    """Positions of the phrases with the smallest hash of any window around them."""
    whole = words.inside(window)
    if not whole.any():
        return np.zeros(0, np.int64)
    keys = words.runs(phrase)
    width = window - phrase + 1
    least = np.where(whole, sliding(keys, width, np.minimum), np.uint64(0))
    edge = np.zeros(width - 1, np.uint64)
    # the largest minimum among the windows around a phrase is its own hash only if it is some window's smallest
    most = sliding(np.concatenate([edge, least, edge]), width, np.maximum)
    return np.flatnonzero((most == keys) & (keys > 0))


def _prints(docs: DataFrame, window: int, phrase: int) -> DataFrame:
    """Per document: number and checksum of its words, and hash and place of its filed phrases."""

    def work(texts: list[bytes]) -> dict[str, object]:
        lists = [t.split() for t in texts]
        words = Numbered(lists)
        at = filed_phrases(words, window, phrase)
        keys = words.runs(phrase)[at].view(np.int64) if len(at) else np.zeros(0, np.int64)
        # a text files a phrase once, however often it repeats it: the automaton finds the other places
        text = np.searchsorted(words.starts, at, "right") - 1
        once = np.sort(np.unique(np.stack([text, keys]), axis=1, return_index=True)[1]) if len(at) else np.zeros(0, np.int64)
        at, keys = at[once], keys[once]
        cuts = np.searchsorted(at, words.starts)
        places = at - np.repeat(words.starts[:-1], np.diff(cuts))
        offsets = pa.array(cuts, pa.int32())
        return {
            "n_words": [len(w) for w in lists],
            "sha256": [hashlib.sha256(b" ".join(w)).hexdigest() for w in lists],
            "keys": pa.ListArray.from_arrays(offsets, pa.array(keys)),
            "places": pa.ListArray.from_arrays(offsets, pa.array(places, pa.int64())),
        }

    kinds = {"n_words": pa.int64(), "sha256": pa.string(), "keys": pa.list_(pa.int64()), "places": pa.list_(pa.int64())}
    return map_texts(docs, work, kinds, "n_words bigint, sha256 string, keys array<bigint>, places array<bigint>")


def _windows(marked: DataFrame, window: int, phrase: int) -> DataFrame:
    """(doc_id, first, h, l): the windows around every occurrence of recurring phrases, with their 96-bit hash."""

    def shard(ids: np.ndarray, texts: list[bytes], places: list[np.ndarray]) -> pa.RecordBatch:
        words = Numbered([t.split() for t in texts])
        numbers = words.ids.tolist()
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for start, at in zip(words.starts.tolist(), places):
            for p in at:
                automaton.add_word(tuple(numbers[start + p : start + p + phrase]), phrase)
        automaton.make_automaton()
        around = np.zeros(len(numbers) + 1, dtype=np.int64)
        for start, end in zip(words.starts[:-1].tolist(), words.starts[1:].tolist()):
            if end - start < window:
                continue
            last = np.array([i for i, _ in automaton.iter(tuple(numbers[start:end]))], dtype=np.int64) + start
            # the windows that hold a phrase start between these words
            np.add.at(around, np.maximum(last + 1 - window, start), 1)
            np.add.at(around, last - phrase + 2, -1)
        whole = words.inside(window)
        at = np.flatnonzero((np.cumsum(around)[: len(whole)] > 0) & whole)
        text = np.searchsorted(words.starts, at, "right") - 1
        high, low = words.runs(window)[at], words.runs(window, BASES[1])[at] >> np.uint64(32)
        return pa.RecordBatch.from_arrays([pa.array(ids[text]), pa.array((at - words.starts[text]).astype(np.int32)), pa.array(high.view(np.int64)), pa.array(low.astype(np.uint32).view(np.int32))], names=["doc_id", "first", "h", "l"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, places = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_pylist(), batch.column(2).to_pylist()
            for a, b in slices(texts):
                yield shard(ids[a:b], texts[a:b], places[a:b])

    return marked.select("doc_id", "text", "places").mapInArrow(run, "doc_id bigint, first int, h bigint, l int")


def _cut(marked: DataFrame, window: int) -> DataFrame:
    """What is left of documents without the words of the windows that start at ``firsts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"removed": [], "kept": [], "passages": []}
            for text, firsts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = text.split()
                passages: list[dict] = []
                for first in sorted(firsts):
                    if passages and first <= passages[-1]["end"]:
                        passages[-1]["end"] = first + window
                    else:
                        passages.append({"first": first, "end": first + window})
                edges = [0, *chain.from_iterable((p["first"], p["end"]) for p in passages), len(words)]
                rest = list(chain.from_iterable(words[a:b] for a, b in zip(edges[::2], edges[1::2])))
                out["removed"].append(len(words) - len(rest))
                out["kept"].append(hashlib.sha256(b" ".join(rest)).hexdigest())
                out["passages"].append(passages)
            kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out["removed"], pa.int64()), pa.array(out["kept"], pa.string()), pa.array(out["passages"], kind)], names=["doc_id", "removed", "kept", "passages"])

    return marked.mapInArrow(run, "doc_id bigint, removed bigint, kept string, passages array<struct<first: bigint, end: bigint>>")


def remove_repeats(docs: DataFrame, window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """Remove the words of every window that also starts in a document with a smaller doc_id.

    Returns doc_id, n_words, n_removed, kept_sha256 (of the words left, joined by
    single spaces) and passages (first word and end of each removed stretch).
    Windows are judged on the texts as given, not on what is left of them.

    A NULL text has no words, and a text of fewer than ``window`` words keeps all
    of them. Repetition inside one document is left alone. A row that repeats another's
    doc_id is taken for a copy of it, text included, and gets the same result; one
    without a doc_id loses nothing and takes nothing from others. Other columns are
    ignored; an empty table gives an empty result.
    """
    root = new_folder(docs.sparkSession, "repeats")
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    prints = stored(_prints(docs.withColumn("doc_id", F.col("doc_id").cast("bigint")), window, phrase), f"{root}/prints")
    number = F.count(F.lit(1)).alias("n")
    originals = prints.where(F.col("n_words") >= window).groupBy("sha256").agg(F.min("doc_id").alias("original"), number).where("n > 1")
    originals = stored(originals, f"{root}/originals")
    later = stored(join_counted(prints.select("doc_id", "sha256"), originals, ["sha256"]).where("doc_id > original").select("doc_id").distinct(), f"{root}/copies")

    filed = prints.join(later, "doc_id", "left_anti").select("doc_id", F.explode(F.arrays_zip("keys", "places")).alias("p")).select("doc_id", "p.keys", "p.places")
    filed = stored(filed, f"{root}/filed")
    recurring = filed.groupBy("keys").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), number).where("a < b").select("keys", "n")
    recurring = stored(recurring, f"{root}/recurring")
    places = join_counted(filed, recurring, ["keys"]).groupBy("doc_id").agg(F.collect_list("places").alias("places"))
    marked = stored(texts.join(places, "doc_id"), f"{root}/marked")

    windows = stored(_windows(marked, window, phrase), f"{root}/windows")
    confirmed = windows.groupBy("h", "l").agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last"), number).where("original < last")
    confirmed = stored(confirmed.drop("last"), f"{root}/confirmed")
    firsts = join_counted(windows, confirmed, ["h", "l"]).where("doc_id > original").groupBy("doc_id").agg(F.collect_list("first").alias("firsts"))
    cut = _cut(marked.select("doc_id", "text").join(firsts, "doc_id"), window).dropDuplicates(["doc_id"])

    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("first"), F.col("n_words").alias("end")))
    copied = later.select("doc_id", F.lit(True).alias("copied"))
    return prints.select("doc_id", "n_words", "sha256").join(cut, "doc_id", "left").join(copied, "doc_id", "left").select(
        "doc_id", "n_words",
        F.when(F.col("copied"), F.col("n_words")).otherwise(F.coalesce("removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copied"), NO_WORDS).otherwise(F.coalesce("kept", "sha256")).alias("kept_sha256"),
        F.when(F.col("copied"), whole).otherwise(F.coalesce("passages", F.array().cast("array<struct<first: bigint, end: bigint>>"))).alias("passages"),
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages of 50 words or more that earlier ones have."""
    return remove_repeats(read_documents(spark, folder))
