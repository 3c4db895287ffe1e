"""Benchmark decontamination by a prefix-filtered join of word windows.

A benchmark item is cut into windows of consecutive words, and a document is hit
where a whole window occurs in it. Looking up every window at every word would
touch each window's every part, so the join works on short shingles instead:

1. the occurrences of every benchmark shingle are counted over all documents;
2. each window is filed under its rarest shingle only, its prefix in rarity
   order: a text that lacks the prefix cannot contain the window;
3. a document shingle that is some window's prefix fixes where the window would
   have to lie; positional and length bounds drop what would stick out of the text;
4. the remaining places are compared word by word over the whole window.

Documents are never shuffled. The benchmark's windows are broadcast in blocks of
a fixed size; a larger benchmark takes more blocks, each one pass over the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.texts import map_texts, ranges, read_documents, slices
from ratelens.sources.inputs import table_path

WINDOW = 13
SHINGLE = 3
BLOCK_BYTES = 8 << 20
# words are runs of ASCII digits, lower-cased ASCII letters and all other characters beyond ASCII
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def shingle_keys(ids: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit key of each run of ``length`` word numbers; equal runs have equal keys."""
    keys = ids[: len(ids) - length + 1].astype(np.uint64)
    for k in range(1, length):
        keys = (keys * _MIX) ^ (keys >> np.uint64(29)) ^ ids[k : len(ids) - length + 1 + k].astype(np.uint64)
    return keys


@dataclass
class Windows:
    """A block of benchmark windows, ready for lookups.

    ``numbers`` gives each benchmark word a number from 1; ``words`` has a row of
    word numbers for each distinct window, filled up with 0; ``items`` lists the
    benchmark items of a window from ``item_starts``.
    """

    numbers: dict[bytes, int]
    words: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_starts: np.ndarray

    @classmethod
    def build(cls, texts: list[bytes], window: int) -> Windows:
        numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[int]] = {}
        for item, text in enumerate(texts):
            ids = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)]
            for at in range(max(1, len(ids) - window + 1) if ids else 0):
                found.setdefault(tuple(ids[at : at + window]), set()).add(item)
        words = np.zeros((len(found), window), dtype=np.int64)
        for row, key in enumerate(found):
            words[row, : len(key)] = key
        lists = [sorted(v) for v in found.values()]
        return cls(numbers, words, (words > 0).sum(axis=1), np.array(list(chain.from_iterable(lists)), dtype=np.int64), ranges(np.array([len(v) for v in lists], dtype=np.int64)))

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the shingles of all windows whose shingles have this length, by offset, and those windows' rows."""
        size = np.minimum(self.lengths, SHINGLE)
        rows = np.flatnonzero(size == length)
        offsets = self.words.shape[1] - length + 1
        keys = np.stack([shingle_keys(self.words[rows, o : o + length].T, length)[0] for o in range(offsets)], axis=1) if len(rows) else np.zeros((0, offsets), np.uint64)
        return keys, rows

    def numbered(self, texts: list[list[bytes]]) -> np.ndarray:
        """Word numbers of consecutive texts; 0 for words that no benchmark item has."""
        return np.fromiter(map(self.numbers.get, chain.from_iterable(texts), repeat(0)), dtype=np.int64, count=sum(map(len, texts)))


@dataclass
class Prefixes:
    """Windows filed under their rarest shingle: sorted keys, with the window and the shingle's offset in it."""

    length: int
    keys: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray


def count_shingles(docs: DataFrame, shared, lengths: list[int]) -> dict[int, int]:
    """Occurrences in all documents of the shingles that the shared windows contain."""
    keys = {n: np.unique(shared.value.shingles(n)[0]) for n in lengths}
    wanted = docs.sparkSession.sparkContext.broadcast(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {n: np.zeros(len(k), dtype=np.int64) for n, k in wanted.value.items()}
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for first, last in slices(texts):
                # a break between texts keeps shingles inside them
                ids = shared.value.numbered([x for t in texts[first:last] for x in (words_of(t), [b""])])
                for n, known in wanted.value.items():
                    whole = np.flatnonzero(np.logical_and.reduce([ids[k : len(ids) - n + 1 + k] > 0 for k in range(n)])) if len(ids) >= n else np.zeros(0, np.int64)
                    if len(whole):
                        found = shingle_keys(ids, n)[whole]
                        at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                        totals[n] += np.bincount(at[known[at] == found], minlength=len(known))
        for n, counts in totals.items():
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"key": wanted.value[n][some].view(np.int64), "n": counts[some]})

    text = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    # one row per benchmark shingle of the block
    counts = text.mapInArrow(run, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).collect()
    return {r.key: r.n for r in counts}


def choose_prefixes(windows: Windows, counts: dict[int, int]) -> list[Prefixes]:
    """File every window under the shingle that occurs least often in the documents; the first one of equals."""
    out = []
    for length in range(1, SHINGLE + 1):
        keys, rows = windows.shingles(length)
        if not len(rows):
            continue
        seen, where = np.unique(keys, return_inverse=True)
        often = np.array([counts.get(k, 0) for k in seen.view(np.int64).tolist()], dtype=np.int64)[where].reshape(keys.shape)
        inside = np.arange(keys.shape[1])[None, :] + length <= windows.lengths[rows][:, None]
        offsets = np.where(inside, often, np.iinfo(np.int64).max).argmin(axis=1)
        prefix = keys[np.arange(len(rows)), offsets]
        order = np.argsort(prefix, kind="stable")
        out.append(Prefixes(length, prefix[order], rows[order], offsets[order]))
    return out


def find_windows(windows: Windows, prefixes: list[Prefixes], texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window occurrences in consecutive texts: first word (over all texts), window row, text."""
    ids = windows.numbered(texts)
    starts = ranges(np.array([len(t) for t in texts], dtype=np.int64))
    found = []
    for p in prefixes:
        if len(ids) < p.length:
            continue
        keys = shingle_keys(ids, p.length)
        known = np.flatnonzero(ids[: len(keys)] > 0)
        keys = keys[known]
        left, right = np.searchsorted(p.keys, keys, "left"), np.searchsorted(p.keys, keys, "right")
        hit = np.flatnonzero(right > left)
        many = (right - left)[hit]
        entry = np.repeat(left[hit] - ranges(many)[:-1], many) + np.arange(many.sum())
        place, row = np.repeat(known[hit], many), p.rows[entry]
        first = place - p.offsets[entry]
        text = np.searchsorted(starts, place, "right") - 1
        fits = (first >= starts[text]) & (first + windows.lengths[row] <= starts[text + 1])
        found.append(np.stack([first[fits], row[fits], text[fits]]))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    first, row, text = np.concatenate(found, axis=1)
    same = np.ones(len(first), dtype=bool)
    for k in range(windows.words.shape[1]):
        inside = k < windows.lengths[row]
        same &= ~inside | (ids[np.minimum(first + k, len(ids) - 1)] == windows.words[row, k])
    return first[same], row[same], text[same]


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document the benchmark items in it and the words they cover.

    ``benchmark`` has item_id and text. Returns doc_id, n_words, ``spans`` (first
    word and end of the covered stretches) and ``item_ids`` (as strings, sorted;
    an id that several rows share is listed once).

    A NULL text has no words, and an item without words matches nothing. A NULL
    item_id is written as an empty string. Other columns are ignored; an empty
    benchmark leaves every document clean. Every row is judged by itself, also if
    its doc_id is NULL or repeated.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    placed = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    parts = [_find_items(docs, placed.where(F.col("block") == b).collect(), window, blocks > 1) for b in range(blocks)]
    if blocks == 1:
        return parts[0]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    # rows alike in doc_id and text have the same result, so they are merged and then given back as often as they came
    merged = every.groupBy("doc_id", "sha256").agg(
        F.max("n_words").alias("n_words"),
        F.flatten(F.collect_set("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"),
        (F.count(F.lit(1)) / blocks).cast("int").alias("rows"),
    )
    return merged.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).drop("sha256", "rows", "row")


def _find_items(docs: DataFrame, rows: list, window: int, with_hash: bool = False) -> DataFrame:
    """``contamination`` for one block of benchmark rows, with the texts' sha256 if ``with_hash`` is set."""
    context = docs.sparkSession.sparkContext
    names = [r.item_id for r in rows]
    windows = Windows.build([bytes(r.text) for r in rows], window)
    shared = context.broadcast(windows)
    lengths = np.unique(np.minimum(windows.lengths, SHINGLE)).tolist()
    prefixes = context.broadcast((choose_prefixes(windows, count_shingles(docs, shared, lengths)) if lengths else [], names))

    def work(texts: list[bytes]) -> dict[str, object]:
        words = [words_of(t) for t in texts]
        filed, items = prefixes.value
        first, row, text = find_windows(shared.value, filed, words)
        spans: list[list[dict]] = [[] for _ in texts]
        found: list[list[str]] = [[] for _ in texts]
        if len(first):
            lengths = shared.value.lengths[row]
            starts = ranges(np.array([len(w) for w in words], dtype=np.int64))
            cover = np.zeros(starts[-1] + 1, dtype=np.int64)
            np.add.at(cover, first, 1)
            np.add.at(cover, first + lengths, -1)
            covered = np.cumsum(cover) > 0
            for t in np.unique(text).tolist():
                edges = np.flatnonzero(np.diff(covered[starts[t] : starts[t + 1]].astype(np.int8), prepend=0, append=0)).tolist()
                spans[t] = [{"first": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]
            seen = np.unique(np.stack([text, row]), axis=1)
            for t, r in seen.T.tolist():
                found[t] += [items[i] for i in shared.value.items[shared.value.item_starts[r] : shared.value.item_starts[r + 1]]]
        out = {"n_words": [len(w) for w in words], "spans": spans, "item_ids": [sorted(set(f)) for f in found]}
        return out | ({"sha256": [hashlib.sha256(t).hexdigest() for t in texts]} if with_hash else {})

    kinds = {"n_words": pa.int64(), "spans": pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])), "item_ids": pa.list_(pa.string())} | ({"sha256": pa.string()} if with_hash else {})
    return map_texts(docs, work, kinds, "n_words bigint, spans array<struct<first: bigint, end: bigint>>, item_ids array<string>" + (", sha256 string" if with_hash else ""))


def judged(found: DataFrame) -> DataFrame:
    """Sum up ``contamination``: n_hit, n_items, items_sha256 and whether a twentieth of the words or more is hit."""
    # spans of several blocks may overlap, so they are merged in order of their start
    merged = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).cast("bigint").alias("hit"), F.lit(0).cast("bigint").alias("end")),
        lambda a, s: F.struct(
            (a["hit"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["first"], a["end"]))).alias("hit"),
            F.greatest(a["end"], s["end"]).alias("end"),
        ),
    )
    hit = F.col("n_hit")
    return found.withColumn("n_hit", merged["hit"]).select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        ((hit > 0) & (hit * 20 >= F.col("n_words"))).alias("contaminated"),
    )


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "benchmark"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain passages of the benchmark, and how much of them."""
    return judged(contamination(read_documents(spark, folder), read_benchmark(spark, folder)))
