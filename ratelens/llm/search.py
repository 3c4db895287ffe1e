"""Ranked lexical search over an index in strata of equal document length.

A term's part in a document's score depends on how often the document has it and
on the document's length, which counts only through a normaliser ``m``. Documents
with the same ``m`` form a stratum. In it a term's postings lie together by their
frequency, so its part is worked out once per frequency and not per document.

The highest part of each term in a stratum, added up, bounds the score of every
document there. A search visits strata in the order of their bounds and stops at the
first that cannot reach the results it already has.

Workers index the documents of a range of lengths and search them for all queries.
Only their best documents meet, for each query, at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.llm.components import new_folder, stored
from ratelens.llm.texts import expand, map_texts, ranges, read_documents
from ratelens.sources.inputs import table_path

TOP = 20
# texts of queries that are searched together: their terms are sent to every worker
QUERY_BYTES = 4 << 20
# postings that a worker indexes at once
SEGMENT_POSTINGS = 4_000_000
# documents that a search looks at before it compares bounds again; doubled each time
FIRST_VISIT = 1_000
# letters, digits and everything outside ASCII make up terms; A-Z are lower-cased
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
LAST_ID = np.iinfo(np.int64).max


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_TERMS).split()


class Queries:
    """Queries as numbered terms with the number of times that each has them."""

    def __init__(self, rows: list[tuple[int | None, bytes]]):
        counted = [(item_id, Counter(terms_of(text))) for item_id, text in rows]
        self.numbers = {t: i for i, t in enumerate(sorted({t for _, c in counted for t in c}))}
        self.items = [(item_id, np.array([self.numbers[t] for t in c], dtype=np.int64), np.array(list(c.values()), dtype=np.int64)) for item_id, c in counted]


def query_blocks(items: DataFrame, limit: int = QUERY_BYTES) -> Iterator[Queries]:
    """The queries in blocks of bounded text size, so that neither driver nor workers hold more of them at once."""
    held, size = [], 0
    for row in items.select("item_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).toLocalIterator():
        if held and size + len(row.text) > limit:
            yield Queries(held)
            held, size = [], 0
        held.append((row.item_id, bytes(row.text)))
        size += len(row.text)
    if held:
        yield Queries(held)


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document its id, its number of terms n, and those in ``numbers`` with their frequencies."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def work(texts: list[bytes]) -> dict[str, object]:
        lists = [terms_of(t) for t in texts]
        known, size = shared.value, len(shared.value) + 1
        starts = ranges(np.array([len(x) for x in lists], dtype=np.int64))
        found = np.fromiter((known.get(t, -1) for x in lists for t in x), dtype=np.int64, count=int(starts[-1]))
        at = np.flatnonzero(found >= 0)
        pairs, often = np.unique((np.searchsorted(starts, at, "right") - 1) * size + found[at], return_counts=True)
        offsets = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) * size), pa.int32())
        return {"n": np.diff(starts), "terms": pa.ListArray.from_arrays(offsets, pa.array(pairs % size, pa.int32())), "tfs": pa.ListArray.from_arrays(offsets, pa.array(often, pa.int32()))}

    kinds = {"n": pa.int64(), "terms": pa.list_(pa.int32()), "tfs": pa.list_(pa.int32())}
    return map_texts(docs.select(F.col("doc_id").cast("bigint"), "text"), work, kinds, "n bigint, terms array<int>, tfs array<int>")


class StratifiedIndex:
    """Postings of some documents by term, stratum and frequency."""

    def __init__(self, doc_ids: np.ndarray, m: np.ndarray, starts: np.ndarray, terms: np.ndarray, tfs: np.ndarray):
        self.doc_ids = doc_ids
        strata, stratum = np.unique(m, return_inverse=True)
        self.sizes = np.bincount(stratum, minlength=len(strata))
        owner = np.repeat(np.arange(len(doc_ids)), np.diff(starts))
        order = np.lexsort((tfs, stratum[owner], terms))
        self.docs, term, stratum, tf = owner[order], terms[order].astype(np.int64), stratum[owner][order], tfs[order].astype(np.int64)
        # a run is the postings of one term with one frequency in one stratum, a list all runs of the term there
        new_list = (np.diff(term, prepend=-1) != 0) | (np.diff(stratum, prepend=-1) != 0)
        runs = np.flatnonzero(new_list | (np.diff(tf, prepend=-1) != 0))
        self.runs = np.append(runs, len(order))
        self.impact = 1_000_000_000 * tf[runs] // (1000 * tf[runs] + 12 * strata[stratum[runs]].astype(np.int64))
        lists = np.flatnonzero(new_list[runs])
        self.lists = np.append(lists, len(runs))
        self.term, self.stratum = term[runs[lists]], stratum[runs[lists]]
        self.top = self.impact[self.lists[1:] - 1]
        self.scores = np.zeros(len(doc_ids), dtype=np.int64)

    def search(self, terms: np.ndarray, weights: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``top`` best documents, equal scores by ascending id."""
        low, high = np.searchsorted(self.term, terms), np.searchsorted(self.term, terms, "right")
        lists = np.arange((high - low).sum()) + np.repeat(low - ranges(high - low)[:-1], high - low)
        weight, stratum = np.repeat(weights, high - low), self.stratum[lists]
        bounds = np.zeros(len(self.sizes), dtype=np.int64)
        np.add.at(bounds, stratum, weight * self.top[lists])
        order = np.argsort(-bounds, kind="stable")
        ranked, seen = -bounds[order], np.cumsum(self.sizes[order])
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        place = place[stratum]

        ids, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        at, visit = 0, FIRST_VISIT
        # strata before this place can still hold a result
        while at < (last := int(np.searchsorted(ranked, -least, "right"))):
            until = min(last, 1 + int(np.searchsorted(seen, (seen[at - 1] if at else 0) + visit)))
            here = (at <= place) & (place < until)
            runs = expand(self.lists, lists[here])
            parts = self.impact[runs] * np.repeat(weight[here], np.diff(self.lists)[lists[here]])
            docs = self.docs[expand(self.runs, runs)]
            np.add.at(self.scores, docs, np.repeat(parts, np.diff(self.runs)[runs]))
            found = np.flatnonzero(self.scores >= least)
            ids, scores = np.append(ids, self.doc_ids[found]), np.append(scores, self.scores[found])
            self.scores[docs] = 0
            best = np.lexsort((ids, -scores))[:top]
            ids, scores = ids[best], scores[best]
            if len(ids) == top:
                least = int(scores[-1])
            at, visit = until, 2 * visit
        return ids, scores


def _search_segments(weighted: list[tuple[np.ndarray, np.ndarray]], top: int):
    """The work on one range of document lengths: rows (item, doc_id, score)."""

    def segment(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        doc_ids = table["doc_id"].fill_null(LAST_ID).to_numpy()
        starts = ranges(table["terms"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False))
        terms, tfs = (table[c].combine_chunks().flatten().to_numpy() for c in ("terms", "tfs"))
        index = StratifiedIndex(doc_ids, table["m"].to_numpy(), starts, terms, tfs)
        for item, (asked, weights) in enumerate(weighted):
            ids, scores = index.search(asked, weights, top)
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)], names=["item", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column(2).flatten())
            if size >= SEGMENT_POSTINGS:
                yield from segment(held)
                held, size = [], 0
        if size:
            yield from segment(held)

    return run


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``top`` highest-scoring documents of every query.

    Terms are runs of letters, digits and characters outside ASCII. With N documents that
    have a term and L terms in them all, a term in df documents weighs w = floor(1000 ln((2N + 2) / (2df + 1)));
    a document of n terms has m = 75 + 25nN div L; a term that it has tf times adds
    w * (10**9 tf div (1000tf + 12m)) for each time that the query has it.

    ``items`` has item_id and text. Returns item_id, rank (from 1), doc_id and score,
    for scores above 0 only; equal scores rank by ascending doc_id, NULL last. NULL and
    empty texts have no terms. Rows that repeat a doc_id are ranked each, and rows that repeat an
    item_id are queries of their own. Other columns are ignored; empty tables
    give an empty result.
    """
    spark = docs.sparkSession
    root, out = new_folder(spark, "search"), []
    for block, queries in enumerate(query_blocks(items, query_bytes)):
        counted = stored(count_terms(docs, queries.numbers).where("n > 0"), f"{root}/terms-{block}")
        total = counted.agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("terms")).first()
        # one number for each term of the block
        held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weight = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(queries.numbers))], dtype=np.int64)
        weighted = [(terms, often * weight[terms]) for _, terms, often in queries.items]

        m = F.expr(f"75 + (25 * n * {total.docs}L) div {total.terms or 1}L")
        strata = counted.where(F.size("terms") > 0).select("doc_id", m.alias("m"), "terms", "tfs").repartitionByRange("m", "doc_id").sortWithinPartitions("m")
        found = strata.mapInArrow(_search_segments(weighted, top), "item bigint, doc_id bigint, score bigint")
        best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        names = spark.createDataFrame([(i, item_id) for i, (item_id, *_) in enumerate(queries.items)], "item bigint, item_id bigint")
        out.append(ranked.join(names, "item").select("item_id", "rank", F.nullif("doc_id", F.lit(int(LAST_ID))).alias("doc_id"), "score"))
    if not out:
        return spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    every = out[0]
    for more in out[1:]:
        every = every.union(more)
    return every


def document_search(spark: SparkSession, folder: str) -> DataFrame:
    """For every benchmark item the 20 documents that match its terms best."""
    return search_documents(read_documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))
