"""Ordinal quality grades by cumulative-link regression on hashed text.

Graded ratings are ordered: a text rated 0 is worse than one rated 1, not just
different. One set of weights gives a text a score, and ordered thresholds cut
the scale into grades: the chance of a grade above the k-th is
``sigmoid(score - threshold[k])``. The fitted model gives every document its
expected grade and the chances of reaching each grade, by which it is selected.

A text's features are hashed properties of its words: the word, its first
letters (inflected and compound words share them), the marks at its end, its
case, and whether it repeats the word before. They count relative to the square
root of the text's length, so one bad word weighs much in a short text, and long
texts are judged by how often such words return.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from itertools import chain
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.texts import map_texts, ranges, read_documents
from ratelens.sources.inputs import table_path

BUCKETS = 1 << 18
FEATURES = 5
FIT_ROWS = 4_500
SEEN_IN = 4
STEPS = 80
# where the highest threshold starts: a text of neutral words scores 0 and is a good one until its words say otherwise
NEUTRAL = -3.0
WORDS_KEPT = 300_000
# the highest bucket belongs to words that repeat the one before
REPEAT = BUCKETS - 1
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def word_features(word: bytes) -> tuple[int, ...]:
    """The ``FEATURES`` hash buckets of one word."""
    bare = word.strip(_MARKS)
    low = bare.decode("utf-8", "replace").lower()
    case = b"upper" if len(low) > 1 and bare.isupper() else b"other"
    parts = (b"w" + low.encode(), b"4" + low[:4].encode(), b"5" + low[:5].encode(), b"m" + word[len(word.rstrip(_MARKS)):], b"c" + case)
    return tuple(crc32(p) % (BUCKETS - 1) for p in parts)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class GradeModel:
    """Shared weights, the grades in order and the thresholds between them."""

    weights: np.ndarray
    grades: list[float]
    thresholds: np.ndarray
    known: dict[bytes, float] = field(default_factory=dict)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        known, weights = self.known, self.weights
        if len(known) > WORDS_KEPT:
            known.clear()
        lists = [t.split() for t in texts]
        new = set(chain.from_iterable(lists)).difference(known)
        if new:
            at = np.array([word_features(w) for w in new])
            known.update(zip(new, weights[at].sum(axis=1).tolist()))
        repeat = float(weights[REPEAT])
        return np.array([(sum([known[w] for w in ws]) + repeat * sum(map(eq, ws, ws[1:]))) / max(1, len(ws)) ** 0.5 for ws in lists])

    def reaches(self, scores: np.ndarray) -> np.ndarray:
        """Chance of each grade above the lowest, or a better one; a row per text."""
        return sigmoid(scores[:, None] - self.thresholds[None, :])


def fit(texts: list[bytes], grades: list[float], steps: int = STEPS, lasso: float = 1e-3) -> GradeModel:
    """Fit the model to graded texts by gradient steps on all of them; grades count alike, however many texts have them."""
    levels = sorted(set(grades))
    weights = np.zeros(BUCKETS)
    if len(levels) < 2:
        return GradeModel(weights, levels, np.zeros(0))
    y = np.searchsorted(levels, grades)
    numbers: dict[bytes, int] = {}
    words, counts, lengths, repeats = [], [], [], []
    for text in texts:
        ws = text.split()
        seen = Counter(ws)
        words.append([numbers.setdefault(w, len(numbers)) for w in seen])
        counts.append(list(seen.values()))
        lengths.append(max(1, len(ws)))
        repeats.append(sum(map(eq, ws, ws[1:])))
    scale = 1 / np.sqrt(np.array(lengths, dtype=float))
    doc = np.repeat(np.arange(len(texts)), [len(w) for w in words])
    word = np.fromiter(chain.from_iterable(words), dtype=np.int32, count=len(doc))
    value = np.fromiter(chain.from_iterable(counts), dtype=np.float64, count=len(doc)) * scale[doc]
    repeated = np.array(repeats) * scale
    at = np.array([word_features(w) for w in numbers], dtype=np.int32).reshape(-1, FEATURES)
    # a property of a few texts only says more about them than about their grade
    often = np.bincount(at.ravel(), weights=np.repeat(np.bincount(word, minlength=len(at)), FEATURES), minlength=BUCKETS) >= SEEN_IN
    often[REPEAT] = True
    share = 1 / np.bincount(y)[y] / len(levels)

    # thresholds are kept as the first one and the logs of the gaps, which keeps them in order
    cuts = np.full(len(levels) - 1, 0.7)
    cuts[0] = NEUTRAL - 2 * (len(levels) - 2)
    params = [weights, cuts]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        gaps = np.exp(cuts[1:])
        thresholds = cuts[0] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(doc, weights=value * weights[at].sum(axis=1)[word], minlength=len(texts)) + weights[REPEAT] * repeated
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper, lower = sigmoid(edges[y + 1] - score), sigmoid(edges[y] - score)
        chance = np.maximum(upper - lower, 1e-12)
        slope_up, slope_low = upper * (1 - upper) / chance * share, lower * (1 - lower) / chance * share
        to_score = slope_up - slope_low
        to_word = np.bincount(word, weights=value * to_score[doc], minlength=len(at))
        to_weights = np.bincount(at.ravel(), weights=np.repeat(to_word, FEATURES), minlength=BUCKETS)
        to_weights[REPEAT] += repeated @ to_score
        to_edges = np.bincount(y, weights=slope_low, minlength=len(levels))[1:] - np.bincount(y, weights=slope_up, minlength=len(levels))[:-1]
        to_cuts = np.concatenate([[to_edges.sum()], np.cumsum(to_edges[::-1])[::-1][1:] * gaps])
        for p, g, m, v, rate, shrink in zip(params, (to_weights * often, to_cuts), first, second, (0.2, 0.05), (lasso, 0.0)):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            pace = rate / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            p -= pace * m / (1 - 0.9**step)
            # weights that explain less than ``lasso`` of the loss stay at exactly 0
            p[:] = np.sign(p) * np.maximum(np.abs(p) - pace * shrink, 0)
    return GradeModel(weights, levels, cuts[0] + np.concatenate([[0.0], np.cumsum(np.exp(cuts[1:]))]))


def fit_grades(docs: DataFrame, ratings: DataFrame, rows: int = FIT_ROWS) -> GradeModel:
    """Fit a model to rated documents; ``ratings`` has doc_id and grade.

    At most ``rows`` rated documents are used, the same number of each grade,
    chosen by their id's hash; their texts are the only ones that reach the
    driver. Ratings that are NULL or of no document are left out.
    """
    rated = ratings.where("grade is not null and doc_id is not null").select("doc_id", F.col("grade").cast("double").alias("grade"))
    # before the choice, or ratings of other documents would take up its places
    rated = rated.join(docs.select("doc_id"), "doc_id", "left_semi")
    levels = [r.grade for r in rated.select("grade").distinct().collect()]
    picked = [rated.where(F.col("grade") == g).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max(1, rows // len(levels))) for g in sorted(levels)]
    if not picked:
        return fit([], [])
    some = picked[0]
    for more in picked[1:]:
        some = some.union(more)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = texts.join(F.broadcast(some), "doc_id").orderBy("doc_id", "grade").select("text", "grade").collect()
    return fit([bytes(r.text) for r in found], [r.grade for r in found])


def grade_documents(docs: DataFrame, model: GradeModel, least: float = 0.5, with_row: bool = False) -> DataFrame:
    """Expected grade and selection of every document.

    Returns doc_id, expected_grade, tail (the chance of each grade above the
    lowest, or a better one, in order) and kept: whether the best grade has at
    least the chance ``least``. NULL and empty texts score 0 like texts of
    neutral words. A model that saw fewer than two grades keeps everything.
    Repeated rows are judged alike; other columns are ignored, or returned
    together in ``row`` if ``with_row`` is set.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(texts: list[bytes]) -> dict[str, object]:
        m = shared.value
        tail = m.reaches(m.scores(texts))
        steps = np.diff(m.grades) if len(m.grades) > 1 else np.zeros(0)
        expected = tail @ steps + m.grades[0] if m.grades else [None] * len(texts)
        best = tail[:, -1] if tail.shape[1] else np.ones(len(texts))
        return {"expected_grade": expected, "tail": tail.tolist(), "kept": (best >= least).tolist()}

    kinds = {"expected_grade": pa.float64(), "tail": pa.list_(pa.float64()), "kept": pa.bool_()}
    return map_texts(docs, work, kinds, "expected_grade double, tail array<double>, kept boolean", with_row=with_row)


def label_grade() -> Column:
    """The grade of a row of labels: 0 for a toxic text, 1 for a poor one, 2 for a good one; NULL if a label is missing."""
    return F.when(F.col("toxic") == 1, 0).when((F.col("quality") == 0) & (F.col("toxic") == 0), 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "labels")).select("doc_id", label_grade().alias("grade"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade all documents with a model fitted to the labelled ones."""
    docs = read_documents(spark, folder)
    return grade_documents(docs, fit_grades(docs, read_ratings(spark, folder)))
