"""Quality rules on tokeniser fertility.

A public vocabulary encodes ordinary text of its languages in a characteristic
way. Markup, symbol noise, broken encodings and repetition do not fit it: they
take more tokens per character, fall back to single bytes, or use few different
tokens. What is ordinary differs between languages, so every language gets
rejection bands of its own from the measures of all its documents. A language with
too few documents to tell what is ordinary shares the bands of all languages together.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.components import new_folder, stored
from ratelens.llm.encoding import tokenizer_file
from ratelens.llm.phrases import Numbered
from ratelens.llm.texts import group_sums, map_texts, ranges, read_documents

VOCABULARY = "piece_bpe_32k.model"
LEAST_WORDS = 10
REPEAT_WINDOW = 5
BAND_WIDTH = 3.0
LEAST_DOCUMENTS = 100
STRETCH = 128
WORDS_KEPT = 300_000
_SYMBOLS, _SPACE = b"#*$%&|<>", b" \t\n\r\x0b\x0c"
# bytes of a UTF-8 character after its first
_INNER = bytes(range(0x80, 0xC0))
MEASURES = ("chars_per_token", "byte_share", "evenness")


class PieceMemory:
    """Token ids of words in a sentencepiece vocabulary, remembered; byte tokens are known by their names."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.get_piece_size())])
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[list[bytes]]) -> list[bytes]:
        known = self.known
        if len(known) > WORDS_KEPT:
            known.clear()
        new = list(set(chain.from_iterable(texts)).difference(known))
        ids = self.pieces.encode([w.decode("utf-8", "replace") for w in new], num_threads=1)
        known.update(zip(new, [np.array(i, dtype=np.int32).tobytes() for i in ids]))
        return [b"".join([known[w] for w in ws]) for ws in texts]


@lru_cache(maxsize=1)
def _memory(model: bytes) -> PieceMemory:
    return PieceMemory(model)


def repeated_words(words: Numbered, window: int = REPEAT_WINDOW) -> np.ndarray:
    """Per text, the words in windows that it has twice or more."""
    keys = words.runs(window)
    whole = np.flatnonzero(words.inside(window))
    text = np.searchsorted(words.starts, whole, "right") - 1
    # told apart between texts by a factor of their own
    _, which, often = np.unique(keys[whole] ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True, return_counts=True)
    at = whole[often[which] > 1]
    cover = np.zeros(len(words.ids) + 1, dtype=np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + window, -1)
    return group_sums(np.cumsum(cover)[:-1] > 0, words.starts)


def fertility(words: list[list[bytes]], memory: PieceMemory, chars: np.ndarray) -> dict[str, np.ndarray]:
    """Characters per token, share of byte tokens and evenness of the tokens' use for each text.

    Evenness is the entropy of ``STRETCH`` consecutive tokens relative to that of
    as many different ones, averaged over the text: 1 without any repetition.
    Stretches of one length make long and short texts comparable.
    """
    coded = memory.encode(words)
    counts = np.array([len(c) // 4 for c in coded], dtype=np.int64)
    ids, starts = np.frombuffer(b"".join(coded), dtype=np.int32), ranges(counts)
    size, n = len(memory.is_byte), np.maximum(counts, 1)
    text = np.repeat(np.arange(len(words)), counts)
    # stretches are numbered through all texts
    first = ranges(-(-counts // STRETCH))
    stretch = first[text] + (np.arange(len(ids)) - starts[text]) // STRETCH
    length = np.bincount(stretch, minlength=first[-1])
    pairs, often = np.unique(stretch * size + ids, return_counts=True)
    full = np.log(np.maximum(length, 2))
    entropy = np.log(np.maximum(length, 1)) - np.bincount(pairs // size, weights=often * np.log(often), minlength=first[-1]) / np.maximum(length, 1)
    even = np.where(length > 1, entropy / full, 1.0) * length
    owner = np.repeat(np.arange(len(words)), np.diff(first))
    evenness = np.where(counts > 0, np.bincount(owner, weights=even, minlength=len(words)) / n, 1.0)
    return {"chars_per_token": chars / n, "byte_share": group_sums(memory.is_byte[ids], starts) / n, "evenness": evenness}


def measure_texts(docs: DataFrame, model: str) -> DataFrame:
    """Word, symbol and repetition counts and the fertility measures of every document."""
    with open(model, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def work(texts: list[bytes]) -> dict[str, object]:
        lists = [t.split() for t in texts]
        chars = np.array([len(t.translate(None, _INNER + _SPACE)) for t in texts], dtype=np.int64)
        lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
        return {
            "n_words": [len(w) for w in lists],
            "word_chars": chars,
            "n_symbols": [len(t) - len(t.translate(None, _SYMBOLS)) for t in texts],
            "n_dup_lines": [len(x) - len(set(x)) for x in lines],
            "n_repeat_words": repeated_words(Numbered(lists)),
            **fertility(lists, _memory(shared.value), chars),
        }

    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    kinds = {c: pa.int64() for c in counts} | {m: pa.float64() for m in MEASURES}
    schema = ", ".join([f"{c} bigint" for c in counts] + [f"{m} double" for m in MEASURES])
    return map_texts(docs.select("doc_id", "text", "lang"), work, kinds, schema, with_row=True).withColumn("lang", F.col("row.lang")).drop("row")


def language_bands(measured: DataFrame, width: float = BAND_WIDTH, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """For each language the lowest and highest ordinary value of every measure.

    A band reaches ``width`` interquartile ranges beyond the quartiles of all
    documents that pass the base rules; a range is taken as 2 % of its median at least.
    Languages with fewer than ``least`` such documents get the quartiles of all languages.
    """
    quartiles = [F.percentile_approx(m, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(m) for m in MEASURES]
    passed = measured.where("not base_failed")
    pooled = passed.agg(*quartiles).first()

    def edge(m: str, quartile: int, sign: int) -> Column:
        q = F.when(F.col("documents") >= least, F.col(m)).otherwise(F.array(*[F.lit(v) for v in pooled[m] or [0.0] * 3]))
        spread = F.greatest(q[2] - q[0], 0.02 * q[1], F.lit(0.005))
        return (q[quartile] + sign * width * spread).alias(f"{'low' if sign < 0 else 'high'}_{m}")

    found = passed.groupBy("lang").agg(F.count(F.lit(1)).alias("documents"), *quartiles)
    return found.select(F.col("lang").alias("band_lang"), *[edge(m, 0, -1) for m in MEASURES], *[edge(m, 2, 1) for m in MEASURES])


def judge_fertility(docs: DataFrame, model: str, width: float = BAND_WIDTH) -> DataFrame:
    """Base rules and fertility verdict for every document.

    ``model`` is the path of a sentencepiece vocabulary with byte tokens. Returns
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under 10 words, or over a fifth of them in repeated 5-word
    windows), kept, and the measures. A document is kept if it passes the base
    rules and its measures lie in its language's bands.

    NULL and empty texts have no words and fail the base rules. A NULL lang is a
    language of its own. Repeated rows are judged alike; other columns are
    ignored; an empty table gives an empty result.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = stored(measure_texts(docs, model).withColumn("base_failed", failed), f"{new_folder(docs.sparkSession, 'fertility')}/measures")
    banded = measured.join(language_bands(measured, width), F.col("lang").eqNullSafe(F.col("band_lang")), "left")
    ordinary = F.lit(True)
    for m in MEASURES:
        # fewer fallbacks than usual, longer tokens or less repetition speak for a text
        ordinary &= F.col(m) <= F.col(f"high_{m}") if m == "byte_share" else F.col(m) >= F.col(f"low_{m}")
    kept = F.when(F.col("base_failed"), False).otherwise(ordinary)
    return banded.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), *MEASURES)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules over all documents in the 32k piece vocabulary."""
    return judge_fertility(read_documents(spark, folder), tokenizer_file(VOCABULARY))
