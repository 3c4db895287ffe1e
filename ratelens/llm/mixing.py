"""Mixing sources to target weights by cube-method balanced sampling.

A source's target divided by its size says how often each of its documents
should appear on average: 2.3 means twice, and once more with probability 0.3.
Drawing those fractions independently would miss the targets by chance. The cube
method instead moves the probabilities of a few documents at a time along a
direction that changes neither the expected number of words nor the expected
number of documents, until one of them reaches 0 or 1. Only as many documents as
there are totals to keep stay undecided. They and a few of the smallest documents,
set aside as change, make up the small landing problem.

Large sources are drawn in blocks. What a block leaves undecided moves on to the
next round, so no task ever holds more than a block of documents.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.components import new_folder, stored
from ratelens.llm.texts import read_documents

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BLOCK_ROWS = 2_000
CHANGE_ROWS = 16
SEED = 17


def target_sizes(sizes: dict[str | None, int], weights: Iterable[float] = WEIGHTS, most: float = MOST_REPEATS) -> dict[str | None, float]:
    """Words each source should give: all sizes together, shared out by weight.

    Sources take the weights in turn, ordered by code point with NULL last. A
    share above ``most`` times its source's size stops there, and the excess is
    shared among the others by weight until none is above.
    """
    ranked = sorted(sizes, key=lambda s: (s is None, s or ""))
    cycle = list(weights)
    weight = {s: cycle[i % len(cycle)] for i, s in enumerate(ranked)}
    total, full = float(sum(sizes.values())), {}
    while True:
        open_ = [s for s in ranked if s not in full]
        left, shares = total - sum(full.values()), sum(weight[s] for s in open_)
        above = [s for s in open_ if left * weight[s] / shares > most * sizes[s]]
        if not above:
            return full | {s: left * weight[s] / shares for s in open_}
        full |= {s: float(most * sizes[s]) for s in above}


def flight(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1, keeping the expected count and the expected size.

    At most two stay between 0 and 1.
    """
    p = chance.astype(float).copy()
    undecided = np.flatnonzero((p > 0) & (p < 1)).tolist()[::-1]
    held: list[int] = []
    while undecided or len(held) > 2:
        while len(held) < 3 and undecided:
            held.append(undecided.pop())
        if len(held) < 3:
            break
        a, b, c = held
        # orthogonal to (1, 1, 1) and to the three sizes
        u = [float(size[b] - size[c]), float(size[c] - size[a]), float(size[a] - size[b])]
        if not any(u):
            u = [1.0, -1.0, 0.0]
        up = min((1 - p[i]) / x if x > 0 else p[i] / -x for i, x in zip(held, u) if x)
        down = min(p[i] / x if x > 0 else (1 - p[i]) / -x for i, x in zip(held, u) if x)
        step = up if rng.random() * (up + down) < down else -down
        for i, x in zip(held, u):
            p[i] += step * x
            p[i] = 0.0 if p[i] < 1e-9 else 1.0 if p[i] > 1 - 1e-9 else p[i]
        held = [i for i in held if 0 < p[i] < 1]
    return p


def landing(chance: np.ndarray, size: np.ndarray, owed: float) -> np.ndarray:
    """Decide the last few open probabilities so that the words taken come near to those owed.

    Large documents come first, and each is taken if it fits into what is still owed. What
    remains is less than the smallest one left out, which is added if that brings the total nearer.
    """
    p = chance.copy()
    undecided = sorted(np.flatnonzero((p > 0) & (p < 1)).tolist(), key=lambda i: -size[i])
    for i in undecided:
        p[i] = float(size[i] <= owed)
        owed -= p[i] * size[i]
    left = [i for i in undecided if not p[i]]
    if left and abs(owed - size[left[-1]]) < abs(owed):
        p[left[-1]] = 1.0
    return p


def _draw(last: bool, seed: int):
    """The work on one block of one source's open documents."""

    def work(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "order", "doc_id"], ascending=[False, True, True], kind="stable")
        size, chance = block["size"].to_numpy(), block["chance"].to_numpy()
        rng = np.random.default_rng([seed, int(block["order"].iloc[0]) & 0xFFFFFFFF, len(block)])
        flown = np.flatnonzero((chance > 0) & (chance < 1))
        # sizes descend, so the last open documents are the smallest; at the end they must make up for the largest one
        change = 1 + int(np.searchsorted(np.cumsum(size[flown][::-1]), 3 * size[flown].max(initial=0))) if last else 0
        flown = flown[: -max(change, CHANGE_ROWS)]
        p = chance.astype(float)
        p[flown] = flight(chance[flown], size[flown], rng)
        if last:
            p = landing(p, size, float((p * size)[(p > 0) & (p < 1)].sum()))
        return block.assign(chance=p)

    return work


def mix_sources(docs: DataFrame, weights: Iterable[float] = WEIGHTS, most: int = MOST_REPEATS, block_rows: int = BLOCK_ROWS, seed: int = SEED) -> DataFrame:
    """How often a mix takes each document so that every source meets its target.

    A document's size is its number of words. Returns doc_id, size, source_size,
    target (its source's), taken (copies times size) and copies. Nothing is taken
    more than ``most`` times. The same documents always give the same mix.

    A NULL text has size 0, and a document without words is never taken: it
    would add nothing. NULL is a source of its own. Rows that repeat a doc_id are
    drawn each. Other columns are ignored; an empty table gives an empty result.
    The sources' sizes and targets, one row per source, pass through the driver.
    """
    if block_rows < 2 * (CHANGE_ROWS + 2):
        raise ValueError("blocks are too small to leave fewer documents than they take in")
    spark = docs.sparkSession
    root = new_folder(spark, "mix")
    # words are counted as the places where one begins
    words = F.when(F.col("text").isNull(), 0).otherwise(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))
    sized = stored(docs.select("doc_id", "source", words.cast("bigint").alias("size"), F.xxhash64("doc_id", "text").alias("order")), f"{root}/sizes")

    rows = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    targets = target_sizes({r.source: r["size"] for r in rows}, weights, most)
    plan = [(r.source, r["size"], float(targets[r.source]), -(-r.n // block_rows)) for r in rows]
    sources = spark.createDataFrame(plan, "name string, source_size bigint, target double, blocks bigint")

    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    # a rate that misses a whole number by rounding alone is that number
    whole = F.floor(rate + 1e-9)
    part = F.when((F.col("size") > 0) & (rate - whole > 1e-9), rate - whole).otherwise(0.0)
    open_ = sized.join(sources, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "source", "size", "order", "source_size", "target", "blocks",
        F.when(F.col("size") > 0, whole).otherwise(0).cast("bigint").alias("times"), part.alias("chance"),
    )
    decided, most_blocks, turn = [], max([p[3] for p in plan], default=0), 0
    while most_blocks:
        last = most_blocks == 1
        block = F.pmod(F.xxhash64("order", F.lit(turn)), F.col("blocks")).alias("block")
        drawn = open_.groupBy("source", block).applyInPandas(_draw(last, seed + turn), open_.schema)
        drawn = stored(drawn, f"{root}/draw-{turn}")
        settled = (F.col("chance") == 0) | (F.col("chance") == 1)
        decided.append(drawn.where(settled))
        if last:
            break
        # what a block leaves at most
        rest = CHANGE_ROWS + 2
        open_ = drawn.where(~settled).withColumn("blocks", F.ceil(F.col("blocks") * rest / F.lit(block_rows)).cast("bigint"))
        most_blocks, turn = -(-most_blocks * rest // block_rows), turn + 1
    every = decided[0] if decided else open_
    for more in decided[1:]:
        every = every.union(more)
    copies = F.col("times") + F.col("chance").cast("bigint")
    return every.select("doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed with source weights 1, 2 and 3 in turn."""
    return mix_sources(read_documents(spark, folder))
