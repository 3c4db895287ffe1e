"""Ranked search against a plain-Python ranking of all documents."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelens.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, top):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    n, total = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item_id, text in items:
        ranked = []
        for doc_id, c in counted:
            m = 100 - 25 + 25 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score > 0:
                ranked.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, r[3], -r[0]) for rank, r in enumerate(sorted(ranked, key=lambda r: r[:3])[:top], 1)]
    return Counter(out)


@pytest.mark.parametrize("segment,query_bytes", [(4_000_000, 1 << 20), (300, 400)])
def test_ranking_equals_plain_python(spark, monkeypatch, segment, query_bytes):
    monkeypatch.setattr(search, "SEGMENT_POSTINGS", segment)
    rnd = random.Random(8)
    # made-up texts of very different lengths, with copies, rare and common terms
    words = [f"w{int(rnd.paretovariate(0.6)) % 400}" for _ in range(3000)] + ["Über,", "ÜBER", "x-y", "THE"]
    docs = [(i, " ".join(rnd.choices(words, k=int(rnd.paretovariate(0.7)) % 900))) for i in range(400)]
    docs += [(400 + i, docs[7][1]) for i in range(30)] + [(500, None), (501, ""), (502, " .,- "), (7, "the w1"), (7, "the w1"), (None, "the w1"), (None, "THE w1")]
    items = [(i, " ".join(rnd.choices(words, k=rnd.randint(1, 40)))) for i in range(20)]
    items += [(20, None), (21, "..."), (22, "nowhere"), (23, "the the w1 nowhere"), (23, "w2"), (None, "w3"), (24, docs[7][1])]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("n", F.lit("clash")).repartition(4)
    found = search.search_documents(table, spark.createDataFrame(items, "item_id bigint, text string"), 5, query_bytes)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == expected(docs, items, 5)


@pytest.mark.parametrize("first_visit", [1, 7, 1000])
def test_visits_in_order_of_bounds_miss_nothing(monkeypatch, first_visit):
    monkeypatch.setattr(search, "FIRST_VISIT", first_visit)
    rng = np.random.default_rng(first_visit)
    m = rng.integers(75, 95, 300)
    held = [np.sort(rng.choice(30, rng.integers(1, 12), replace=False)) for _ in m]
    tfs = [rng.integers(1, 6, len(h)) for h in held]
    starts = np.cumsum([0] + [len(h) for h in held])
    index = search.StratifiedIndex(np.arange(300) * 7 % 301, m, starts, np.concatenate(held), np.concatenate(tfs))
    for _ in range(50):
        asked = rng.choice(33, 6, replace=False)
        weights = rng.integers(0, 9000, 6)
        scores = [sum(int(w) * (10**9 * int(tf) // (1000 * int(tf) + 12 * int(m[d]))) for t, w in zip(asked, weights) for u, tf in zip(held[d], tfs[d]) if t == u) for d in range(300)]
        want = sorted((-s, d * 7 % 301) for d, s in enumerate(scores) if s)[:10]
        ids, found = index.search(asked, weights, 10)
        assert [(-s, i) for i, s in zip(ids.tolist(), found.tolist())] == want


def test_no_rows(spark):
    some = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert search.search_documents(some.limit(0), asked).count() == 0
    assert search.search_documents(some, asked.limit(0)).count() == 0
    assert search.search_documents(some, asked).count() == 1
