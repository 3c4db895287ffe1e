"""Corpus operators against brute-force versions over small made-up tables with odd rows."""

import gc
import hashlib
import os
import random
import re
import weakref
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from ratelens.llm import decontamination, encoding, fertility, grading, licenses, mixing, phrases, sharding, simhash, token_counts, token_files
from ratelens.llm.components import connected_components, new_folder
from ratelens.llm.joins import join_counted

SPLIT = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: shared passages of lengths around the window, copies, NULL, empty and repetitive texts."""
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["Über,", "don't", "THE", "the"]
    passages = [" ".join(rnd.choices(words, k=n)) for n in (49, 50, 51, 90, 200)]
    texts = [" ".join(rnd.choice([rnd.choice(passages), " ".join(rnd.choices(words, k=rnd.randint(0, 40)))]) for _ in range(rnd.randint(0, 4))) for _ in range(90)]
    texts += [None, "", " ", "a  b   c \n d", "<|endoftext|> x", "a " * 120, "a " * 90, "a " * 49, "\n\n", "x\n \ny  ", texts[3], texts[3], "word " * 20_000]
    return [(i, t, ["en", "de", None][i % 3], ["s1", "s2", "s3", None][i % 4 if i % 7 else 0], None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # n_words and kept clash with names that operators use
    return spark.createDataFrame(rows, COLUMNS).withColumn("n_words", F.lit("x")).withColumn("kept", F.lit("y")).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_contamination_equals_brute_force(spark, docs, rows, none, block_bytes):
    items = [(1, rows[4][1]), (2, "THE"), (3, None), (4, ""), (5, "w1 w2"), (6, rows[7][1]), (6, "w3 W4 w5"), (7, "a " * 20)]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        words = pattern.findall(low(text))
        for at in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[at:at + 13]), set()).add(str(item))
    expected = {}
    for doc, text, *_ in rows:
        words, hit, found = pattern.findall(low(text)), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(words) - n + 1):
                if (key := tuple(words[at:at + n])) in windows:
                    hit.update(range(at, at + n))
                    found |= windows[key]
        sha = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected[doc] = (len(words), len(hit), len(found), sha, bool(hit) and 20 * len(hit) >= len(words))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.judged(decontamination.contamination(docs, benchmark, block_bytes=block_bytes))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected
    assert decontamination.contamination(none, benchmark).count() == 0
    clean = decontamination.judged(decontamination.contamination(docs, benchmark.limit(0)))
    assert clean.where("contaminated or n_hit > 0").count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_contamination_judges_every_row(spark, block_bytes):
    # made-up rows that repeat a doc_id or have none
    passage = " ".join(f"p{chr(97 + i)}" for i in range(15))
    rows = [(1, passage), (1, passage), (1, "clean " * 400), (None, passage), (None, "clean " * 400), (2, None)]
    benchmark = spark.createDataFrame([(1, passage), (2, "other words " * 9)], "item_id bigint, text string")
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = decontamination.judged(decontamination.contamination(docs, benchmark, block_bytes=block_bytes)).collect()
    got = Counter((r.doc_id, r.n_words, r.n_hit, r.contaminated) for r in found)
    assert got == {(1, 15, 15, True): 2, (1, 400, 0, False): 1, (None, 15, 15, True): 1, (None, 400, 0, False): 1, (2, 0, 0, False): 1}


def test_text_rules_equal_brute_force(docs, rows, none):
    def expected(text):
        text = text or ""
        words, lines, seen = SPLIT.findall(text), 0, set()
        for line in text.split("\n"):
            if SPLIT.search(line):
                lines += line in seen
                seen.add(line)
        often = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        hit = {j for i in range(len(words) - 4) if often[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        return len(words), sum(map(len, words)), symbols, lines, len(hit), len(words) < 10 or 100 * len(hit) > 20 * len(words)

    model = vocabulary("piece_bpe_32k.model")
    found = fertility.judge_fertility(docs, model).collect()
    assert {r.doc_id: tuple(r[1:7]) for r in found} == {r[0]: expected(r[1]) for r in rows}
    assert not any(r.kept for r in found if r.base_failed)
    assert fertility.judge_fertility(none, model).count() == 0


def test_fertility_bands_reject_symbol_noise(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    judged = fertility.judge_fertility(docs, vocabulary("piece_bpe_32k.model")).where("not base_failed").join(labels, "doc_id")
    share = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.97 and share[0] < 0.3


def test_tokens_equal_the_library(spark, docs, rows, none):
    from tokenizers import Tokenizer

    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    ids = {r[0]: library.encode(r[1] or "", add_special_tokens=False).ids for r in rows}
    counted = token_counts.count_tokens(docs, path).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in counted} == {r[0]: (len((r[1] or "").encode()), len(ids[r[0]])) for r in rows}

    folder = new_folder(spark, "token-test")
    token_files.write_token_files(docs, folder, path, block_ids=100)
    start = 0
    for r in token_files.read_token_files(spark, folder).orderBy("start", "doc_id").collect():
        want = np.array(ids[r.doc_id] + [2], dtype="<u4")
        assert (r.start, r.n_tokens, r.ids_crc32, r.ids) == (start, len(want), zlib.crc32(want.tobytes()), want.tolist())
        start += len(want)
    assert start == sum(len(v) + 1 for v in ids.values())
    empty = new_folder(spark, "token-test")
    token_files.write_token_files(none, empty, path)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_known_words_go_with_their_tokenizer(spark):
    shared = encoding.share_tokenizer(spark, vocabulary("byte_bpe_50k.json"))
    memory = weakref.ref(encoding.id_memory(shared))
    assert encoding.id_memory(shared) is memory()
    del shared
    gc.collect()
    assert memory() is None


def test_frequent_words_are_encoded_once():
    from tokenizers import Tokenizer

    library, asked = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), []

    class Listening:
        def __getattr__(self, name):
            return getattr(library, name)

        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return library.encode_batch_fast(texts, **options)

    memory = encoding.IdMemory(Listening(), kept=50)
    # made-up texts: frequent words among rare ones, and signs at which words must not be cut
    texts = [f"the w{i}x often, it's 'sabc rare{'abcdefghij'[i % 10]}{i}.\nOften,\n\nthe e\u0301t ..\nthe" for i in range(200)]
    got = [ids.tolist() for text in texts for ids in memory.encode([text.encode()])]
    assert got == [e.ids for e in library.encode_batch_fast(texts, add_special_tokens=False)]
    assert asked.count(" often") == asked.count("the") == 1


@pytest.mark.parametrize("ids", [[], [7], [0] * 500, [5, 2**32 - 1, 5, 0], list(range(3000)), [1] * 99 + [50_000]])
def test_blocks_unpack_to_what_was_packed(ids):
    packed = token_files.pack_blocks(np.array(ids, dtype="<u4"), 256)
    assert [i for b in packed for i in token_files.unpack_block(b).tolist()] == ids


def test_grades_hold_on_unseen_documents(spark, data_dir, docs, none):
    source = f"{data_dir}/sf0.1"
    texts, ratings = grading.read_documents(spark, source), grading.read_ratings(spark, source)
    model = grading.fit_grades(texts, ratings.where("doc_id % 2 = 0"), rows=1500)
    assert (np.diff(model.thresholds) > 0).all()
    held = grading.grade_documents(texts, model).join(ratings.where("doc_id % 2 = 1"), "doc_id")
    share = {r.grade: r.kept for r in held.where("grade is not null").groupBy("grade").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[2] > 0.95 and share[1] < 0.1 and share[0] < 0.1
    assert grading.grade_documents(none, model).count() == 0
    assert grading.grade_documents(docs, model, with_row=True).select("row.*").columns == docs.columns
    unrated = grading.fit_grades(docs, ratings.limit(0))
    assert grading.grade_documents(docs, unrated).where("kept").count() == docs.count()


def test_grades_are_fitted_to_the_documents_at_hand(spark):
    # made-up texts: ten documents of a labelled corpus of 5,000
    ratings = spark.range(5000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("grade"))
    some = spark.createDataFrame([(i, "good words" if i % 2 else "bad noise") for i in range(10)], "doc_id bigint, text string")
    assert grading.fit_grades(some, ratings, rows=10).grades == [0.0, 1.0]


def test_mix_meets_targets(docs, rows, none):
    mix = {r.doc_id: r for r in mixing.mix_sources(docs).collect()}
    sizes, taken = Counter(), Counter()
    for doc, text, _, source, _ in rows:
        assert mix[doc].size == len(SPLIT.findall(text or "")) and mix[doc].taken <= 3 * mix[doc].size
        sizes[source] += mix[doc].size
        taken[source] += mix[doc].taken
    targets = mixing.target_sizes(dict(sizes))
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(mix[r[0]].target == pytest.approx(targets[r[3]]) and mix[r[0]].source_size == sizes[r[3]] for r in rows)
    again = mixing.mix_sources(docs.repartition(7)).select("doc_id", "taken").collect()
    assert {r.doc_id: r.taken for r in again} == {d: r.taken for d, r in mix.items()}
    assert mixing.mix_sources(none).count() == 0


@pytest.mark.parametrize("size,most", [("sf0.001", 0.05), ("sf0.01", 0.005), ("odd", 0.005)])
def test_sources_come_near_their_targets(spark, data_dir, size, most):
    docs = mixing.read_documents(spark, f"{data_dir}/{size}")
    mix = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id")
    taken = mix.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).where("target > 0").collect()
    assert taken and max(abs(r.taken / r.target - 1) for r in taken) < most


def test_targets_stop_at_three_times_a_source():
    # of 110 words b is due 73.3 but may give 30 at most
    assert mixing.target_sizes({"a": 100, "b": 10}) == {"a": 80.0, "b": 30.0}
    assert mixing.target_sizes({"a": 0, None: 5}) == {"a": 0.0, None: 5.0}


def test_flight_keeps_totals():
    rng = np.random.default_rng(3)
    size, chance = rng.integers(1, 1000, 500), rng.random(500)
    p = mixing.flight(chance, size, rng)
    assert ((p > 0) & (p < 1)).sum() <= 2
    assert p.sum() == pytest.approx(chance.sum()) and (p * size).sum() == pytest.approx((chance * size).sum())


@pytest.mark.parametrize("segments,together", [(None, None), (2, None), (5, None), (None, 1), (None, 3), (None, 4)])
def test_simhash_groups_equal_brute_force(docs, rows, none, segments, together):
    prints = {}
    for doc, text, *_ in rows:
        words = SPLIT.findall(low(text))
        parts = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
        hashes = Counter(xxhash.xxh64_intdigest(p.encode(), 42) for p in parts)
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(n for h, n in hashes.items() if h >> b & 1) > len(parts))
    group = {d: d for d in prints}
    for a in sorted(prints):
        for b in sorted(prints):
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                keep, drop = sorted((group[a], group[b]))
                group = {d: keep if g == drop else g for d, g in group.items()}
    found = simhash.near_duplicates(docs, segments=segments, together=together).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {d: (f"{prints[d]:016x}", group[d]) for d in prints}
    if segments is together is None:
        assert simhash.near_duplicates(none).count() == 0


def test_lookups_stay_few_at_any_size():
    counts = [10**k for k in range(1, 11)] + [2**21 - 1, 2**21, 2**32, 10**10]
    assert max(simhash.lookups(n, 4) for n in counts) <= 70
    for n in counts:
        together = simhash.choose_together(n, 4)
        # fingerprints that share a key by chance
        assert not together or n / 2 ** (64 * together // (4 + together)) <= 8


@pytest.mark.parametrize("search", [lambda p, d: simhash.joint_links(p, d, 3), lambda p, d: simhash.joint_links(p, d, 4), lambda p, d: simhash.hamming_links(p, d, 3)])
def test_close_fingerprints_are_linked(spark, search):
    rnd = random.Random(2)
    prints = [rnd.getrandbits(64) for _ in range(40)]
    for p in list(prints):
        for n in range(7):
            prints.append(p ^ sum(1 << b for b in rnd.sample(range(64), n)))
    prints = sorted(set(prints))
    want = {(a, b) for a in range(len(prints)) for b in range(a + 1, len(prints)) if (prints[a] ^ prints[b]).bit_count() <= 4}
    table = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)], "id bigint, fp bigint")
    assert {tuple(sorted(r)) for r in search(table, 4).collect()} == want


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, 101), (101, 102), (7, 7), (None, 5)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 10 for i in range(10, 61)} | {100: 100, 101: 100, 102: 100}


@pytest.mark.parametrize("common", [1, 4, 1000])
def test_frequent_keys_join_like_others(spark, common):
    keys = [1] * 60 + [2] * 30 + [3, 3, 4, None]
    rows = spark.createDataFrame(list(enumerate(keys)), "id int, k int")
    counted = spark.createDataFrame([(1, 60, "a"), (2, 30, "b"), (3, 2, "c"), (9, 1, "d")], "k int, n bigint, name string")
    found = join_counted(rows, counted, ["k"], common)
    assert found.columns == ["k", "id", "name"]
    assert sorted((r.id, r.name) for r in found.collect()) == [(i, "abc"[k - 1]) for i, k in enumerate(keys) if k in (1, 2, 3)]
    assert join_counted(rows, counted.limit(0), ["k"], common).count() == 0


def test_repeated_passages_equal_brute_force(docs, rows, none):
    first, expected = {}, {}
    for doc, text, *_ in rows:
        words = SPLIT.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 49):
            if first.setdefault(tuple(words[i:i + 50]), doc) < doc:
                gone[i:i + 50] = [True] * 50
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        expected[doc] = (len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    found = phrases.remove_repeats(docs).collect()
    assert {r[0]: tuple(r[1:4]) for r in found} == expected
    assert all(sum(p["end"] - p["first"] for p in r.passages) == r.n_removed for r in found)
    assert phrases.remove_repeats(none).count() == 0


def test_odd_document_ids(spark):
    # made-up rows: one landed three times, and two without an id
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(1, passage), (2, "x y " + passage)] + [(2, "x y " + passage)] * 2 + [(None, passage), (None, "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = Counter((r.doc_id, r.n_words, r.n_removed) for r in phrases.remove_repeats(docs).collect())
    assert found == {(1, 60, 0): 1, (2, 62, 60): 3, (None, 60, 0): 1, (None, 1, 0): 1}
    folder = new_folder(spark, "token-test")
    token_files.write_token_files(docs, folder, vocabulary("byte_bpe_50k.json"))
    held = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in held] == [1, 2, 2, 2, None, None]


def test_small_language_is_judged_by_all(spark, data_dir):
    # made-up noise, the only text of its language
    noise = " ".join("¤§¶†‡•◊∆" * 3 + str(i * 7919) for i in range(60))
    docs = fertility.read_documents(spark, f"{data_dir}/sf0.01").select("doc_id", "text", "lang")
    found = fertility.judge_fertility(docs.union(spark.createDataFrame([(-1, noise, "xx")], docs.schema)), vocabulary("piece_bpe_32k.model"))
    row = found.where("doc_id = -1").first()
    assert not row.base_failed and not row.kept


def test_shards_keep_their_rows_when_one_is_added(spark, docs, rows, none):
    found = sharding.shard_documents(docs, shards=5, rows_per_bucket=4).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in found} == {r[0]: (len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows}
    for shard, n in Counter(r.shard for r in found).items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(n))
    assert {r.doc_id: r.shard for r in sharding.shard_documents(docs, shards=6).collect()} == {r.doc_id: r.grown_shard for r in found}
    assert all(r.grown_shard in (r.shard, 5) for r in found)
    assert sharding.shard_documents(none).count() == 0
    spread = spark.range(20_000).select(sharding.jump_shard(F.col("id"), 10).alias("s")).groupBy("s").count().collect()
    assert len(spread) == 10 and all(1700 < r["count"] < 2300 for r in spread)


def test_licenses_are_read_and_inherited(spark, none):
    # made-up files
    files = [
        (1, "a/LICENSE", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
        (2, "a/b/x.py", "code"),
        (3, "a/b/c/y.py", "# SPDX\nLicensed under the Apache License, version 2.0\ncode"),
        (4, "a/b/d/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        (5, "a/b/d/e/z.py", None),
        (6, "q/LICENSE.txt", "all rights are kept by nobody in particular"),
        (7, "q/z.py", "my licence to speak about nothing"),
        (8, None, "Released under the MIT License."),
        (9, "ab/z.py", ""),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(files, "doc_id bigint, path string, text string")).collect()
    assert {r.doc_id: (r.license, r.origin, r.licensed_by) for r in found} == {
        1: ("MIT", "own", None), 2: ("MIT", "inherited", "a"), 3: ("Apache-2.0", "own", None), 4: ("GPL-3.0", "own", None),
        5: ("GPL-3.0", "inherited", "a/b/d"), 6: ("unknown", "own", None), 7: ("unknown", "inherited", "q"), 8: ("MIT", "own", None), 9: (None, "none", None),
    }
    assert licenses.scan_licenses(none.withColumn("path", F.lit("x"))).count() == 0


def test_complete_license_texts_are_told_apart(spark):
    # made-up tree: complete licences with an added owner and changed words, below an MIT root
    texts = dict(licenses.full_texts())
    files = [(0, "LICENSE", "Released under the MIT License.")]
    for i, (name, text) in enumerate(texts.items(), 1):
        files += [(2 * i, f"{name}/LICENSE", "Copyright (c) 2021 The Example Authors\n\n" + text.replace(" any ", " every ")), (2 * i + 1, f"{name}/src/x.py", "code")]
    files += [(901, "own/COPYING", "Ask the owners before you use it."), (902, "own/x.py", "code"), (903, "tools/licenses.py", "code"), (904, "tools/x.py", "code")]
    found = {r.doc_id: (r.license, r.origin) for r in licenses.scan_licenses(spark.createDataFrame(files, "doc_id bigint, path string, text string")).collect()}
    expected = {0: ("MIT", "own"), 901: ("unknown", "own"), 902: ("unknown", "inherited"), 903: ("MIT", "inherited"), 904: ("MIT", "inherited")}
    for i, name in enumerate(texts, 1):
        expected |= {2 * i: (name, "own"), 2 * i + 1: (name, "inherited")}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-3-Clause", "MIT"} <= set(texts)
    assert found == expected


def test_reserved_rights_are_not_inherited_over(spark):
    # made-up files
    owner = "Copyright 2021 The Example Authors of Some Long Name, Inc. and others. All rights reserved."
    files = [
        (1, "LICENSE", "Released under the MIT License."),
        (2, "a.txt", "some words\nAll rights reserved.\nmore words"),
        (3, "b.c", f"/* {owner} */\nint x;"),
        (4, "c.go", f"// {owner}\n// Use of this source code is governed by a license that is in the LICENSE file."),
        (5, "d.c", f"// {owner}\n// Licensed under the Apache License, Version 2.0."),
        (6, "p/LICENSE", owner),
        (7, "p/x.c", "int x;"),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(files, "doc_id bigint, path string, text string")).collect()
    assert {r.doc_id: (r.license, r.origin) for r in found} == {
        1: ("MIT", "own"), 2: ("all-rights-reserved", "own"), 3: ("all-rights-reserved", "own"), 4: ("MIT", "inherited"),
        5: ("Apache-2.0", "own"), 6: ("all-rights-reserved", "own"), 7: ("all-rights-reserved", "inherited"),
    }


def test_wrapped_headers_are_read_as_a_whole(spark):
    # made-up sources below customary headers
    header = """This {0} is free software; you can redistribute it and/or
modify it under the terms of the GNU {1}General Public License
as published by
the Free Software Foundation; either version {2} of the License, or
(at your option) any later version.

This {0} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU {1}General Public License for more details.

You should have received a copy of the GNU {1}General Public License
along with this {0}; if not, see <https://www.gnu.org/licenses/>."""
    kinds = {"GPL-2.0": ("program", "", "2"), "GPL-3.0": ("program", "", "3"), "AGPL-3.0": ("program", "Affero ", "3"), "LGPL-2.0": ("library", "Library ", "2"), "LGPL-2.1": ("library", "Lesser ", "2.1"), "LGPL-3.0": ("library", "Lesser ", "3")}
    code = "\n".join(f"value{i} = compute{i}(other{i})" for i in range(60))
    files, expected = [], {}
    for name, words in kinds.items():
        text = header.format(*words)
        short = text.split("\n\n")[0]
        for style, source in {
            "hash": "# " + text.replace("\n", "\n# ") + "\n\n" + code,
            "star": "/*\n * " + text.replace("\n", "\n * ") + "\n */\n" + code,
            "block": "/* " + text.replace("\n", "\n   ") + " */\n" + code,
            "tight": "// " + short.replace("\n", "\n// ") + "\n" + code,
            "tight block": "/* " + short.replace("\n", "\r\n   ") + " */\r\n" + code,
        }.items():
            files.append((len(files), f"{name}/{style}", source))
            expected[f"{name}/{style}"] = name
    found = licenses.scan_licenses(spark.createDataFrame(files, "doc_id bigint, path string, text string")).collect()
    assert {r.path: r.license for r in found} == expected
    assert min(r.cosine for r in found) > 0.9


def test_pipeline_keeps_columns_and_shrinks(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = corpus_pipeline.read_documents(spark, folder)
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert corpus_pipeline.run(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32").count() > 0


def test_pipeline_keeps_each_document_once(spark):
    # made-up rows: copies with and without ids, one landed twice, and texts of their own
    texts = [" ".join(f"{c}{i}" for i in range(30)) for c in "abcd"]
    rows = [(5, texts[0]), (7, texts[0]), (None, texts[0]), (8, texts[1]), (8, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[3])]
    docs = spark.createDataFrame([(i, t, "en", "s", None) for i, t in rows], COLUMNS)
    kept = corpus_pipeline.keep_distinct(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id if r.doc_id < 2**62 else 0, r.text) for r in kept.collect()) == [(0, texts[2]), (0, texts[3]), (5, texts[0]), (8, texts[1])]
    assert {r.text for r in corpus_pipeline.mix(spark, kept, "").collect()} == set(texts)


def test_pipeline_leaves_texts_where_they_are(spark, data_dir, monkeypatch):
    folder = f"{data_dir}/odd"
    docs = corpus_pipeline.read_documents(spark, folder)
    stages = [corpus_pipeline.keep_distinct, corpus_pipeline.keep_uncontaminated, corpus_pipeline.mix]
    # as if the ids were too many for Spark to broadcast by itself
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        near = [stage(spark, docs, folder) for stage in stages]
        assert not any("SortMergeJoin" in df._jdf.queryExecution().executedPlan().toString() for df in near)
        monkeypatch.setattr(corpus_pipeline, "MOST_IDS", 0)
        for df, stage in zip(near, stages):
            assert sorted(map(str, df.collect())) == sorted(map(str, stage(spark, docs, folder).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
