"""Packed sequences: exact round trip to the tokenizer's ids, and little padding."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelens.llm import packing
from ratelens.llm.texts import read_documents


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


def check(rows, capacity):
    """Every id of every document lies in one piece, and sequences have neither gaps nor overlaps."""
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for pieces in by_sequence.values():
        end = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == end and p.length > 0
            end += p.length
        assert end <= capacity
    return by_doc, by_sequence


@pytest.mark.parametrize("capacity,merged", [(4096, 64), (64, 2)])
def test_pieces_hold_the_library_s_ids(spark, vocabulary, monkeypatch, capacity, merged):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "MERGED", merged)
    library = Tokenizer.from_file(vocabulary)
    # made-up texts with odd white space, special strings, combining marks and a capital sigma
    texts = [None, "", " \n", "Don't STOP", "a b c\u0085d", "<|endoftext|> x<|StartOfText|><|startoftext|>", "é ́e ΟΔΟΣ", "x" * 5000, "1234 5.6%", "word " * 20_000]
    texts += [" ".join(f"w{i * j % 97}," for i in range(j)) for j in range(70)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("length", F.lit("clash")).repartition(7)
    pieces = packing.pack_documents(docs, vocabulary, capacity)
    rows = pieces.collect()
    by_doc, _ = check(rows, capacity)
    for doc_id, text in enumerate(texts):
        want = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        found = sorted(by_doc[doc_id], key=lambda p: p.start)
        assert b"".join(p.ids for p in found) == want.tobytes()
        assert [p.start for p in found] == [0, *np.cumsum([p.length for p in found])[:-1]]
        assert all(p.ids_crc32 == zlib.crc32(p.ids) and p.doc_tokens == len(want) for p in found)

    sequences = {r.sequence_id: r for r in packing.packed_sequences(pieces, capacity, pad_id=7).collect()}
    assert len(sequences) == len({r.sequence_id for r in rows})
    for r in rows:
        s = sequences[r.sequence_id]
        assert s.ids[4 * r.offset:4 * (r.offset + r.length)] == r.ids
        assert len(s.ids) == 4 * (s.length if s.length.bit_count() == 1 else capacity)
        assert set(np.frombuffer(s.ids, "<u4")[s.length:].tolist()) <= {7}


def test_repeated_missing_and_no_rows(spark, vocabulary):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c c"), (None, None)], "doc_id bigint, text string")
    rows = packing.pack_documents(docs, vocabulary, with_ids=False).collect()
    assert sorted((r.doc_id or 0, r.length) for r in rows) == [(0, 1), (0, 3), (1, 3), (1, 3)] and len({r.sequence_id for r in rows}) == 1
    assert "ids" not in rows[0]
    empty = packing.pack_documents(docs.limit(0), vocabulary)
    assert empty.count() == 0 and packing.packed_sequences(empty).count() == 0


def test_little_is_padded(spark, data_dir, vocabulary):
    rows = packing.pack_documents(read_documents(spark, f"{data_dir}/sf0.01"), vocabulary, with_ids=False).collect()
    _, by_sequence = check(rows, 4096)
    padded = sum(n if (n := sum(p.length for p in s)).bit_count() == 1 else 4096 for s in by_sequence.values())
    assert padded < 1.02 * sum(r.length for r in rows)
    assert len(rows) < 2.5 * len({r.doc_id for r in rows})


@pytest.mark.parametrize("tokens", [1, 15, 63, 64, 241, 2049, 4095, 4096, 4097, 100_000])
def test_cuts_leave_no_crumbs(tokens):
    lengths = packing.cut_lengths(tokens)
    assert sum(lengths) == tokens and (len(lengths) == 1 or min(lengths) >= min(16, tokens % 4096 or 16))
