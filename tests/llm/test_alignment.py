"""Token alignment against a byte-by-byte version."""

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratelens.llm import alignment


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in (alignment.VOCABULARY_A, alignment.VOCABULARY_B)]


def spans(tokens):
    """(id, start, end) of tokens given as (id, bytes)."""
    out, at = [], 0
    for i, raw in tokens:
        out.append((i, at, at + len(raw)))
        at += len(raw)
    return out


def expected(texts, files):
    """Each text's numbers and groups, from the library's ids of the whole text."""
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    alphabet = alignment.byte_alphabet()
    found = []
    for text in texts:
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        ids_b = b.encode(text or "")
        one = [(i, bytes(alphabet[c] for c in a.id_to_token(i))) for i in ids_a]
        two = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in ids_b]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(t for _, t in one) != whole or b"".join(t for _, t in two) != whole:
            found.append(([], [], [], ""))
            continue
        one, two = spans(one), spans(two)
        links = [(x[0], y[0]) for x in one for y in two if max(x[1], y[1]) < min(x[2], y[2])]
        ends = sorted({x[2] for x in one} & {y[2] for y in two})
        groups = [[[t[0] for t in side if low <= t[1] and t[2] <= high] for side in (one, two)] for low, high in zip([0, *ends], ends)]
        found.append((one, two, links, ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)))
    holders = Counter(p for _, _, links, _ in found for p in set(links))
    best = {}
    for (i, _), n in holders.items():
        best[i] = max(n, best.get(i, 0))
    return [
        (len(one), len(two), groups.count(";") + bool(groups), len(links), sum(holders[p] == best[p[0]] for p in links), sum(holders[p] for p in links),
         hashlib.sha256(groups.encode()).hexdigest() if groups else "", groups)
        for one, two, links, groups in found
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_alignment_equals_byte_comparison(spark, files, monkeypatch, block_bytes):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block_bytes)
    rnd = random.Random(4)
    # made-up texts with odd white space, special strings, marks and scripts
    parts = ["Über", "don't", "THE", "the", "antidisestablish", " ", "  ", "\n", "\n\n", "\t", " ", "漢字", "🙂", "é", "é", "1234", "<|endoftext|>", "<s>", "<0x41>", "...", "'s", "под", " ", "x" * 30]
    texts = ["".join(rnd.choice(parts) + rnd.choice(["", " ", " "]) for _ in range(rnd.randint(1, 30))) for _ in range(300)]
    texts += [None, "", " ", "  ", "a", " a", "a ", "a  ", "\n", "with ▁ inside", "▁", texts[0], texts[0], "word of text " * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("n_a", F.lit("clash")).withColumn("block", F.lit(1)).repartition(3)
    found = {r[0]: tuple(r[1:]) for r in alignment.align_tokens(docs, *files).collect()}
    assert len(found) == len(texts)
    for i, want in enumerate(expected(texts[:-1] + ["word of text " * 300], files)):
        assert found[i] == want, texts[i]


def test_repeated_missing_and_no_rows(spark, files):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, None)], "doc_id bigint, text string")
    rows = alignment.align_tokens(docs, *files, with_groups=False).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in rows) == [(0, 0, 0), (0, 2, 6), (1, 2, 6), (1, 2, 6)]
    assert "groups" not in rows[0]
    assert alignment.align_tokens(docs.limit(0), *files).count() == 0
    assert alignment.align_tokens(docs.where("text IS NULL"), *files).count() == 1
