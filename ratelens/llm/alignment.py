"""Alignment of two tokenisers' tokens, and how firmly each pair of tokens belongs together.

Both tokenisers cut the same bytes. Where two tokens end at the same byte, nothing
before it overlaps anything after it: such places divide a text into the smallest
groups that hold the same bytes on both sides. To find them, every token points to
the token of the other side that covers its last byte, which is the farthest to
the right that overlaps it. Following these pointers leads to the last token of
the group. Doubling them (each token takes over its successor's successor) gets
all tokens of a batch there in a few vectorised steps.

Both tokenisers encode most words alike wherever they stand, so each worker aligns a
word once and remembers the result.

How many documents link a pair of token ids is known only at the end. Documents
are therefore numbered in blocks with one list of the block's different pairs, which is
looked up in the corpus-wide counts once for the block and not for each occurrence.
Documents name their links by the places in that list.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ratelens.llm.components import new_folder, stored
from ratelens.llm.encoding import INSIDE_WHITE_SPACE, share_tokenizer, tokenizer_file
from ratelens.llm.texts import expand, group_sums, ranges, read_documents, slices

VOCABULARY_A, VOCABULARY_B = "byte_bpe_50k.json", "piece_bpe_32k.model"
WORDS_KEPT = 200_000
# text that is worked through, and looks up its pairs, together; smaller blocks repeat more pairs
BLOCK_BYTES = 1 << 20
SPACE = "▁"
# a link is (id in A) << 32 | (id in B) << 2 | 2 where a token of A begins | 1 where one of B begins
PAIR = ~np.int64(3)


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is visible, else the next one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def align(ids_a: np.ndarray, ends_a: np.ndarray, ids_b: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group label of each token, those of A first, and all links between overlapping tokens.

    ``ends`` are the tokens' ends in the bytes that both cut. A label is the number
    of the group's last token in A. Links are in byte order.
    """
    n = len(ids_a)
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    # of two tokens that end together the one in A is the last
    follow = np.concatenate([np.where(ends_b[over_a] > ends_a, n + over_a, np.arange(n)), over_b])
    while (further := follow[follow]).tobytes() != follow.tobytes():
        follow = further
    # between two ends next to each other lies the overlap of exactly one pair
    ends = np.union1d(ends_a, ends_b)
    a, b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
    begins = 2 * (np.diff(a, prepend=-1) > 0) + (np.diff(b, prepend=-1) > 0)
    return follow, ids_a[a].astype(np.int64) << 32 | ids_b[b].astype(np.int64) << 2 | begins


class Aligner:
    """Remembers for each word its groups, as text, and its links.

    A word is a string that begins with a space: a part of a text between two
    spaces, or a whole text where it cannot be cut.
    """

    def __init__(self, tokenizer_a: str, model_b: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(tokenizer_a)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model_b)
        alphabet = byte_alphabet()
        names = (self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size()))
        # added special tokens may have characters outside the alphabet; texts never give their ids
        self.bytes_a = [bytes(alphabet.get(c, 0) for c in name) for name in names]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.space = self.b.piece_to_id(SPACE)
        self.cuts = type(self.a.pre_tokenizer).__name__ == "ByteLevel" and self.a.normalizer is None and not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.sizes = [np.array([len(t) for t in table]) for table in (self.bytes_a, self.bytes_b)]
        self.names = [f"{i}{after}" for i in range(max(map(len, self.sizes))) for after in ",|;"]
        self.known: dict[str, tuple[str, bytes]] = {}
        # words of the last texts whose bytes their tokens do not give back
        self.refused: set[str] = set()

    def words(self, text: str) -> list[str]:
        """A text, with a space before it, cut into parts that encode by themselves."""
        if not text:
            return []
        if not self.cuts or text[0] == " " or "  " in text or INSIDE_WHITE_SPACE.search(text):
            return [" " + text]
        return [" " + w for w in text.split(" ")]

    def learn(self, words: list[str]) -> None:
        a = [e.ids for e in self.a.encode_batch_fast(words, add_special_tokens=False)]
        # the model puts a space before every text but an empty one
        b = [ids or [self.space] for ids in self.b.encode([w[1:] for w in words], num_threads=1)]
        raw = [w.encode() for w in words]
        given = [b"".join(map(table.__getitem__, chain.from_iterable(side))) for table, side in ((self.bytes_a, a), (self.bytes_b, b))]
        if given != [b"".join(raw)] * 2:
            good = [b"".join([self.bytes_a[t] for t in x]) == w == b"".join([self.bytes_b[t] for t in y]) for x, y, w in zip(a, b, raw)]
            self.refused.update(compress(words, [not g for g in good]))
            words, a, b, raw = (list(compress(x, good)) for x in (words, a, b, raw))
        if not words:
            return
        counts = [np.fromiter(map(len, side), dtype=np.int64, count=len(words)) for side in (a, b)]
        ids = [np.fromiter(chain.from_iterable(side), dtype=np.int64, count=int(n.sum())) for side, n in zip((a, b), counts)]
        ends = [np.cumsum(sizes[x]) for sizes, x in zip(self.sizes, ids)]
        groups, links = align(ids[0], ends[0], ids[1], ends[1])

        order = np.argsort(groups, kind="stable")
        in_b = order >= len(ids[0])
        after = np.where(np.diff(groups[order], append=-1) != 0, 2, np.where(np.diff(in_b, append=False), 1, 0))
        texts = list(map(self.names.__getitem__, (3 * np.concatenate(ids)[order] + after).tolist()))
        # every word closes its last group, so its tokens and links lie together
        token_ends = ranges(counts[0] + counts[1]).tolist()
        link_ends = np.searchsorted(np.union1d(*ends), ranges(np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))), "right")
        links, link_ends = links.tobytes(), (8 * link_ends).tolist()
        pieces = zip(words, token_ends, token_ends[1:], link_ends, link_ends[1:])
        self.known.update((w, ("".join(texts[t:u]), links[k:l])) for w, t, u, k, l in pieces)

    def split(self, texts: list[bytes]) -> list[list[str]]:
        """Each text's words, all of them known; none for a text whose bytes the tokens don't give back."""
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        words = [self.words(t.decode("utf-8", "replace")) for t in texts]
        self.refused.clear()
        self.learn(list(set(chain.from_iterable(words)).difference(self.known)))
        return [ws if self.refused.isdisjoint(ws) else [] for ws in words] if self.refused else words


@lru_cache(maxsize=1)
def _aligner(tokenizer_a: str, model_b: bytes) -> Aligner:
    return Aligner(tokenizer_a, model_b)


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
DOCUMENT = {
    **{c: pa.int64() for c in COUNTS}, "groups_sha256": pa.string(), "groups": pa.string(),
    # the places of the document's links in its block's pairs, as integers of 2 bytes, or 4 if there are more pairs
    "links": pa.binary(),
    # with one document of each block: the block's different pairs, and how many of its documents link each
    "pairs": pa.list_(pa.int64()), "holders": pa.list_(pa.int64()),
}


def different(values: np.ndarray) -> np.ndarray:
    """The different values (none negative), ascending."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]


def block_of(texts: list[bytes], aligner: Aligner, with_groups: bool) -> dict[str, object]:
    """The columns of ``DOCUMENT`` for some documents."""
    split = aligner.split(texts)
    numbers = {w: i for i, w in enumerate(set(chain.from_iterable(split)))}
    known = [aligner.known[w] for w in numbers]
    links = np.frombuffer(b"".join([k[1] for k in known]), dtype=np.int64)
    link_starts = ranges(np.array([len(k[1]) // 8 for k in known], dtype=np.int64))
    word_starts = ranges(np.array([len(ws) for ws in split], dtype=np.int64))
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), dtype=np.int64, count=int(word_starts[-1]))
    pairs, places = np.unique(links & PAIR, return_inverse=True)

    # each document counts once for a pair, however often it links it
    owner = np.repeat(np.arange(len(texts)), np.diff(word_starts))
    once = different(owner * (len(numbers) + 1) + words)
    owner, word = np.divmod(once, len(numbers) + 1)
    held = np.repeat(owner, np.diff(link_starts)[word]) * (len(pairs) + 1) + places[expand(link_starts, word)]
    holders = np.bincount(different(held) % (len(pairs) + 1), minlength=len(pairs))

    def totals(values: np.ndarray) -> np.ndarray:
        return group_sums(group_sums(values, link_starts)[words], word_starts)

    groups = [k[0] for k in known]
    places_of, cuts = words.tolist(), word_starts.tolist()
    # each word's groups end in a semicolon; the last of a text goes
    texts_of = ["".join([groups[i] for i in places_of[a:b]])[:-1] for a, b in zip(cuts, cuts[1:])]
    n_links = totals(np.ones_like(links))
    named = places.astype(np.uint16 if len(pairs) <= 1 << 16 else np.uint32)[expand(link_starts, words)]
    parts = ranges(n_links).tolist()
    others = [None] * (len(texts) - 1)
    return {
        "n_a": totals(links >> 1 & 1), "n_b": totals(links & 1), "n_groups": totals(links & 3 == 3), "n_links": n_links,
        "groups_sha256": [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in texts_of],
        "groups": texts_of if with_groups else [None, *others],
        "links": [named[a:b].tobytes() for a, b in zip(parts, parts[1:])],
        "pairs": [pairs, *others], "holders": [holders, *others],
    }


def _blocks(docs: DataFrame, tokenizer_a: str, model_b: str, with_groups: bool) -> DataFrame:
    """Documents with the columns of ``DOCUMENT`` and the number of their block, which has a bounded text size."""
    shared_a = share_tokenizer(docs.sparkSession, tokenizer_a)
    with open(model_b, "rb") as f:
        shared_b = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, aligner = TaskContext.get().partitionId() << 32, _aligner(shared_a.value, shared_b.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in slices(texts, BLOCK_BYTES):
                found = block_of(texts[start:end], aligner, with_groups)
                arrays = [pa.array([number] * (end - start), pa.int64()), batch.column(0).slice(start, end - start)]
                arrays += [pa.array(found[name], kind) for name, kind in DOCUMENT.items()]
                yield pa.RecordBatch.from_arrays(arrays, names=["block", "doc_id", *DOCUMENT])
                number += 1

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(run, from_arrow_schema(pa.schema({"block": pa.int64(), "doc_id": pa.int64(), **DOCUMENT})))


def _judged(found: pa.Table, block: pa.Table) -> pa.Table:
    """The documents of a block, given the corpus-wide counts of the block's pairs."""
    values = np.zeros((2, len(found)), dtype=np.int64)
    values[:, found.column("place").to_numpy()] = found.column("n").to_numpy(), found.column("best").to_numpy()
    starts = ranges(block.column("n_links").to_numpy())
    data = b"".join(block.column("links").to_pylist())
    links = np.frombuffer(data, dtype=np.uint16 if len(data) == 2 * starts[-1] else np.uint32)
    count_sum, n_best = (pa.array(group_sums(v[links], starts)) for v in values)
    judged = block.append_column("n_best", n_best).append_column("count_sum", count_sum)
    return judged.select(["doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256", "groups"])


def align_tokens(docs: DataFrame, tokenizer_a: str, model_b: str, with_groups: bool = True) -> DataFrame:
    """How the tokens of a byte-level BPE vocabulary and a sentencepiece vocabulary fit together in each document.

    ``tokenizer_a`` and ``model_b`` are the paths of a tokenizers JSON file and a
    sentencepiece model that puts a space before a text; A gets that space too.
    Special tokens' strings are plain text. Returns per document: doc_id, n_a and n_b
    (tokens), n_groups, n_links (pairs of overlapping tokens), n_best (links that no
    other link of the same id in A beats in the number of documents with it),
    count_sum (those numbers over all links), groups_sha256, and groups:
    ``a1,a2|b1;a3|b2,b3``, the ids of A and B in each group, which
    ``with_groups=False`` leaves out.

    A NULL or empty text has no tokens, and neither has one whose bytes the tokens
    do not give back, such as one with U+2581: its numbers are 0 and its groups ''. Rows that
    repeat a doc_id, or have none, are documents of their own. Other columns are
    ignored; an empty table gives an empty result.
    """
    root = new_folder(docs.sparkSession, "alignment")
    blocks = stored(_blocks(docs, tokenizer_a, model_b, with_groups), f"{root}/blocks")
    counted = blocks.select(F.inline(F.arrays_zip("pairs", "holders"))).groupBy("pairs").agg(F.sum("holders").alias("n"))
    # at most as many rows as B has ids share an id in A
    same_a = Window.partitionBy(F.shiftright("pairs", 32))
    counts = stored(counted.withColumn("best", (F.col("n") == F.max("n").over(same_a)).cast("bigint")), f"{root}/counts")

    asked = blocks.select(F.col("block").alias("asking"), F.posexplode("pairs").alias("place", "pairs"))
    # a block meets its counts as plain rows: lists of them would fill the memory of the tasks that gather them
    found = asked.join(counts, "pairs").select("asking", "place", "n", "best")
    met = found.groupBy("asking").cogroup(blocks.drop("pairs", "holders").groupBy("block"))
    schema = "doc_id bigint, " + ", ".join(f"{c} bigint" for c in [*COUNTS, "n_best", "count_sum"]) + ", groups_sha256 string, groups string"
    return met.applyInArrow(_judged, schema).drop(*["groups"] * (not with_groups))


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens in the 50k byte-level vocabulary against those in the 32k piece vocabulary."""
    return align_tokens(read_documents(spark, folder), tokenizer_file(VOCABULARY_A), tokenizer_file(VOCABULARY_B), with_groups=False)
