"""Byte-level BPE encoding with a memory of words.

Encoding is a function of each word alone: in a byte-level BPE vocabulary a
space starts a token and never ends one after another character, so a text may
be cut before every single space and the parts encoded by themselves. Texts
repeat their words, so each task keeps the ids of the words it has met and hands
only new ones to the tokenizers library. Where the cut could fall inside a run
of white space, or a text spells out a special token, the library gets the whole text.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from functools import lru_cache
from itertools import chain
from weakref import WeakKeyDictionary

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

WORDS_KEPT = 300_000
WORD_IDS_KEPT = 800_000
# a single space with white space (or nothing more) after it and white space before it
INSIDE_WHITE_SPACE = re.compile(r" (?<=\s )(?:\s|\Z)")
# Letters of scripts that every Unicode version agrees on, and words of them that may be cut between letters and
# other characters: without apostrophes, which take letters along ('s), and with single line breaks inside only.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏЀ-ҁҊ-ԯ"
CUTTABLE = re.compile(rf"[!-&(-~{LETTERS}]+(?:\n[!-&(-~{LETTERS}]+)*")
WORD_PARTS = re.compile(rf"[{LETTERS}]+|[^{LETTERS}]+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer file's text (a vocabulary: a few MB, whatever the data) to the executors."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


@lru_cache(maxsize=2)
def load_tokenizer(text: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(text)


class WordMemory:
    """What a tokenizer makes of a text, put together from what it makes of each word.

    ``learn`` turns the strings of new words into remembered values, in one call for many.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        added = tokenizer.get_added_tokens_decoder().values()
        self.special = [t.content for t in added]
        self.splits = tokenizer.normalizer is None and type(tokenizer.pre_tokenizer).__name__ == "ByteLevel"
        self.known: dict[str, object] = {}

    def learn(self, strings: list[str]) -> list:
        raise NotImplementedError

    def split(self, texts: list[bytes]) -> list[list[str] | str]:
        """Each text's words; a text that must stay whole comes back as a string."""
        out: list[list[str] | str] = []
        for raw in texts:
            text = raw.decode("utf-8", "replace")
            if not self.splits or any(s in text for s in self.special) or INSIDE_WHITE_SPACE.search(text):
                out.append(text)
                continue
            words = text.split(" ")
            words[0] = " " + words[0]  # marks the one word that no space precedes
            out.append(words)
        return out

    def parts(self, texts: list[bytes]) -> list[list[str] | str]:
        """Each text's words as ``split`` gives them, all of them known."""
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        out = self.split(texts)
        new = list(set(chain.from_iterable(x for x in out if type(x) is list)).difference(self.known))
        self.known.update(zip(new, self.learn([w[1:] if w[:1] == " " else " " + w for w in new])))
        return out


class WordIds(dict):
    """Token ids of words, learned when a word is first looked up.

    A space before a word marks that none precedes it in the text. Once ``kept``
    words are held they become the older half, which the next full half replaces;
    a word met again moves to the newer one. So frequent words stay known, however
    many rare ones a corpus has. A new word is put together from its letters and
    its punctuation, which other words share.
    """

    def __init__(self, tokenizer, kept: int = WORD_IDS_KEPT):
        super().__init__()
        self.tokenizer, self.kept = tokenizer, kept
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            first = word[:1] == " "
            text = word[1:] if first else word
            parts = WORD_PARTS.findall(text) if CUTTABLE.fullmatch(text) else []
            if len(parts) > 1:
                ids = self[" " * first + parts[0]] + b"".join([self[" " + p] for p in parts[1:]])
            else:
                ids = self.encode(text if first else " " + text)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The library's ids of a text, without special tokens added."""
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def make_room(self) -> None:
        if len(self) > self.kept:
            self.older = dict(self)
            self.clear()


class IdMemory(WordMemory):
    """Token ids of texts."""

    def __init__(self, tokenizer, kept: int = WORD_IDS_KEPT):
        super().__init__(tokenizer)
        self.known = WordIds(tokenizer, kept)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text as the library gives them, without special tokens added."""
        self.known.make_room()
        ids_of = self.known.__getitem__
        return [np.frombuffer(b"".join(map(ids_of, p)) if type(p) is list else self.known.encode(p), dtype="<u4") for p in self.split(texts)]


_id_memories: WeakKeyDictionary[Broadcast, IdMemory] = WeakKeyDictionary()


def id_memory(shared: Broadcast) -> IdMemory:
    """This worker process's id memory for a shared tokenizer.

    Tasks that use the same broadcast share it. Spark takes the broadcast from a worker
    whose next task has no use for it, and the memory, which can take hundreds of MB, goes with it.
    """
    memory = _id_memories.get(shared)
    if memory is None:
        memory = _id_memories[shared] = IdMemory(load_tokenizer(shared.value))
    return memory


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of token ids written as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, dtype="<u4"))
