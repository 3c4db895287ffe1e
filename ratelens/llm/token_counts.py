"""Token counts without encoding everything.

Most of a text consists of strings that a vocabulary holds as one token. Which
of them really encode alone as one token is proved once, on the driver, by
encoding every vocabulary entry. Executors then count a pre-token found in that
set as one token, and only the remaining pre-tokens go through the merges.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.encoding import WordMemory, load_tokenizer, share_tokenizer, tokenizer_file
from ratelens.llm.texts import map_texts, read_documents

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
# how byte-level BPE cuts a text before merging
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def whole_tokens(tokenizer) -> frozenset[str]:
    """The vocabulary strings that, given alone, encode as exactly one token and as one pre-token."""
    strings = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    encoded = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return frozenset(s for s, e in zip(strings, encoded) if len(e.ids) == 1 and PRE_TOKEN.fullmatch(s))


class CountMemory(WordMemory):
    """Numbers of tokens of texts."""

    def __init__(self, tokenizer, whole: frozenset[str]):
        super().__init__(tokenizer)
        self.whole = whole

    def merged(self, strings: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]

    def learn(self, strings: list[str]) -> list[int]:
        # letters outside ASCII may be classed differently by another Unicode version: the library cuts those itself
        cut = [PRE_TOKEN.findall(s) if s.isascii() else [s] for s in strings]
        rest = list({p for parts in cut for p in parts if p not in self.whole})
        merged = dict(zip(rest, self.merged(rest)))
        return [sum([merged.get(p, 1) for p in parts]) for parts in cut]

    def count(self, texts: list[bytes]) -> list[int]:
        known = self.known
        return [sum([known[w] for w in p]) if type(p) is list else self.merged([p])[0] for p in self.parts(texts)]


@lru_cache(maxsize=2)
def _memory(text: str, whole: frozenset[str]) -> CountMemory:
    return CountMemory(load_tokenizer(text), whole)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens and whether they exceed ``limit``.

    ``tokenizer`` is the path of a tokenizers JSON file on the driver. Texts are
    counted whole, without begin, end or added special tokens. A NULL or empty
    text has no bytes and no tokens; repeated rows are counted each; other
    columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    shared: Broadcast = share_tokenizer(spark, tokenizer)
    whole: Broadcast = spark.sparkContext.broadcast(whole_tokens(load_tokenizer(shared.value)))

    def work(texts: list[bytes]) -> dict[str, object]:
        return {"n_bytes": [len(t) for t in texts], "n_tokens": _memory(shared.value, whole.value).count(texts)}

    counted = map_texts(docs, work, {"n_bytes": pa.int64(), "n_tokens": pa.int64()}, "n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents in the 50k byte-level vocabulary."""
    return count_tokens(read_documents(spark, folder), tokenizer_file(VOCABULARY))
