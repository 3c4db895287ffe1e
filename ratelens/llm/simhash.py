"""SimHash near-duplicates found by multi-index hashing.

A document's fingerprint has a bit set where most of its word shingles' hashes
have it, so similar texts get fingerprints that differ in few bits. To find them
without comparing all pairs, fingerprints are cut into segments: two that are
close overall must be very close in one segment, where all near values can be
enumerated and looked up. With very many fingerprints one segment tells too little;
several are then looked up together, of which some must be equal.
"""

from __future__ import annotations

from itertools import chain, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.components import connected_components, new_folder, stored
from ratelens.llm.joins import join_counted
from ratelens.llm.texts import map_texts, ranges, read_documents

SHINGLE = 4
DISTANCE = 4
SEED = 42
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# four 16-bit counters of one 64-bit word add up at most this many shingles before they could run over
_ADDED = 65_535
_LANES = np.uint64(0x0001000100010001)


def shingles_of(text: bytes, length: int) -> list[bytes]:
    """The text's word shingles, repeats included; the whole word sequence where it is shorter."""
    words = text.translate(_LOWER).split()
    if len(words) <= length:
        return [b" ".join(words)] if words else []
    return list(map(b" ".join, zip(*(words[k:] for k in range(length)))))


def fingerprints(texts: list[bytes], length: int = SHINGLE, seed: int = SEED) -> np.ndarray:
    """64-bit SimHash of each text: a bit is set where over half of the shingle hashes set it."""
    lists = [shingles_of(t, length) for t in texts]
    counts = np.array([len(x) for x in lists], dtype=np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(lists), [seed] * int(counts.sum())), dtype=np.uint64, count=int(counts.sum()))
    # groups of bounded length, so that the lane counters cannot run over
    starts = ranges(counts)
    parts = [np.arange(a, b, _ADDED) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
    owner = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
    out = np.zeros(len(texts), dtype=np.uint64)
    if not len(hashes):
        return out
    begins = np.concatenate(parts).astype(np.int64)
    for bit in range(16):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, begins)
        for lane in range(0, 64, 16):
            ones = np.bincount(owner, weights=(lanes >> np.uint64(lane)) & np.uint64(0xFFFF), minlength=len(texts))
            out |= (2 * ones > counts).astype(np.uint64) << np.uint64(bit + lane)
    return out


def segment_widths(segments: int) -> list[int]:
    """Bits of each fingerprint segment, together 64."""
    return [64 // segments + (i < 64 % segments) for i in range(segments)]


def segment_radii(segments: int, distance: int) -> list[int]:
    """The ball to search in each segment; -1 for none.

    Fingerprints within ``distance`` must lie within these radii in at least one
    segment: otherwise their distances would add up to more.
    """
    radius, rest = divmod(distance, segments)
    return [radius if i <= rest else radius - 1 for i in range(segments)]


def choose_segments(count: int, distance: int) -> int:
    """As many segments as keep a segment's values about as numerous as the fingerprints; any number finds the same links."""
    return max(1, min(distance + 1, 64 // max(16, count.bit_length())))


def choose_together(count: int, distance: int) -> int:
    """How many of ``distance`` plus that many segments are looked up together; 0 while balls in single ones are cheaper.

    Of so many segments at least that number are equal in two close fingerprints. They
    have enough bits for a lookup to find a few fingerprints only, however many there are.
    """
    if count.bit_length() <= 21:
        return 0
    return next((t for t in range(1, 65 - distance) if 64 * t // (distance + t) >= min(count.bit_length() - 3, 60)), 64 - distance)


def lookups(count: int, distance: int) -> float:
    """Keys that are looked up for each fingerprint on average."""
    if together := choose_together(count, distance):
        return comb(distance + together, together)
    segments = choose_segments(count, distance)
    balls = zip(segment_widths(segments), segment_radii(segments, distance))
    # of two neighbouring values only one looks for the other
    return sum(1 + sum(comb(width, r) for r in range(1, radius + 1)) / 2 for width, radius in balls if radius >= 0)


def _segments(segments: int) -> list[tuple[int, Column]]:
    widths = segment_widths(segments)
    return [(w, F.shiftrightunsigned("fp", sum(widths[:i])).bitwiseAND(F.lit((1 << w) - 1))) for i, w in enumerate(widths)]


def hamming_links(prints: DataFrame, distance: int, segments: int) -> DataFrame:
    """Pairs (a, b) of ids whose fingerprints differ in at most ``distance`` bits.

    ``prints`` has id and fp, each fp once. Every fingerprint is filed under the
    value of each of its segments. A lookup enumerates the segment values in a
    small ball around a fingerprint's own; of two neighbouring values only the
    one with a 0 at the highest differing bit looks for the other. Matches are
    kept if their complete fingerprints are close enough.
    """
    parts, radii = _segments(segments), segment_radii(segments, distance)

    def key(i: int, value: Column) -> Column:
        return F.struct(F.lit(i).alias("s"), value.alias("v"))

    table = prints.select(F.col("id").alias("b"), F.col("fp").alias("fb"), F.explode(F.array(*[key(i, v) for i, (_, v) in enumerate(parts) if radii[i] >= 0])).alias("key"))

    def ball(i: int, width: int, value: Column) -> Column:
        masks = [sum(1 << b for b in bits) for r in range(radii[i] + 1) for bits in combinations(range(width), r)]
        # each mask with its highest bit
        pairs = F.array(*[F.struct(F.lit(m).cast("bigint").alias("m"), F.lit((1 << m.bit_length()) >> 1).cast("bigint").alias("t")) for m in masks])
        return F.transform(F.filter(pairs, lambda x: value.bitwiseAND(x["t"]) == 0), lambda x: key(i, value.bitwiseXOR(x["m"])))

    probes = [ball(i, width, value) for i, (width, value) in enumerate(parts) if radii[i] >= 0]
    lookups = prints.select(F.col("id").alias("a"), F.col("fp").alias("fa"), F.explode(F.concat(*probes)).alias("key"))
    close = F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= distance
    return lookups.join(table, "key").where(close & (F.col("a") != F.col("b"))).select("a", "b").distinct()


def joint_links(prints: DataFrame, distance: int, together: int) -> DataFrame:
    """The pairs of ``hamming_links``, found by several equal segments at once."""
    widths = segment_widths(distance + together)
    masks = [((1 << w) - 1) << sum(widths[:i]) for i, w in enumerate(widths)]
    # as signed 64-bit numbers
    chosen = [(m ^ 1 << 63) - (1 << 63) for m in map(sum, combinations(masks, together))]
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("s"), F.col("fp").bitwiseAND(F.lit(m)).alias("v")) for i, m in enumerate(chosen)])).alias("key")
    a = prints.select(F.col("id").alias("a"), F.col("fp").alias("fa"), keys)
    b = prints.select(F.col("id").alias("b"), F.col("fp").alias("fb"), keys)
    close = F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= distance
    return a.join(b, "key").where(close & (F.col("a") < F.col("b"))).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, length: int = SHINGLE, distance: int = DISTANCE, segments: int | None = None, together: int | None = None) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked.

    Fingerprints of ``length``-word shingles link at ``distance`` or fewer
    differing bits. Returns doc_id, fingerprint (16 hex digits) and component_id,
    the smallest doc_id that links lead to, the document itself included. ``segments``
    and ``together`` set how links are searched, which is chosen by their number else.

    NULL texts and texts without words have fingerprint zero and link like any
    other. Equal fingerprints are looked up once, however many documents share
    one. Rows that repeat a doc_id count as the same document; a NULL doc_id
    never names a component. Other columns are ignored; an empty table gives an
    empty result.
    """
    root = new_folder(docs.sparkSession, "simhash")
    work = lambda texts: {"fp": fingerprints(texts, length).view(np.int64)}
    prints = stored(map_texts(docs, work, {"fp": pa.int64()}, "fp bigint"), f"{root}/fingerprints")
    groups = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("n")), f"{root}/distinct")
    named, count = groups.where("id is not null"), groups.count()
    if together is None and segments is None:
        together = choose_together(count, distance)
    found = joint_links(named, distance, together) if together else hamming_links(named, distance, segments or choose_segments(count, distance))
    components = connected_components(found)
    named = stored(groups.join(components, "id", "left").select("fp", "n", F.coalesce("component", "id").alias("component_id")), f"{root}/named")
    return join_counted(prints, named, ["fp"]).select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate group."""
    return near_duplicates(read_documents(spark, folder))
