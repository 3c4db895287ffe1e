"""Sharding by jump consistent hashing.

A row's key alone decides its shard. The hash walks over the shard counts at
which the key would move: from shard ``b`` it jumps to ``floor((b + 1) / u)``,
``u`` being a uniform number drawn from (key, b), and the last stop below the
shard count is the shard. No ring table is stored, shards come out even, and a
further shard only takes rows into itself: every other row keeps its place.

Everything is built from column functions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.llm.texts import read_documents

SHARDS = 8
ROWS_PER_BUCKET = 50_000
# a key makes about ln(shards) jumps; more than this many has a probability below 1e-50 for any int shard count
MOST_JUMPS = 128


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards`` - 1 of a key (any hashable column; NULL is a key like any other)."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(at: Column, _: Column) -> Column:
        # 31 random bits, plus one so that the divisor is never zero
        drawn = F.shiftrightunsigned(F.xxhash64(key, at), 33) + F.lit(1)
        to = F.floor((at + F.lit(1)).cast("double") * F.lit(float(1 << 31)) / drawn.cast("double"))
        return F.when((at >= 0) & (to < shards), to).otherwise(F.when(at >= 0, -at - 1).otherwise(at))

    # a stop is kept as -(shard + 1) once the next jump would leave the range
    steps = F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS)))
    last = F.aggregate(steps, F.lit(0).cast("bigint"), jump)
    return F.when(last < 0, -last - 1).otherwise(last).cast("int")


def with_slots(rows: DataFrame, shard_col: str, order: list[str], buckets: int) -> DataFrame:
    """Add ``slot``, the row's position in its shard, gapless from 0.

    A shard's rows are numbered within ``buckets`` hash buckets in parallel and
    shifted by the sizes of the buckets before theirs, so no task holds a whole
    shard. ``order`` breaks ties between rows; rows equal in all of it are interchangeable.
    """
    placed = rows.withColumn("__bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    sizes = placed.groupBy(F.col(shard_col).alias("__shard"), F.col("__bucket").alias("__b")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("__shard").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__shard", "__b", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    inside = F.row_number().over(Window.partitionBy(shard_col, "__bucket").orderBy(*order))
    numbered = placed.withColumn("__row", inside)
    joined = numbered.join(offsets, (F.col(shard_col) == F.col("__shard")) & (F.col("__bucket") == F.col("__b")))
    return joined.withColumn("slot", F.col("__offset") + F.col("__row") - 1).drop("__bucket", "__shard", "__b", "__n", "__offset", "__row")


def shard_documents(docs: DataFrame, shards: int = SHARDS, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Place every document in a shard by its ``doc_id``.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law
    (``key``), shard, slot (gapless from 0 in each shard) and grown_shard (the
    shard if there were one more). A NULL text counts as empty. Rows that repeat
    a doc_id go to the same shard and get slots of their own. Other columns of
    ``docs`` are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    key = F.col("doc_id")
    placed = docs.select(
        key,
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(key, shards).alias("shard"),
        jump_shard(key, shards + 1).alias("grown_shard"),
    )
    buckets = max(1, -(-docs.count() // (shards * rows_per_bucket)))
    out = with_slots(placed, "shard", ["doc_id", "text_crc32"], buckets)
    return out.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def write_shards(rows: DataFrame, path: str, shard_col: str = "shard") -> None:
    """Write rows as one Parquet folder per shard; a shard's rows spread over several files by their hash."""
    rows.repartition(shard_col, F.pmod(F.xxhash64(*[c for c in rows.columns if c != shard_col]), F.lit(16))) \
        .write.partitionBy(shard_col).parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shards 0 to 7 for all documents, and where each would lie with a ninth."""
    return shard_documents(read_documents(spark, folder))
