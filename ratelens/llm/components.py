"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.sources.store import default_root


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table to shared storage and read it back: later jobs, and tasks repeated after a lost executor, start from it."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(id, component): each linked id with the smallest id it is connected to.

    Alternating star contraction: every id in turn points its larger and its
    smaller neighbours at the smallest one it knows, until each component is a
    star around its smallest id. The number of rounds grows with the logarithm of
    the longest path, and a round costs two joins over the remaining links. Ids
    that only link to themselves, or to NULL, are left out.
    """
    root = default_root(links.sparkSession, "components")
    high, low = F.greatest(left, right).alias("u"), F.least(left, right).alias("v")
    # greatest and least skip NULLs, so the columns are tested first
    edges = links.where(F.col(left) != F.col(right)).select(high, low).distinct()
    edges = stored(edges, f"{root}/links")
    state, turn = None, 0
    while state != (state := edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()):
        edges = stored(_small_star(_large_star(edges)), f"{root}/round-{turn}")
        turn += 1
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(edges.select(F.col("v"), F.col("v")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of an id at the smallest id among it and its neighbours."""
    both = edges.union(edges.select(F.col("v"), F.col("u")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point every smaller neighbour of an id, and the id, at the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.select("u", F.col("m").alias("v"))).distinct()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run's intermediate tables in the cluster's shared storage."""
    return default_root(spark, purpose)
