"""Joins in which a single key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMMON = 1_000


def join_counted(rows: DataFrame, counted: DataFrame, on: list[str], common: int = COMMON) -> DataFrame:
    """Inner join with a table that has one row per key and in ``n`` the number of rows with it.

    Fewer than ``common`` keys can each hold more than one part in ``common`` of
    the rows. Those are broadcast, and their rows stay where they are; the others
    are shuffled, and none of them fills a task. ``n`` is not returned. NULL keys
    match nothing. ``counted`` is read several times, so it should be a stored table.
    """
    most = (counted.agg(F.sum("n")).first()[0] or 0) / common
    frequent, rare = counted.where(F.col("n") > most), counted.where(F.col("n") <= most)
    others = rows.join(F.broadcast(frequent.select(*on)), on, "left_anti")
    return rows.join(F.broadcast(frequent), on).unionByName(others.join(rare, on)).drop("n")
