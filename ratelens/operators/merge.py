"""Keyed merges: last-write-wins reduction and upserts that never delete.

An upsert here is one full outer join of target and batch on the key, so it is
one shuffle of both sides by key (none when both are already partitioned by it),
and each output row is labelled by what happened to its key:

* ``kept``      - key only in the target; the target row stays.
* ``inserted``  - key only in the batch; the batch row is added.
* ``updated``   - key in both and a compared column differs (NULL-safe);
  the update columns take the batch values.
* ``unchanged`` - key in both and no compared column differs; the target row stays,
  even if a column that is not compared differs.

A presence flag on each side tells a match from a row whose values are NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTCOMES = ["inserted", "updated", "unchanged", "kept"]


def _order_cols(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def last_write_wins(batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the values of its last row in ``order_by`` order.

    The same result as applying the rows as successive upserts in that order.
    NULL key values group together. Implemented as an aggregate of the maximum
    ``(order_by..., values...)`` struct per key, so each task reduces its rows
    before the shuffle (partial aggregation) and no row is sorted.
    """
    values = [c for c in batch.columns if c not in keys and c not in order_by]
    packed = F.struct(*_order_cols(order_by), *[F.col(c) for c in values]).alias("_last")
    agg = batch.groupBy(*keys).agg(F.max(packed).alias("_last"))
    return agg.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in list(order_by) + values]).select(
        *batch.columns
    )


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    compare: Sequence[str],
    update: Sequence[str] | None = None,
    outcome_col: str | None = None,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Insert new keys, replace a matched row only when a compared column differs, never delete.

    ``batch`` must hold one row per key, or name ``order_by`` columns so that
    repeated keys are first reduced to their last row (``last_write_wins``).
    That equals applying the rows one by one when every updated column is
    compared; with a narrower ``compare`` only the last row of a key is
    compared with the target. ``update`` names the columns a changed
    row takes from the batch (default: every non-key column). The output has
    the target's columns, one row per key in either side, plus ``outcome_col``
    when given.
    """
    if order_by:
        batch = last_write_wins(batch, keys, order_by)
    value_cols = [c for c in target.columns if c not in keys]
    update = list(value_cols if update is None else update)
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in value_cols], F.lit(True).alias("_in_t"))
    b = batch.select(
        *keys, *[F.col(c).alias(f"_b_{c}") for c in value_cols if c in batch.columns], F.lit(True).alias("_in_b")
    )
    j = t.join(b, list(keys), "full_outer")
    differs = F.lit(False)
    for c in compare:
        differs = differs | ~F.col(f"_t_{c}").eqNullSafe(F.col(f"_b_{c}"))
    outcome = (
        F.when(F.col("_in_t").isNull(), "inserted")
        .when(F.col("_in_b").isNull(), "kept")
        .when(differs, "updated")
        .otherwise("unchanged")
    )
    j = j.withColumn("_outcome", outcome)
    out_cols = []
    for c in value_cols:
        from_batch = F.col("_outcome") == "inserted"
        if c in update:
            from_batch = from_batch | (F.col("_outcome") == "updated")
        src_b = F.col(f"_b_{c}") if c in batch.columns else F.lit(None)
        out_cols.append(F.when(from_batch, src_b).otherwise(F.col(f"_t_{c}")).cast(target.schema[c].dataType).alias(c))
    result = j.select(*keys, *out_cols, F.col("_outcome"))
    result = result.select(*target.columns, "_outcome")
    if outcome_col:
        return result.withColumnRenamed("_outcome", outcome_col)
    return result.drop("_outcome")


def outcome_counts(upserted: DataFrame, outcome_col: str = "outcome") -> DataFrame:
    """How many rows each outcome has, always all four outcomes (0 when none)."""
    spark = upserted.sparkSession
    labels = spark.createDataFrame([(o, i) for i, o in enumerate(OUTCOMES)], "outcome string, _ord int")
    counts = upserted.groupBy(F.col(outcome_col).alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))
    return (
        labels.join(counts, "outcome", "left")
        .select("outcome", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "_ord")
        .orderBy("_ord")
        .drop("_ord")
    )


def union_batches(named_batches: dict[str, DataFrame], source_col: str = "source") -> DataFrame | None:
    """UNION ALL of batches by column name, each row tagged with its batch name."""
    out = None
    for name, df in named_batches.items():
        tagged = df.select(F.lit(name).alias(source_col), *df.columns)
        out = tagged if out is None else out.unionByName(tagged)
    return out
