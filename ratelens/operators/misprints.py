"""Quotes that were printed wrongly, found by the quotes around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.operators.movements import unit_rates

NEIGHBOURS = 7
# orders of magnitude by which a quote may miss its neighbours' level besides the misplaced mark: a move of 40 %
SLACK = 0.15
LEAST_SPREADS = 5


def _median(values: Column) -> Column:
    """The middle value of an array, the lower one of two; NULL for an empty array."""
    return F.get(F.array_sort(values), F.floor((F.size(values) - 1) / 2).cast("int"))


def misplaced_decimal_marks(rates: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Quotes whose decimal mark stands in the wrong place: currency, rate_date, unit_rate, places, likely_unit_rate.

    A quote is listed if it lies a power of ten away from the median of the ``neighbours``
    quotes before it and, by the same power, from that of those after it. ``places`` is
    this power: 1 for a rate ten times too high. The distance must also exceed five times the
    median distance of these quotes from their medians, so that currencies which
    often move that far are left alone.

    When zeros are struck off a currency, quotes agree with one of their sides, so they are not
    listed. Neither are the first and last quote of a currency, which have one side only, nor
    quotes with a nominal below 1 or a rate that is not positive and finite. ``rates`` has one row
    per currency and date; a currency's rows are as many as its quote days.
    """
    by_day = Window.partitionBy("currency").orderBy("rate_date")
    levels = unit_rates(rates).withColumn("level", F.log10("unit_rate"))
    sides = levels.select(
        "*",
        F.collect_list("level").over(by_day.rowsBetween(-neighbours, -1)).alias("before"),
        F.collect_list("level").over(by_day.rowsBetween(1, neighbours)).alias("after"),
    ).withColumns({"low": _median(F.col("before")), "high": _median(F.col("after"))})

    off_before, off_after = F.col("level") - F.col("low"), F.col("level") - F.col("high")
    places = F.rint(off_before)
    distances = F.concat(F.transform("before", lambda v: F.abs(v - F.col("low"))), F.transform("after", lambda v: F.abs(v - F.col("high"))))
    wrong = (
        (places != 0) & (places == F.rint(off_after))
        & (F.greatest(F.abs(off_before - places), F.abs(off_after - places)) <= SLACK)
        & (F.least(F.abs(off_before), F.abs(off_after)) > LEAST_SPREADS * _median(distances))
    )
    likely = F.col("unit_rate") / F.pow(F.lit(10.0), places)
    return sides.where(wrong).select("currency", "rate_date", "unit_rate", places.cast("int").alias("places"), likely.alias("likely_unit_rate"))
