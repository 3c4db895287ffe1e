"""Long series made short enough to draw."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHART_POINTS = 200


def thin_series(rel: DataFrame, points: int = CHART_POINTS) -> DataFrame:
    """At most ``points`` rows of each country and currency that keep the shape of its line: country, currency, rate_date, rate, rel_change.

    The first and last date stay. The dates between them are dealt in order to
    ``points - 2`` groups of nearly equal size, and of each group the point stays that
    spans the largest triangle with the points beside it, the earliest of equal ones: peaks
    and dips stay, points on a straight line go. A series of at most ``points`` dates
    is returned whole. Rows without a change are left out, since a chart has a gap there.
    ``rel`` has one row per country, currency and date.
    """
    if points < 3:
        raise ValueError("a thinned series needs at least 3 points")
    series = Window.partitionBy("country", "currency")
    by_day = series.orderBy("rate_date")
    x, y = F.unix_date("rate_date"), F.col("rel_change")
    placed = rel.where("rel_change IS NOT NULL").select(
        "country", "currency", "rate_date", "rate", "rel_change",
        F.row_number().over(by_day).alias("i"), F.count(F.lit(1)).over(series).alias("n"),
        F.abs((x - F.lag(x).over(by_day)) * (F.lead(y).over(by_day) - y) - (F.lead(x).over(by_day) - x) * (y - F.lag(y).over(by_day))).alias("area"),
    )
    between = 1 + F.floor((F.col("i") - 2) * (points - 2) / F.greatest(F.col("n") - 2, F.lit(1)))
    group = F.when(F.col("i") == 1, 0).when(F.col("i") == F.col("n"), points).otherwise(between)
    kept = placed.groupBy("country", "currency", group.alias("part")).agg(F.max(F.struct("area", -F.col("i"), "rate_date", "rate", "rel_change")).alias("p"))
    return kept.select("country", "currency", "p.rate_date", "p.rate", "p.rel_change")
