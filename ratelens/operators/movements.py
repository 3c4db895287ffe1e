"""How currencies move from quote to quote, which ones move together, and what a move means."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def moves(rates: DataFrame) -> DataFrame:
    """Relative move of the rate per unit between consecutive quotes: currency, since, until, move.

    Rows with a nominal below 1 are left out, and so are moves from a rate of zero.
    """
    quotes = rates.where("nominal >= 1").select("currency", "rate_date", (F.col("rate") / F.col("nominal")).alias("unit"))
    by_day = Window.partitionBy("currency").orderBy("rate_date")
    pairs = quotes.select("currency", F.lag("rate_date").over(by_day).alias("since"), F.col("rate_date").alias("until"),
                          F.try_divide("unit", F.lag("unit").over(by_day)).alias("ratio"))
    return pairs.where("ratio IS NOT NULL").select("currency", "since", "until", (F.col("ratio") - 1).alias("move"))


def currency_correlations(rates: DataFrame) -> DataFrame:
    """Pearson correlation of each two currencies over the moves that they share.

    A shared move has the same two dates in both. The pairs of a day are those of
    the quoted currencies, some dozens, whatever the number of pages. The correlation is
    NULL when one of the two always moved by the same amount.
    """
    m = moves(rates)
    a = m.select("since", "until", F.col("currency").alias("currency_a"), F.col("move").alias("x"))
    b = m.select("since", "until", F.col("currency").alias("currency_b"), F.col("move").alias("y"))
    steady = (F.min("x") == F.max("x")) | (F.min("y") == F.max("y"))
    # corr() fails on a steady currency under ANSI arithmetic
    correlation = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    both = a.join(b, ["since", "until"]).where("currency_a < currency_b").groupBy("currency_a", "currency_b")
    return both.agg(F.count(F.lit(1)).alias("moves"), F.when(~steady, correlation).alias("correlation")).where("moves >= 2")


# a rate that moves to its hundredfold or hundredth between two quotes is counted in another unit
LEAST_ZEROS = 2


def unit_rates(rates: DataFrame) -> DataFrame:
    """Rate per single unit of each usable quote: nominal of at least 1, rate above 0 and finite."""
    usable = rates.where((F.col("nominal") >= 1) & (F.col("rate") > 0) & (F.col("rate") < float("inf")))
    return usable.select("currency", "rate_date", (F.col("rate") / F.col("nominal")).alias("unit_rate"))


def redenominated_rates(rates: DataFrame) -> DataFrame:
    """Every usable quote per unit of the currency's present money: currency, rate_date, unit_rate, present_rate.

    When zeros are struck off a currency, its rate jumps by a power of ten that no market
    move explains. Each quote is multiplied by the factors of all later such jumps, so that
    the history has none.
    """
    by_day = Window.partitionBy("currency").orderBy("rate_date")
    zeros = F.rint(F.log10(F.col("unit_rate") / F.lag("unit_rate").over(by_day)))
    jumps = unit_rates(rates).withColumn("zeros", F.when(F.abs(zeros) >= LEAST_ZEROS, zeros).otherwise(0.0))
    later = F.coalesce(F.sum("zeros").over(by_day.rowsBetween(1, Window.unboundedFollowing)), F.lit(0.0))
    return jumps.select("currency", "rate_date", "unit_rate", (F.col("unit_rate") * F.pow(F.lit(10.0), later)).alias("present_rate"))


def home_currency_index(rates: DataFrame) -> DataFrame:
    """Value of the currency that rates are quoted in against all others together: rate_date, currencies, home_index.

    The index starts at 100 and falls by the geometric mean of the others' moves from one
    quote date to the next. A currency counts from its first quote to its last; between
    quotes it stands still. Only one row per date is left when dates are put in order.
    """
    by_day = Window.partitionBy("currency").orderBy("rate_date")
    quotes = unit_rates(rates).select(
        "rate_date",
        F.log(F.col("unit_rate") / F.lag("unit_rate").over(by_day)).alias("move"),
        F.lag("rate_date").over(by_day).isNull().cast("bigint").alias("first"),
        F.lead("rate_date").over(by_day).isNull().cast("bigint").alias("last"),
    )
    days = quotes.groupBy("rate_date").agg(F.sum("move").alias("move"), F.sum("first").alias("first"), F.sum("last").alias("last"))
    earlier = Window.orderBy("rate_date").rowsBetween(Window.unboundedPreceding, -1)
    counted = days.withColumn("currencies", F.coalesce(F.sum("first").over(earlier) - F.sum("last").over(earlier), F.lit(0)))
    mean = F.when(F.col("currencies") > 0, F.coalesce("move", F.lit(0.0)) / F.col("currencies")).otherwise(0.0)
    so_far = Window.orderBy("rate_date").rowsBetween(Window.unboundedPreceding, 0)
    return counted.select("rate_date", "currencies", (100 * F.exp(-F.sum(mean).over(so_far))).alias("home_index"))
