"""Quotes and currencies as they stood at a past moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelens.operators.rates import QUOTE_VALUES


def quotes_as_known(quotes: DataFrame) -> DataFrame:
    """What was known about each quote and when: one row per span of time without a change.

    At any moment a quote is known as the latest fetch until then showed it, as in
    ``latest_quotes``. Returns currency, rate_date, nominal, rate, daily_change,
    known_from (the fetch that brought the value) and known_to (the one that replaced
    it, NULL for the present value). A value that comes back has a span of its own.

    Fetches are ordered within each (currency, rate_date), so a popular currency
    spreads over its days.
    """
    key = ["currency", "rate_date"]
    # of several records fetched at one moment the last one counts
    shown = quotes.groupBy(*key, "fetched_at").agg(F.max(F.struct("page_id", "row_no", *QUOTE_VALUES)).alias("last"))
    values = F.struct(*[F.col(f"last.{c}").alias(c) for c in QUOTE_VALUES]).alias("value")
    by_time = Window.partitionBy(*key).orderBy("fetched_at")
    before = shown.select(*key, "fetched_at", values).withColumn("before", F.lag("value").over(by_time))
    changes = before.where(~F.col("value").eqNullSafe(F.col("before")))
    return changes.select(*key, "value.*", F.col("fetched_at").alias("known_from"), F.lead("fetched_at").over(by_time).alias("known_to"))


def snapshots_in_force(records: DataFrame) -> DataFrame:
    """When each accepted directory page was in force: page_id, from_date and to_date (NULL for the last one).

    ``records`` are those of ``directory_page_records``. A page is in force from the day it
    was fetched until the day before the next one; of several on a day the last one counts.
    """
    accepted = records.where("row_no IS NULL AND reason IS NULL")
    per_day = accepted.groupBy(F.to_date("fetched_at").alias("from_date")).agg(F.max(F.struct("fetched_at", "page_id")).alias("last"))
    # at most one row per calendar day is left, so one task can order them
    following = F.lead("from_date").over(Window.orderBy("from_date"))
    return per_day.select("last.page_id", "from_date", F.date_sub(following, 1).alias("to_date"))


def rates_in_use(rates: DataFrame, records: DataFrame) -> DataFrame:
    """Each country's quotes in the currency that the directory gave it on the day of the quote.

    Returns country, currency, rate_date, nominal and rate. Quotes from before the
    first directory page have no country.
    """
    periods = snapshots_in_force(records)
    last_day = F.lit(rates.agg(F.max("rate_date")).first()[0]).cast("date")
    until = F.least("to_date", last_day)
    # one row per calendar day: its directory page
    days = periods.where(F.col("from_date") <= last_day).select("page_id", F.explode(F.sequence("from_date", until)).alias("rate_date"))
    listed = records.where("row_no IS NOT NULL AND reason IS NULL AND country IS NOT NULL").select("page_id", "country", "currency").distinct()
    return rates.join(days, "rate_date").join(listed, ["page_id", "currency"]).select("country", "currency", "rate_date", "nominal", "rate")
