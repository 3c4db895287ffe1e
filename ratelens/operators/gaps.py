"""Posting days without a stored quote, and the archive requests that fill them.

Everything here is bounded by currencies x calendar days: pages are reduced to
one span per currency and first day before they meet the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.parse import parse_date, url_query_param
from ratelens.functions.windows import MAX_SPAN_YEARS, archive_url, shift_years
from ratelens.operators.joins import small_dimension

# some hundred currencies times the days of some decades
MOST_DAYS = 2_000_000


def _url_day(prefix: str) -> Column:
    # a missing part leaves a text that is not a date
    return parse_date(F.concat_ws(".", *[url_query_param(F.col("url"), prefix + part) for part in "dmy"]))


def covered_spans(accepted: DataFrame) -> DataFrame:
    """The days that each accepted page covers: its url's window up to the day it was fetched.

    ``accepted`` has url and fetched_at beside other columns, which stay. A url without
    two dates in order covers nothing.
    """
    dated = accepted.withColumn("start_date", _url_day("b")).withColumn("end_date", _url_day("e")).where("start_date <= end_date")
    capped = dated.withColumn("end_date", F.least("end_date", F.to_date("fetched_at")))
    return capped.where("start_date <= end_date").drop("url")


def avoidable_fetches(requests: DataFrame, posting_days: DataFrame, accepted: DataFrame) -> DataFrame:
    """Which requests pages fetched earlier could have answered.

    ``requests`` has request_id, currency_id, start_date, end_date and requested_at;
    ``accepted`` has currency_id, url and fetched_at of each accepted page. A request needs
    the posting days of its window up to the day it was made. Returns request_id, currency_id, days
    (those needed), at_hand (those that a page fetched before the request covers) and avoidable.
    """
    spans = covered_spans(accepted).groupBy("currency_id", "start_date", "end_date").agg(F.min("fetched_at").alias("since"))
    covered = spans.select("currency_id", F.explode(F.sequence("start_date", "end_date")).alias("posting_date"), "since")
    # one row per currency and day: when a page first covered it
    since = small_dimension(covered.join(F.broadcast(posting_days), "posting_date").groupBy("currency_id", "posting_date").agg(F.min("since").alias("since")), MOST_DAYS)

    until = F.least("end_date", F.to_date("requested_at"))
    days = F.when(F.col("start_date") <= until, F.sequence("start_date", until))
    asked = requests.select("request_id", "currency_id", "requested_at", F.explode(days).alias("posting_date"))
    needed = asked.join(F.broadcast(posting_days), "posting_date").join(since, ["currency_id", "posting_date"], "left")
    found = needed.groupBy("request_id").agg(F.count(F.lit(1)).alias("days"), F.count_if(F.col("since") < F.col("requested_at")).alias("at_hand"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("days", "at_hand")]
    return requests.join(found, "request_id", "left").select("request_id", "currency_id", *counts).withColumn("avoidable", F.col("days") == F.col("at_hand"))


def fetched_spans(accepted: DataFrame) -> DataFrame:
    """Per currency and first day, the last day that an accepted page covers: currency, start_date, end_date.

    ``accepted`` has currency, url and fetched_at of each page. A page covers its
    url's window up to the day it was fetched; a url without two dates in order covers nothing.
    """
    spans = accepted.select("currency", _url_day("b").alias("start_date"), _url_day("e").alias("end_date"),
                            F.to_date("fetched_at").alias("fetch_day"))
    ordered = spans.where("start_date <= end_date")
    return ordered.groupBy("currency", "start_date").agg(F.max(F.least("end_date", "fetch_day")).alias("end_date"))


def posting_gaps(rates: DataFrame, posting_days: DataFrame, spans: DataFrame) -> DataFrame:
    """Posting days between a currency's first and last quote on which it has none.

    ``fetched`` tells whether some page of ``fetched_spans`` covers the day: then the
    archive had no usable quote, else nobody asked. Returns currency, posting_date, fetched.
    """
    life = rates.groupBy("currency").agg(F.min("rate_date").alias("first"), F.max("rate_date").alias("last"))
    days = life.select("currency", F.explode(F.sequence("first", "last")).alias("posting_date"))
    quoted = rates.select("currency", F.col("rate_date").alias("posting_date"))
    gaps = days.join(posting_days, "posting_date", "left_semi").join(quoted, ["currency", "posting_date"], "left_anti")

    # a day is covered when a span that starts by then reaches it: the latest end so far tells
    starts = spans.select("currency", F.col("start_date").alias("posting_date"), "end_date", F.lit(False).alias("gap"))
    both = starts.unionByName(gaps.select("currency", "posting_date", F.lit(None).cast("date").alias("end_date"), F.lit(True).alias("gap")))
    so_far = Window.partitionBy("currency").orderBy("posting_date", "gap").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.coalesce(F.max("end_date").over(so_far) >= F.col("posting_date"), F.lit(False))
    return both.withColumn("fetched", reached).where("gap").select("currency", "posting_date", "fetched")


def _windows(days: Column) -> Column:
    """Cut sorted days into windows of at most two years, each starting at the first day not yet covered."""

    def window(start: Column, end: Column, n: Column) -> Column:
        return F.struct(start.alias("start_date"), end.alias("end_date"), n.cast("bigint").alias("days"))

    def add(windows: Column, day: Column) -> Column:
        last = F.element_at(windows, -1)
        longer = F.concat(F.slice(windows, F.lit(1), F.size(windows) - 1), F.array(window(last.start_date, day, last.days + 1)))
        fits = day <= shift_years(last.start_date, MAX_SPAN_YEARS)
        return F.when(fits, longer).otherwise(F.concat(windows, F.array(window(day, day, F.lit(1)))))

    return F.aggregate(days, F.array(window(days[0], days[0], F.lit(0))), add)


def gap_fetches(gaps: DataFrame, posting_days: DataFrame, catalog: DataFrame) -> DataFrame:
    """Archive urls that together ask for every gap day never fetched, one per window.

    Gap days of a currency with no other posting day between them are fetched
    together, in windows of at most two years. Currencies that the catalog lacks
    have no id to ask for and give no rows.
    """
    # the calendar is a few thousand days, so one task can number it
    calendar = posting_days.select("posting_date", F.row_number().over(Window.orderBy("posting_date")).alias("place"))
    missing = gaps.where(~F.col("fetched")).join(calendar, "posting_date")
    run = F.col("place") - F.row_number().over(Window.partitionBy("currency").orderBy("posting_date"))
    runs = missing.select("currency", "posting_date", run.alias("run")).groupBy("currency", "run").agg(
        F.array_sort(F.collect_list("posting_date")).alias("days"))
    windows = runs.select("currency", F.inline(_windows(F.col("days"))))
    named = windows.join(catalog.select("currency_id", "currency"), "currency")
    return named.select("currency_id", "currency", "start_date", "end_date", "days",
                        archive_url(F.col("currency_id"), F.col("start_date"), F.col("end_date")).alias("url"))
