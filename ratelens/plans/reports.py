"""Monitoring reports over the landing area and the rates table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.operators import extract as X
from ratelens.operators import gaps as G
from ratelens.operators import history, movements
from ratelens.operators import reports as R
from ratelens.operators.requests import distinct_requests, request_fetch_plan, validate_fetch_requests
from ratelens.plans.pipeline import RatePipeline

# Expected-result SQL (DuckDB dialect): page ids landed more than once and whether the
# copies are identical in every column.
LANDED_PAGE_COPIES_SQL = """
SELECT page_id, count(*) AS copies,
  count(DISTINCT {'request_id': request_id, 'url': url, 'status': status, 'html': html, 'fetched_at': fetched_at}) = 1
    AS identical
FROM rate_pages GROUP BY page_id HAVING count(*) >= 2
"""


def daily_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The rate in force on every calendar day between a currency's first and last quote."""
    return R.daily_rates(RatePipeline(spark, folder).rates)


def landing_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return R.landing_duplicates(RatePipeline(spark, folder).landed.rate_pages)


def fetch_success_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    return R.fetch_success_by_currency(RatePipeline(spark, folder).rate_records)


def quote_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return R.quote_revisions(RatePipeline(spark, folder).extracted)


def nominal_changes(spark: SparkSession, folder: str) -> DataFrame:
    return R.nominal_changes(RatePipeline(spark, folder).rates)


def currency_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return R.currency_coverage(RatePipeline(spark, folder).rates)


def daily_change_check(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_change_check(RatePipeline(spark, folder).rates)


def approx_quote_keys(spark: SparkSession, folder: str) -> DataFrame:
    return R.quote_keys(RatePipeline(spark, folder, materialize=False).extracted)


def monthly_rates(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_rates(RatePipeline(spark, folder).rates)


def rejects_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return R.rejects_by_day(RatePipeline(spark, folder, materialize=False).rate_records)


def currency_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """How closely each two currencies move together."""
    return movements.currency_correlations(RatePipeline(spark, folder).rates)


def home_currency_index(spark: SparkSession, folder: str) -> DataFrame:
    """How the currency that all rates are quoted in moved against the others together."""
    return movements.home_currency_index(RatePipeline(spark, folder).rates)


def quotes_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """The full history of what was known about each quote and when."""
    return history.quotes_as_known(RatePipeline(spark, folder, materialize=False).extracted)


def rates_in_use_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's rate history in the currency it used on each day."""
    p = RatePipeline(spark, folder)
    records = p.work.write("snapshot_records", X.directory_page_records(p.landed.directory_snapshots))
    return history.rates_in_use(p.rates, records)


def avoidable_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Which form requests could have been answered from pages fetched earlier."""
    p = RatePipeline(spark, folder)
    asked = p.landed.fetch_requests
    plan = request_fetch_plan(validate_fetch_requests(asked, p.landed.catalog)).join(distinct_requests(asked).select("request_id", "requested_at"), "request_id")
    return G.avoidable_fetches(plan, p.landed.posting_days, _accepted_pages(p))


def _accepted_pages(p: RatePipeline) -> DataFrame:
    """Currency, url and fetch time of each page that extraction accepts."""
    accepted = X.page_outcomes(p.rate_records).where("reason IS NULL").select("page_id", "currency_id", "currency", "fetched_at")
    return accepted.join(p.landed.rate_pages.select("page_id", "url").dropDuplicates(["page_id"]), "page_id")


def _gaps(p: RatePipeline) -> DataFrame:
    return G.posting_gaps(p.rates, p.landed.posting_days, G.fetched_spans(_accepted_pages(p)))


def posting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Posting days inside a currency's quoted span without a stored quote, and whether they were ever fetched."""
    return _gaps(RatePipeline(spark, folder))


def plan_gap_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """The archive urls to fetch so that no posting day stays unasked for."""
    p = RatePipeline(spark, folder)
    return G.gap_fetches(_gaps(p), p.landed.posting_days, p.landed.catalog)
