"""Request jobs: form validation, fetch plans, country comparisons and refresh replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens import schemas
from ratelens.functions.windows import baseline_window_end, as_date
from ratelens.operators import compare as C
from ratelens.operators import refresh as RF
from ratelens.operators import reports as R
from ratelens.operators import requests as Q
from ratelens.plans.pipeline import ANCHOR, BACKFILL_END, BACKFILL_START, RatePipeline

# Expected-result SQL (DuckDB dialect, landed tables as views) stating what the request
# checks return; the tests compare the Spark jobs with it.

TWO_YEARS_AFTER_START_SQL = (
    "(make_date(year(start_date) + 2, month(start_date), 1) + CAST(day(start_date) - 1 AS INTEGER))"
)
TWO_YEARS_BEFORE_END_SQL = "(make_date(year(end_date) - 2, month(end_date), 1) + CAST(day(end_date) - 1 AS INTEGER))"

FETCH_REQUEST_REASONS_SQL = f"""
WITH r AS (
  SELECT DISTINCT request_id, trim(currency_id) AS currency_id, start_date, end_date FROM fetch_requests
)
SELECT request_id, currency_id, start_date, end_date,
  CASE
    WHEN start_date IS NULL OR end_date IS NULL THEN 'null_date'
    WHEN currency_id NOT IN (SELECT currency_id FROM quote_currencies) THEN 'unknown_currency'
    WHEN start_date > end_date THEN 'start_after_end'
    WHEN end_date > {TWO_YEARS_AFTER_START_SQL} THEN 'over_two_years'
  END AS reason
FROM r
"""

REPAIRED_WINDOWS_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, start_date, end_date FROM fetch_requests)
SELECT request_id, 'start' AS keep, start_date,
  CASE
    WHEN start_date IS NULL OR end_date IS NULL THEN end_date
    WHEN start_date > end_date THEN start_date + 1
    WHEN end_date > {TWO_YEARS_AFTER_START_SQL} THEN {TWO_YEARS_AFTER_START_SQL}
    ELSE end_date
  END AS end_date
FROM r
UNION ALL
SELECT request_id, 'end' AS keep,
  CASE
    WHEN start_date IS NULL OR end_date IS NULL OR start_date > end_date THEN start_date
    WHEN start_date < {TWO_YEARS_BEFORE_END_SQL} THEN {TWO_YEARS_BEFORE_END_SQL}
    ELSE start_date
  END AS start_date,
  CASE WHEN start_date > end_date THEN start_date + 1 ELSE end_date END AS end_date
FROM r
"""

ARCHIVE_URL_SQL = (
    "'https://kursarchiv.example.test/rates/archive?src=7301&pv=1&cur=' || {cur}"
    " || '&bd=' || strftime({s}, '%d') || '&bm=' || strftime({s}, '%m') || '&by=' || strftime({s}, '%Y')"
    " || '&ed=' || strftime({e}, '%d') || '&em=' || strftime({e}, '%m') || '&ey=' || strftime({e}, '%Y') || '#archive'"
)

REQUEST_FETCH_URLS_SQL = f"""
WITH v AS ({FETCH_REQUEST_REASONS_SQL}),
w AS (
  SELECT request_id, currency_id, start_date,
    CASE
      WHEN start_date > end_date THEN start_date + 1
      WHEN end_date > {TWO_YEARS_AFTER_START_SQL} THEN {TWO_YEARS_AFTER_START_SQL}
      ELSE end_date
    END AS end_date
  FROM v WHERE reason IS NULL OR reason IN ('start_after_end', 'over_two_years')
)
SELECT request_id, currency_id, start_date, end_date,
  {ARCHIVE_URL_SQL.format(cur="currency_id", s="start_date", e="end_date")} AS url
FROM w
"""

BACKFILL_FETCH_URLS_SQL = f"""
WITH w AS (
  SELECT currency_id, currency, 'baseline' AS "window", DATE '2022-02-01' AS start_date,
    DATE '2022-02-01' + 365 AS end_date FROM quote_currencies
  UNION ALL
  SELECT currency_id, currency, 'backfill', DATE '2022-02-01', DATE '2024-02-01' FROM quote_currencies
)
SELECT currency_id, currency, "window", start_date, end_date,
  {ARCHIVE_URL_SQL.format(cur="currency_id", s="start_date", e="end_date")} AS url
FROM w
"""

URL_CURRENCY_ID_SQL = "CASE WHEN regexp_matches(url, '[?&]cur=') THEN trim(regexp_extract(url, '[?&]cur=([^&#]*)', 1)) END"

REQUEST_FETCH_WASTE_SQL = f"""
WITH p AS (
  SELECT DISTINCT page_id, request_id, status, {URL_CURRENCY_ID_SQL} AS cur
  FROM rate_pages WHERE request_id IS NOT NULL
)
SELECT request_id, count(DISTINCT page_id) AS pages, count(DISTINCT cur) AS currencies,
  count(DISTINCT page_id) - count(DISTINCT cur) AS redundant,
  CAST(sum(CASE WHEN status IS NULL OR status <> 200 THEN 1 ELSE 0 END) AS BIGINT) AS failed
FROM p GROUP BY request_id
"""


def validate_fetch_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every form request with its reason; invalid ones are committed to a quarantine table."""
    p = RatePipeline(spark, folder)
    checked = Q.validate_fetch_requests(p.landed.fetch_requests, p.landed.catalog)
    store = p.store("validate_fetch_requests")
    checked = store.write("fetch_request_checks", checked)
    store.write("fetch_request_quarantine", checked.where(F.col("reason").isNotNull()))
    return checked


def validate_compare_requests(spark: SparkSession, folder: str) -> DataFrame:
    p = RatePipeline(spark, folder)
    return Q.validate_compare_requests(p.landed.compare_requests, p.current_rows)


def clamp_windows(spark: SparkSession, folder: str) -> DataFrame:
    return Q.clamp_windows(RatePipeline(spark, folder).landed.fetch_requests)


def request_fetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    p = RatePipeline(spark, folder)
    return Q.request_fetch_plan(Q.validate_fetch_requests(p.landed.fetch_requests, p.landed.catalog))


def plan_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Archive urls of every catalog currency for the baseline and backfill windows."""
    p = RatePipeline(spark, folder)
    anchor = as_date(ANCHOR)
    windows = [
        ("baseline", anchor, baseline_window_end(anchor)),
        ("backfill", BACKFILL_START, BACKFILL_END),
    ]
    return Q.plan_requests(p.landed.catalog, windows)


def compare_countries(spark: SparkSession, folder: str) -> DataFrame:
    p = RatePipeline(spark, folder)
    return C.compare_countries(p.backfill, p.landed.compare_requests)


def compare_request_matrices(spark: SparkSession, folder: str) -> DataFrame:
    p = RatePipeline(spark, folder)
    reqs = p.landed.compare_requests
    # several steps read the joined rows, so they are stored once
    rows = p.store("compare_request_matrices").write("request_rows", C.compare_countries(p.backfill, reqs))
    return C.request_matrices(rows, reqs)


def filter_countries(spark: SparkSession, folder: str) -> DataFrame:
    p = RatePipeline(spark, folder)
    return C.filter_countries(p.backfill, p.landed.compare_requests)


def currencies_for_countries(spark: SparkSession, folder: str) -> DataFrame:
    p = RatePipeline(spark, folder)
    return C.currencies_for_countries(p.baselines, p.landed.compare_requests)


def resolve_currency_ids(spark: SparkSession, folder: str) -> DataFrame:
    p = RatePipeline(spark, folder)
    pairs = C.currencies_for_countries(p.baselines, p.landed.compare_requests)
    return C.resolve_currency_ids(pairs, p.landed.catalog)


def refresh_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every comparison request's refresh over the backfill table, in request order.

    The final table and the change log (each request's inserts and updates, from
    which the table as it stood after any request can be read) are committed as
    versions of ``relative_change`` and ``relative_change_log``.
    """
    p = RatePipeline(spark, folder)
    store = p.store("refresh_countries")
    start = p.backfill
    quotes = p.quotes.where(F.col("request_id").isNotNull())
    offers = RF.request_offers(p.landed.compare_requests, p.latest_baselines, quotes)
    log = store.write("relative_change_log", RF.change_log(start, offers))
    final = RF.table_after_request(start, log)
    return store.write("relative_change", final.select(*[f.name for f in schemas.RELATIVE_CHANGE.fields]))


def request_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """What each comparison request's refresh inserted or updated, in request order.

    The same replay as ``refresh_countries``; each row is one change a request
    made to the relative change table (outcome 'inserted' or 'updated').
    """
    p = RatePipeline(spark, folder)
    quotes = p.quotes.where(F.col("request_id").isNotNull())
    offers = RF.request_offers(p.landed.compare_requests, p.latest_baselines, quotes)
    return RF.change_log(p.backfill, offers)


def relative_change_as_of_request(spark: SparkSession, folder: str, before: str = "2020-01-01 00:00:00") -> DataFrame:
    """The relative change table right after the last request made before a moment (UTC); the start table if there is none."""
    p = RatePipeline(spark, folder)
    order = F.struct("requested_at", "request_id")
    last = p.landed.compare_requests.where(F.col("requested_at") < F.lit(before).cast("timestamp_ntz")).agg(F.max(order).alias("r")).first().r
    if last is None:
        return p.backfill.select(*[f.name for f in schemas.RELATIVE_CHANGE.fields])
    quotes = p.quotes.where(F.col("request_id").isNotNull())
    served = p.landed.compare_requests.where(order <= F.struct(F.lit(last.requested_at).cast("timestamp_ntz"), F.lit(last.request_id)))
    log = RF.change_log(p.backfill, RF.request_offers(served, p.latest_baselines, quotes))
    return RF.table_after_request(p.backfill, log).select(*[f.name for f in schemas.RELATIVE_CHANGE.fields])


def refetch_waste(spark: SparkSession, folder: str) -> DataFrame:
    return R.refetch_waste(RatePipeline(spark, folder).landed.rate_pages)
