"""Rate page jobs: extraction, quote merging and the stored rates table.

Each function takes a session and a folder of landed tables and returns a
DataFrame; jobs that store tables write them as new committed versions under the
shared checkpoint folder (see ``ratelens.sources.store``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens import schemas
from ratelens.functions.parse import parse_date, parse_decimal, parse_integer, url_query_param
from ratelens.operators import extract as X
from ratelens.operators.merge import outcome_counts, union_batches, upsert
from ratelens.operators.rates import conform_rates, filter_dates, latest_quotes
from ratelens.operators.rates import quoted_currencies as _quoted
from ratelens.operators.rates import upsert_rates as _upsert_rates
from ratelens.plans.pipeline import BACKFILL_END, BACKFILL_START, RatePipeline
from ratelens.sources.inputs import read_crawled_pages
from ratelens.sources.inputs import read_pages as _read_pages
from ratelens.sources.store import TableStore

# Expected-result SQL (DuckDB dialect, landed tables as views) for the scans and the
# url lookup; the tests compare the Spark jobs with it.

CATALOG_SQL = "SELECT currency_id, currency FROM quote_currencies"

RATE_PAGES_SQL = "SELECT page_id, request_id, url, status, html, fetched_at FROM rate_pages"

STORED_QUOTES_SQL = "SELECT currency, rate_date, nominal, rate, daily_change FROM stored_quotes"

PAGE_CURRENCY_NAMES_SQL = """
WITH p AS (
  SELECT DISTINCT page_id,
    CASE WHEN regexp_matches(url, '[?&]cur=') THEN trim(regexp_extract(url, '[?&]cur=([^&#]*)', 1)) END AS currency_id
  FROM rate_pages
)
SELECT p.page_id, p.currency_id, c.currency FROM p LEFT JOIN quote_currencies c USING (currency_id)
"""


def ingest_rates_job(spark: SparkSession, pages: DataFrame, catalog: DataFrame, stored: DataFrame, store: TableStore) -> DataFrame:
    """Landed rate pages to an updated stored rates table.

    Steps: extract every page once and commit the typed records (page and row
    rejects included) as the ``rate_records`` table; commit the rejects as the
    ``rate_rejects`` side table; collapse repeated quotes (latest fetch wins);
    upsert into the stored rates; commit the result as a new ``rates`` version,
    which replaces the old one only once completely written.
    """
    records = store.write("rate_records", X.rate_page_records(pages, catalog))
    store.write("rate_rejects", X.rejects_of(records))
    latest = latest_quotes(X.accepted_rates(records))
    return store.write("rates", _upsert_rates(stored, latest))


def ingest_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The rates table after ingesting every landed rate page (one row per currency and date)."""
    p = RatePipeline(spark, folder)
    t = p.landed
    return ingest_rates_job(spark, t.dealt(t.rate_pages), t.catalog, t.stored_quotes, p.store("ingest_rates"))


def ingest_page_files(spark: SparkSession, pages_path: str, index: DataFrame, folder: str, root: str | None = None) -> DataFrame:
    """The rates table after ingesting raw page files, as a crawler saves response bodies.

    ``index`` names each file's page id, url, status and fetch time; ``folder`` has the
    catalog and the stored quotes, ``root`` is the folder of the written tables.
    """
    p = RatePipeline(spark, folder)
    pages = read_crawled_pages(spark, pages_path, index)
    return ingest_rates_job(spark, pages, p.landed.catalog, p.landed.stored_quotes, p.store("ingest_page_files", root))


def _single_use(spark: SparkSession, folder: str) -> RatePipeline:
    """A pipeline for a query that reads the page records in one branch only.

    Committing them first would add a write and a read without saving a parse.
    """
    return RatePipeline(spark, folder, materialize=False)


def extract_rates(spark: SparkSession, folder: str) -> DataFrame:
    return _single_use(spark, folder).extracted


def extraction_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return X.rejects_of(_single_use(spark, folder).rate_records)


def extract_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    p = RatePipeline(spark, folder)
    return X.extract_table_rows(p.rate_pages, X.RATE_COLUMNS, X.ARCHIVE_CLASS, p.distinct)


def clean_cells(spark: SparkSession, folder: str) -> DataFrame:
    p = RatePipeline(spark, folder)
    return X.table_cells(p.rate_pages, X.ARCHIVE_CLASS, p.distinct)


def _table_rows(spark: SparkSession, folder: str) -> DataFrame:
    return extract_table_rows(spark, folder)


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    r = _table_rows(spark, folder)
    return r.select("page_id", "row_no", F.col("cell_1").alias("text"), parse_date(F.col("cell_1")).alias("rate_date"))


def normalize_decimals(spark: SparkSession, folder: str) -> DataFrame:
    r = _table_rows(spark, folder)
    return r.select(
        "page_id", "row_no", parse_decimal(F.col("cell_3")).alias("rate"), parse_decimal(F.col("cell_4")).alias("daily_change")
    )


def normalize_integers(spark: SparkSession, folder: str) -> DataFrame:
    r = _table_rows(spark, folder)
    return r.select("page_id", "row_no", parse_integer(F.col("cell_2")).alias("nominal"))


def conform(spark: SparkSession, folder: str) -> DataFrame:
    return conform_rates(_single_use(spark, folder).extracted)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    return _read_pages(spark, folder, "rate_pages")


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored quotes table, committed into a table store and read back by name."""
    p = RatePipeline(spark, folder)
    store = p.store("read_table")
    store.write("stored_quotes", p.landed.stored_quotes)
    return store.read("stored_quotes", schemas.RATES)


def latest_quotes_query(spark: SparkSession, folder: str) -> DataFrame:
    return _single_use(spark, folder).latest


def union_batches_query(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes of request-driven pages ('request') and scheduled backfill pages ('backfill')."""
    p = RatePipeline(spark, folder)
    q = p.quotes
    cols = ["page_id", "row_no", "currency", "rate_date", "nominal", "rate", "daily_change"]
    return union_batches(
        {
            "request": q.where(F.col("request_id").isNotNull()).select(*cols),
            "backfill": q.where(F.col("request_id").isNull()).select(*cols),
        }
    )


def upsert_query(spark: SparkSession, folder: str) -> DataFrame:
    """Generic upsert: stored quotes with the latest quotes, comparing only the rate."""
    p = RatePipeline(spark, folder)
    return upsert(
        conform_rates(p.landed.stored_quotes),
        conform_rates(p.latest),
        schemas.RATES_KEY,
        compare=["rate"],
        update=["nominal", "rate", "daily_change"],
    )


def upsert_rates(spark: SparkSession, folder: str) -> DataFrame:
    p = RatePipeline(spark, folder)
    return _upsert_rates(p.landed.stored_quotes, p.latest, outcome_col="outcome")


def upsert_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return outcome_counts(upsert_rates(spark, folder))


def attach_currency_name(spark: SparkSession, folder: str) -> DataFrame:
    """Currency id of each rate page url and its catalog name (NULL when unknown)."""
    t = RatePipeline(spark, folder).landed
    pages = t.rate_pages.select("page_id", url_query_param(F.col("url"), "cur").alias("currency_id")).dropDuplicates(
        ["page_id"]
    )
    return pages.join(t.catalog.select("currency_id", "currency"), "currency_id", "left").select(
        "page_id", "currency_id", "currency"
    )


def currency_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return RatePipeline(spark, folder).landed.catalog.select("currency_id", "currency")


def quoted_currencies(spark: SparkSession, folder: str) -> DataFrame:
    p = RatePipeline(spark, folder)
    return _quoted(p.landed.catalog, p.rates, BACKFILL_START, BACKFILL_END)


def rate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes of the catalog currency with the smallest id, 2022-02-01 to 2024-02-01."""
    t = RatePipeline(spark, folder).landed
    first = t.catalog.orderBy("currency_id").limit(1).select("currency")
    # only pages of this currency are parsed, found by the id in their url
    named = t.catalog.join(first, "currency", "left_semi").select("currency_id", "currency")
    asked = url_query_param(F.col("url"), "cur")
    pages = t.rate_pages.join(F.broadcast(named.select("currency_id")), asked == F.col("currency_id"), "left_semi")
    stored = t.stored_quotes.join(first, "currency", "left_semi")
    rates = _upsert_rates(stored, latest_quotes(X.accepted_rates(X.rate_page_records(t.dealt(pages), named))))
    return (
        filter_dates(rates, BACKFILL_START, BACKFILL_END)
        .select("rate_date", "nominal", "rate", "daily_change")
        .orderBy("rate_date")
    )


def filter_dates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rates of calendar year 2023."""
    return filter_dates(RatePipeline(spark, folder).rates, "2023-01-01", "2023-12-31")


def serve_rate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each form request answered from its latest accepted page.

    The page is the accepted page carrying the request_id with the greatest
    fetched_at (ties: greater page_id); a date shown twice keeps the later record.
    """
    p = RatePipeline(spark, folder)
    reqs = p.landed.fetch_requests.select("request_id").distinct()
    pages = X.page_outcomes(p.rate_records).where(F.col("reason").isNull() & F.col("request_id").isNotNull())
    pages = pages.join(reqs, "request_id", "left_semi")
    chosen = pages.groupBy("request_id").agg(F.max(F.struct("fetched_at", "page_id")).alias("_p")).select(
        "request_id", F.col("_p.page_id").alias("page_id")
    )
    q = p.quotes.join(chosen, ["request_id", "page_id"], "left_semi")
    last = q.groupBy("request_id", "rate_date").agg(F.max(F.struct("row_no", "nominal", "rate", "daily_change")).alias("_r"))
    return last.select(
        "request_id", "rate_date", F.col("_r.nominal").alias("nominal"), F.col("_r.rate").alias("rate"),
        F.col("_r.daily_change").alias("daily_change"),
    )


def ingest_rates_resume_job(
    spark: SparkSession,
    pages: DataFrame,
    catalog: DataFrame,
    stored: DataFrame,
    store: TableStore,
    batch_pages: int,
    stop_after: int | None = None,
) -> DataFrame:
    """Incremental ingest over page_id ranges that survives a stop and restart.

    Each batch takes the pages whose page_id lies within ``batch_pages`` of the
    first one above the last committed id. It commits in one version of the
    ``rate_state`` table the winning quote per key so far (with its fetched_at,
    page_id and row_no, so a late-landed older fetch never replaces a later one),
    the rates table merged from it, and the highest committed page_id. A restart reads the last committed version and carries on; a
    stop during a commit leaves the previous version complete. ``stop_after``
    stops after that many batches (for restarts).
    """
    state_schema = "currency string, rate_date date, nominal int, rate double, daily_change double, fetched_at timestamp_ntz, page_id bigint, row_no int"
    batches = 0
    while stop_after is None or batches < stop_after:
        meta = store.metadata("rate_state")
        done = meta.get("max_page_id")
        todo = pages if done is None else pages.where(F.col("page_id") > F.lit(done))
        first = todo.agg(F.min("page_id")).first()[0]
        if first is None:
            break
        batch = todo.where(F.col("page_id") < F.lit(first + batch_pages))
        highest = batch.agg(F.max("page_id")).first()[0]
        quotes = X.accepted_rates(X.rate_page_records(batch, catalog))
        prev = store.read("rate_state", spark.createDataFrame([], state_schema).schema)
        merged = _merge_state(prev, quotes)
        version = store.commit("rate_work", {"data": merged})
        merged = store.read("rate_work", prev.schema, version=version)
        store.commit("rate_state", {"data": merged, "rates": _upsert_rates(stored, merged)}, {"max_page_id": int(highest)})
        store.expire("rate_work", 1)
        batches += 1
    if store.latest_version("rate_state") is None:
        return _upsert_rates(stored, spark.createDataFrame([], state_schema))
    return store.read("rate_state", schemas.RATES, part="rates")


def _merge_state(prev: DataFrame, quotes: DataFrame) -> DataFrame:
    cols = ["currency", "rate_date", "fetched_at", "page_id", "row_no", "nominal", "rate", "daily_change"]
    both = prev.select(*cols).unionByName(quotes.select(*cols))
    packed = F.max(F.struct("fetched_at", "page_id", "row_no", "nominal", "rate", "daily_change")).alias("_w")
    m = both.groupBy("currency", "rate_date").agg(packed)
    return m.select(
        "currency", "rate_date", "_w.nominal", "_w.rate", "_w.daily_change", "_w.fetched_at", "_w.page_id", "_w.row_no"
    )


def ingest_rates_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental ingest in batches of page ids, stopped once and resumed, then finished."""
    p = RatePipeline(spark, folder)
    t = p.landed
    store = p.store("ingest_rates_resume")
    ends = t.rate_pages.agg(F.min("page_id").alias("lo"), F.max("page_id").alias("hi")).first()
    batch_pages = 1 if ends.lo is None else (ends.hi - ends.lo) // 4 + 1
    ingest_rates_resume_job(spark, t.rate_pages, t.catalog, t.stored_quotes, store, batch_pages, stop_after=2)
    return ingest_rates_resume_job(spark, t.rate_pages, t.catalog, t.stored_quotes, store, batch_pages)
