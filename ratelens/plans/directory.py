"""Directory page jobs: the country-to-currency directory and reports on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens import schemas
from ratelens.operators import extract as X
from ratelens.operators import reports as R
from ratelens.operators.compare import multi_currency_countries as _multi
from ratelens.operators.matching import fuzzy_currency_matches
from ratelens.operators.directory import DIRECTORY_ORDER, last_row_per_country
from ratelens.operators.directory import upsert_directory as _upsert_directory
from ratelens.operators.merge import last_write_wins
from ratelens.plans.pipeline import RatePipeline
from ratelens.sources.store import TableStore

# Pages fetched before this instant form the older stored directory in the
# directory upsert report; later pages are the batch merged into it.
DIRECTORY_SPLIT = "2020-01-01 00:00:00"


def sync_directory_job(pages: DataFrame, target: DataFrame, store: TableStore) -> DataFrame:
    """Directory pages to the stored directory: one currency row per country, last row wins.

    Pages without a directory table (or with a bad one) are committed to the
    ``directory_rejects`` side table; accepted rows are upserted by country into
    ``target`` and the result committed as a new ``directory`` version.
    """
    records = store.write("directory_records", X.directory_page_records(pages))
    store.write("directory_rejects", X.rejects_of(records))
    rows = records.where(F.col("row_no").isNotNull() & F.col("reason").isNull())
    return store.write("directory", _upsert_directory(target, rows))


def sync_directory(spark: SparkSession, folder: str) -> DataFrame:
    p = RatePipeline(spark, folder)
    empty = spark.createDataFrame([], schemas.DIRECTORY)
    return sync_directory_job(p.landed.directory_pages, empty, p.store("sync_directory"))


def extract_directory(spark: SparkSession, folder: str) -> DataFrame:
    return RatePipeline(spark, folder).directory_rows


def current_directory_rows(spark: SparkSession, folder: str) -> DataFrame:
    return RatePipeline(spark, folder).current_rows.select("row_no", "country", "currency", "alpha_code", "numeric_code")


def last_write_wins_query(spark: SparkSession, folder: str) -> DataFrame:
    """Latest codes of each (country, currency) pair over all accepted directory pages."""
    rows = RatePipeline(spark, folder).directory_rows
    r = last_write_wins(
        rows.select("country", "currency", "alpha_code", "numeric_code", *DIRECTORY_ORDER), ["country", "currency"], DIRECTORY_ORDER
    )
    return r.select("country", "currency", "alpha_code", "numeric_code", "page_id", "row_no")


def upsert_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Pages from 2020 on merged into the directory built from earlier pages, with outcomes."""
    rows = RatePipeline(spark, folder).directory_rows
    split = F.lit(DIRECTORY_SPLIT).cast("timestamp_ntz")
    target = last_row_per_country(rows.where(F.col("fetched_at") < split))
    return _upsert_directory(target, rows.where(F.col("fetched_at") >= split), outcome_col="outcome")


def directory_history(spark: SparkSession, folder: str) -> DataFrame:
    p = RatePipeline(spark, folder)
    return R.directory_history(p.directory_rows, p.current_rows)


def multi_currency_countries(spark: SparkSession, folder: str) -> DataFrame:
    return _multi(RatePipeline(spark, folder).current_rows)


def unmatched_currencies(spark: SparkSession, folder: str) -> DataFrame:
    p = RatePipeline(spark, folder)
    return R.unmatched_currencies(p.landed.catalog, p.current_rows)


def fuzzy_currency_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Current directory currency names that only match a catalog name approximately."""
    p = RatePipeline(spark, folder)
    return fuzzy_currency_matches(p.landed.catalog, p.current_rows)
