"""Baseline and relative change jobs, and the reports built on relative change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens import schemas
from ratelens.functions.windows import as_date, baseline_window_end
from ratelens.operators import baselines as B
from ratelens.operators import compare as C
from ratelens.operators import reports as R
from ratelens.operators.merge import upsert
from ratelens.operators.rates import filter_dates
from ratelens.operators.thinning import thin_series
from ratelens.plans.pipeline import ANCHOR, BACKFILL_END, BACKFILL_START, RatePipeline
from ratelens.sources.store import TableStore

# Expected-result SQL (DuckDB dialect): the end of the baseline search window per anchor.
BASELINE_WINDOW_ENDS_SQL = """
SELECT anchor, anchor + 365 AS window_end
FROM (SELECT baseline_date AS anchor FROM stored_baselines UNION SELECT DATE '2022-02-01')
"""

# The comparison window of the standard chart.
SERIES_START = dt.date(2022, 6, 1)
SERIES_END = dt.date(2023, 6, 1)


def build_baselines_job(stored: DataFrame, first_quotes: DataFrame, directory_rows: DataFrame, store: TableStore) -> DataFrame:
    """Fan each currency's first quote out to its countries and upsert into the stored baselines.

    The whole baselines table after the upsert (untouched stored rows included)
    is committed as a new ``baselines`` version and returned.
    """
    merged = B.upsert_baselines(stored, B.baseline_batch(first_quotes, directory_rows))
    return store.write("baselines", merged)


def build_baselines(spark: SparkSession, folder: str) -> DataFrame:
    p = RatePipeline(spark, folder)
    return build_baselines_job(p.landed.stored_baselines, p.first_quotes, p.current_rows, p.store("build_baselines"))


def ensure_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Stored baselines when any row exists (whatever anchor), else baselines built for the anchor."""
    p = RatePipeline(spark, folder)
    stored = p.landed.stored_baselines
    if not stored.isEmpty():
        return B.conform_baselines(stored)
    empty = spark.createDataFrame([], schemas.BASELINES)
    return build_baselines_job(empty, p.first_quotes, p.current_rows, p.store("ensure_baselines"))


def first_quote(spark: SparkSession, folder: str) -> DataFrame:
    return RatePipeline(spark, folder).first_quotes


def latest_baselines(spark: SparkSession, folder: str) -> DataFrame:
    return RatePipeline(spark, folder).latest_baselines


def attach_countries(spark: SparkSession, folder: str) -> DataFrame:
    p = RatePipeline(spark, folder)
    return B.attach_countries(p.first_quotes, p.current_rows).select("row_no", "country", "currency", "rate_date", "rate")


def attach_baseline(spark: SparkSession, folder: str) -> DataFrame:
    p = RatePipeline(spark, folder)
    r = p.rates.where(F.col("rate_date").between(as_date(BACKFILL_START), as_date(BACKFILL_END)))
    return B.attach_baseline(r, p.latest_baselines)


def with_relative_change(spark: SparkSession, folder: str) -> DataFrame:
    return B.with_relative_change(attach_baseline(spark, folder))


def _write_relative_change(p: RatePipeline, rel: DataFrame, purpose: str) -> DataFrame:
    """Upsert into an empty relative_change table and commit it (keys are already unique)."""
    target = p.spark.createDataFrame([], schemas.RELATIVE_CHANGE)
    merged = upsert(target, rel, schemas.RELATIVE_CHANGE_KEY, compare=["rel_change"], update=["rate", "rel_change"])
    return p.store(purpose).write("relative_change", merged)


def backfill_relative_change(spark: SparkSession, folder: str) -> DataFrame:
    """Relative change of every country in the backfill window, committed as a table version."""
    p = RatePipeline(spark, folder)
    return _write_relative_change(p, p.backfill, "backfill_relative_change")


def relative_change_full_history(spark: SparkSession, folder: str) -> DataFrame:
    """Relative change for every quote date of the rates table, committed as a table version."""
    p = RatePipeline(spark, folder)
    return _write_relative_change(p, p.relative_change(None, None), "relative_change_full_history")


def chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's relative change over the full history, in few enough points to draw."""
    return thin_series(RatePipeline(spark, folder).relative_change(None, None))


def per_unit_relative_change(spark: SparkSession, folder: str) -> DataFrame:
    p = RatePipeline(spark, folder)
    fanned = B.attach_countries(p.first_quotes, p.current_rows)
    return B.per_unit_relative_change(p.rates, fanned, BACKFILL_START, BACKFILL_END)


def upsert_baselines(spark: SparkSession, folder: str) -> DataFrame:
    p = RatePipeline(spark, folder)
    return B.upsert_baselines(p.landed.stored_baselines, p.baseline_batch, outcome_col="outcome")


def upsert_relative_change(spark: SparkSession, folder: str) -> DataFrame:
    """Changes from the latest quotes merged into changes from the stored quotes, comparing only the change."""
    p = RatePipeline(spark, folder)
    target = p.relative_change(BACKFILL_START, BACKFILL_END, rates=p.landed.stored_quotes)
    batch = p.relative_change(BACKFILL_START, BACKFILL_END, rates=p.latest)
    return upsert(
        target, batch, schemas.RELATIVE_CHANGE_KEY, compare=["rel_change"], update=["rate", "rel_change"], outcome_col="outcome"
    )


def _series_countries(p: RatePipeline) -> DataFrame:
    return C.most_shared_currency_countries(p.current_rows)


def country_series(spark: SparkSession, folder: str) -> DataFrame:
    """Countries sharing the most widely used currency, over the chart window, in series order."""
    p = RatePipeline(spark, folder)
    return C.country_series(p.backfill, _series_countries(p), SERIES_START, SERIES_END)


def pivot_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """The chart matrix of the series countries that list a single currency."""
    p = RatePipeline(spark, folder)
    multi = C.multi_currency_countries(p.current_rows).select("country")
    # the pivot's column names: a bounded list of country names
    names = [r["country"] for r in _series_countries(p).join(multi, "country", "left_anti").collect()]
    return C.pivot_by_country(filter_dates(p.backfill, SERIES_START, SERIES_END), names)


def relative_change_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return R.relative_change_extremes(RatePipeline(spark, folder).backfill)


def approx_change_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return R.change_quantiles(RatePipeline(spark, folder).relative_change(None, None))


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_movers(RatePipeline(spark, folder).backfill, 10)


def baseline_window(spark: SparkSession, folder: str) -> DataFrame:
    """Window end for each stored baseline date and for the standard anchor."""
    stored = RatePipeline(spark, folder).landed.stored_baselines.select(F.col("baseline_date").alias("anchor"))
    anchors = stored.unionByName(spark.range(1).select(as_date(ANCHOR).alias("anchor"))).distinct()
    return anchors.select("anchor", baseline_window_end(F.col("anchor")).alias("window_end"))


def baseline_drift(spark: SparkSession, folder: str) -> DataFrame:
    p = RatePipeline(spark, folder)
    return R.baseline_drift(p.landed.stored_baselines, p.rates)
