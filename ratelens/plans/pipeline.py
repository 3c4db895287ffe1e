"""The standard derivation chain from a folder of landed tables.

``RatePipeline`` names every intermediate table of the exchange-rate workload
and builds it from the landed tables, so each job composes the same steps.

The expensive intermediates are committed once as work tables under the
cluster's shared checkpoint folder and read back: the extracted page records
(so HTML is parsed exactly once per run, however many branches use the
quotes), the merged rates table, and the baselines. Without that cut the
planner cannot share them: a filter pushed into one use of a subtree makes it
differ from another use, and each copy would re-read and re-parse every page.
The work tables are small next to the pages (records are a few dozen bytes,
rates and baselines are bounded by currencies x days and countries x
currencies), and writing them also cuts the lineage that a lost executor
would otherwise have to recompute.

Parameters of the standard run: baseline anchor 2022-02-01 (search window to
anchor + 365 days) and backfill window 2022-02-01 to 2024-02-01.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.operators import baselines as B
from ratelens.operators import extract as X
from ratelens.operators.joins import small_dimension
from ratelens.operators.rates import latest_quotes, upsert_rates
from ratelens.sources.inputs import LandedTables, without_copies
from ratelens.sources.store import TableStore, default_root

ANCHOR = dt.date(2022, 2, 1)
BACKFILL_START = dt.date(2022, 2, 1)
BACKFILL_END = dt.date(2024, 2, 1)


class RatePipeline:
    """Lazily derived tables of one landing folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        anchor: dt.date = ANCHOR,
        work_root: str | None = None,
        materialize: bool = True,
    ):
        self.spark = spark
        self.folder = folder
        self.anchor = anchor
        self.landed = LandedTables(spark, folder)
        self.materialize = materialize
        self._work_root = work_root

    def store(self, purpose: str, root: str | None = None) -> TableStore:
        """A table store for this run, under the shared checkpoint folder unless a root is given."""
        return TableStore(self.spark, root or default_root(self.spark, purpose))

    @cached_property
    def work(self) -> TableStore:
        """Store of this pipeline's work tables."""
        return self.store("work", self._work_root)

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        return self.work.write(name, df) if self.materialize else df

    # rate pages ------------------------------------------------------------------

    @cached_property
    def _without_copies(self) -> DataFrame | None:
        return without_copies(self.landed.rate_pages)

    @property
    def distinct(self) -> bool:
        """Whether ``rate_pages`` has each page once; else the extracted rows are made distinct."""
        return self._without_copies is not None

    @cached_property
    def rate_pages(self) -> DataFrame:
        """The landed rate pages to extract, without copies as far as these can be listed."""
        return self.landed.dealt(self._without_copies if self.distinct else self.landed.rate_pages)

    @cached_property
    def rate_records(self) -> DataFrame:
        """Page rows and record rows of every landed rate page, with reasons."""
        return self._keep("rate_records", X.rate_page_records(self.rate_pages, self.landed.catalog))

    @cached_property
    def quotes(self) -> DataFrame:
        """Accepted quotes with page, position and request, one row per (page_id, row_no)."""
        rows = X.accepted_rates(self.rate_records).select(*X.EXTRACTED_RATE_COLUMNS, "request_id")
        return rows if self.distinct else rows.dropDuplicates(["page_id", "row_no"])

    @cached_property
    def extracted(self) -> DataFrame:
        """``extract_rates`` output: one row per (page_id, row_no)."""
        return self.quotes.select(*X.EXTRACTED_RATE_COLUMNS)

    @cached_property
    def latest(self) -> DataFrame:
        return latest_quotes(self.quotes)

    @cached_property
    def rates(self) -> DataFrame:
        """The rates table after merging the latest quotes into the stored one."""
        return self._keep("rates", upsert_rates(self.landed.stored_quotes, self.latest))

    # directory pages -------------------------------------------------------------

    @cached_property
    def directory_records(self) -> DataFrame:
        return self._keep("directory_records", X.directory_page_records(self.landed.directory_pages))

    @cached_property
    def directory_rows(self) -> DataFrame:
        """Rows of every accepted directory page."""
        rows = self.directory_records.where(F.col("row_no").isNotNull() & F.col("reason").isNull())
        return rows.select(*X.DIRECTORY_ROW_COLUMNS).dropDuplicates(["page_id", "row_no"])

    @cached_property
    def current_rows(self) -> DataFrame:
        """All rows of the latest accepted directory page."""
        return X.current_directory_rows(self.directory_records)

    # baselines and relative change -------------------------------------------------

    @cached_property
    def first_quotes(self) -> DataFrame:
        return B.first_quote(self.rates, self.anchor)

    @cached_property
    def baseline_batch(self) -> DataFrame:
        return B.baseline_batch(self.first_quotes, self.current_rows)

    @cached_property
    def baselines(self) -> DataFrame:
        """Stored baselines after upserting this anchor's fresh ones."""
        return self._keep("baselines", B.upsert_baselines(self.landed.stored_baselines, self.baseline_batch))

    @cached_property
    def latest_baselines(self) -> DataFrame:
        """One baseline per (country, currency); a small dimension, broadcast when its size allows."""
        latest = B.latest_baselines(self.baselines)
        return small_dimension(latest) if self.materialize else latest

    def relative_change(self, start=BACKFILL_START, end=BACKFILL_END, rates: DataFrame | None = None) -> DataFrame:
        """Relative change of every quote in [start, end]; all dates when both are None."""
        return B.compute_relative_change(self.rates if rates is None else rates, self.latest_baselines, start, end)

    @cached_property
    def backfill(self) -> DataFrame:
        return self.relative_change(BACKFILL_START, BACKFILL_END)
