"""The regular update of all stored tables, which writes only what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens import schemas
from ratelens.operators import baselines as B
from ratelens.operators import extract as X
from ratelens.operators.directory import upsert_directory
from ratelens.operators.merge import OUTCOMES, outcome_counts, upsert
from ratelens.operators.rates import conform_rates, latest_quotes, upsert_rates
from ratelens.plans.pipeline import ANCHOR, BACKFILL_END, BACKFILL_START, RatePipeline
from ratelens.sources.store import TableStore

FIRST_RUN_BEFORE = "2024-01-01 00:00:00"
REPORT = "table_name string, " + ", ".join(f"{o} bigint" for o in OUTCOMES) + ", written boolean"


def commit_changes(store: TableStore, name: str, merged: DataFrame) -> tuple:
    """Commit an upsert's result unless it equals the stored table; returns the report row.

    ``merged`` has the column ``outcome``. It is computed once to count and once more
    to write, which is cheap: stored tables are bounded by currencies, countries and days.
    """
    counts = {r.outcome: r.rows for r in outcome_counts(merged).collect()}
    written = counts["inserted"] + counts["updated"] > 0
    if written:
        store.write(name, merged.drop("outcome"))
    return (name, *[counts[o] for o in OUTCOMES], written)


def update_tables(store: TableStore, records: DataFrame, directory_records: DataFrame,
                  anchor=ANCHOR, start=BACKFILL_START, end=BACKFILL_END) -> DataFrame:
    """Merge extracted pages into the stored rates, directory, baselines and relative changes, in that order.

    Each table is merged from the new state of those before it. A table that would
    not change keeps its committed version. Returns one row per table with the
    number of its rows by outcome.
    """
    done = [commit_changes(store, "rates", upsert_rates(
        store.read("rates", schemas.RATES), latest_quotes(X.accepted_rates(records)), "outcome"))]
    rates = store.read("rates", schemas.RATES)

    rows = directory_records.where("row_no IS NOT NULL AND reason IS NULL")
    done.append(commit_changes(store, "directory", upsert_directory(store.read("directory", schemas.DIRECTORY), rows, "outcome")))

    fresh = B.baseline_batch(B.first_quote(rates, anchor), X.current_directory_rows(directory_records))
    done.append(commit_changes(store, "baselines", B.upsert_baselines(store.read("baselines", schemas.BASELINES), fresh, "outcome")))
    latest = B.latest_baselines(store.read("baselines", schemas.BASELINES))

    done.append(commit_changes(store, "relative_change", upsert(
        store.read("relative_change", schemas.RELATIVE_CHANGE), B.compute_relative_change(rates, latest, start, end),
        schemas.RELATIVE_CHANGE_KEY, compare=["rel_change"], update=["rate", "rel_change"], outcome_col="outcome")))
    return store.spark.createDataFrame(done, REPORT)


def nightly_update(spark: SparkSession, folder: str) -> DataFrame:
    """Reports of three updates: from the pages fetched before 2024, from all pages, and from all again.

    The last one finds nothing new and writes nothing.
    """
    p = RatePipeline(spark, folder)
    store = p.store("nightly_update")
    store.write("rates", conform_rates(p.landed.stored_quotes))
    store.write("baselines", B.conform_baselines(p.landed.stored_baselines))
    early = F.col("fetched_at") < F.lit(FIRST_RUN_BEFORE).cast("timestamp_ntz")
    runs = [(p.rate_records.where(early), p.directory_records.where(early))] + [(p.rate_records, p.directory_records)] * 2
    report = None
    for n, (records, directory_records) in enumerate(runs, start=1):
        rows = update_tables(store, records, directory_records).select(F.lit(n).alias("run"), "*")
        report = rows if report is None else report.union(rows)
    return report
