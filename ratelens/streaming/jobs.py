"""Structured Streaming versions of the ingest jobs.

Landed pages are read as a file stream with the declared schema. Each
micro-batch is extracted and merged in ``foreachBatch`` into committed table
versions (see ``ratelens.sources.store``). Exactly-once comes from two places:
the stream's checkpoint records which files each batch read, and every commit
records its batch id, so a batch replayed after a stop is recognised and
skipped.

The merge state keeps, per key, the winning row with its order (fetched_at,
page_id, row_no). A page that lands late but was fetched earlier therefore never
replaces a quote from a later fetch, and the final tables do not depend on how
the rows were split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens import schemas
from ratelens.operators import baselines as B
from ratelens.operators import extract as X
from ratelens.operators.rates import upsert_rates
from ratelens.plans.pipeline import RatePipeline
from ratelens.sources.store import TableStore

RATE_STATE = schemas.EXTRACTED_RATES  # page_id, row_no, fetched_at, currency, rate_date, values
DIRECTORY_STATE = schemas.EXTRACTED_DIRECTORY

# New landed files taken per micro-batch: enough to keep every task slot busy
# when files arrive in bulk, while each batch stays a bounded amount of work.
FILES_PER_BATCH = 64


def landed_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A landed table of ``folder`` read as a stream of appended files, with its declared schema.

    The table is either one file ``<name>.parquet`` or a folder of that name
    into which files are appended; each micro-batch takes ``files_per_batch``
    new files, oldest first.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schemas.LANDED[name]).option("maxFilesPerTrigger", files_per_batch)
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return reader.parquet(path.toString())
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _last_batch(store: TableStore, table: str) -> int:
    return int(store.metadata(table).get("batch_id", -1))


def merge_rate_state(prev: DataFrame, quotes: DataFrame) -> DataFrame:
    """Winning quote per (currency, rate_date) over the previous state and new quotes."""
    cols = [f.name for f in RATE_STATE.fields]
    both = prev.select(*cols).unionByName(quotes.select(*cols))
    w = F.max(F.struct("fetched_at", "page_id", "row_no", "nominal", "rate", "daily_change")).alias("_w")
    m = both.groupBy("currency", "rate_date").agg(w)
    return m.select(
        "_w.page_id", "_w.row_no", "_w.fetched_at", "currency", "rate_date", "_w.nominal", "_w.rate", "_w.daily_change"
    )


def new_rejects(store: TableStore, table: str, records: DataFrame) -> DataFrame:
    """The refusals of a batch that no earlier batch of ``table`` has recorded: copies of a page may land apart."""
    found = X.rejects_of(records)
    past = store.read_all(table, found.schema, part="rejects").select("page_id", "row_no")
    same = found["page_id"].eqNullSafe(past["page_id"]) & found["row_no"].eqNullSafe(past["row_no"])
    return found.join(past, same, "left_anti")


def run_stream(stream: DataFrame, handle, checkpoint: str) -> None:
    """Run ``handle(batch_df, batch_id)`` over everything available now, then stop."""
    q = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def stream_rates_into(
    spark: SparkSession,
    folder: str,
    catalog: DataFrame,
    stored: DataFrame,
    store: TableStore,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the rate pages of ``folder`` into ``store``: state, per-batch rejects and the rates table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= _last_batch(store, "rate_state"):
            return
        records = store.write("rate_batch_records", X.rate_page_records(batch, catalog), {"batch_id": batch_id})
        prev = store.read("rate_state", RATE_STATE)
        quotes = X.accepted_rates(records).select(*[f.name for f in RATE_STATE.fields])
        state = merge_rate_state(prev, quotes)
        rates = upsert_rates(stored, state)
        parts = {"data": state, "rates": rates, "rejects": new_rejects(store, "rate_state", records)}
        store.commit("rate_state", parts, {"batch_id": batch_id})
        store.expire("rate_batch_records", 1)

    run_stream(landed_stream(spark, folder, "rate_pages", files_per_batch), handle, f"{store.root}/_stream/rate_pages")
    if store.latest_version("rate_state") is None:
        return upsert_rates(stored, spark.createDataFrame([], RATE_STATE))
    return store.read("rate_state", schemas.RATES, part="rates")


def stream_ingest_rates(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The rates table kept current from the rate pages read as a stream.

    ``root`` is the folder of the job's tables and progress; a later run with the
    same one takes up only what has landed since. Without it each run starts anew.
    """
    p = RatePipeline(spark, folder)
    store = p.store("stream_ingest_rates", root)
    return stream_rates_into(spark, folder, p.landed.catalog, p.landed.stored_quotes, store)


def stream_sync_directory(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH, root: str | None = None) -> DataFrame:
    """The stored directory kept current from directory pages read as a stream; ``root`` as in ``stream_ingest_rates``."""
    p = RatePipeline(spark, folder)
    store = p.store("stream_sync_directory", root)
    order = ["fetched_at", "page_id", "row_no"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= _last_batch(store, "directory_state"):
            return
        records = X.directory_page_records(batch)
        rows = records.where(F.col("row_no").isNotNull() & F.col("reason").isNull()).select(
            *[f.name for f in DIRECTORY_STATE.fields]
        )
        prev = store.read("directory_state", DIRECTORY_STATE)
        both = prev.unionByName(rows)
        w = F.max(F.struct(*order, "currency", "alpha_code", "numeric_code")).alias("_w")
        state = both.groupBy("country").agg(w).select(
            "_w.page_id", "_w.row_no", "_w.fetched_at", "country", "_w.currency", "_w.alpha_code", "_w.numeric_code"
        )
        rejects = new_rejects(store, "directory_state", records)
        store.commit("directory_state", {"data": state, "rejects": rejects}, {"batch_id": batch_id})

    run_stream(
        landed_stream(spark, folder, "directory_pages", files_per_batch), handle, f"{store.root}/_stream/directory_pages"
    )
    state = store.read("directory_state", DIRECTORY_STATE)
    return state.select(*[f.name for f in schemas.DIRECTORY.fields])


def stream_relative_change(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH, root: str | None = None) -> DataFrame:
    """Relative change kept current as rate pages stream in, against fixed baselines.

    The baselines are computed once (latest baselines of the standard anchor over
    the final rates). The table starts from the stored quotes; each batch
    recomputes the rows of the (currency, date) keys its quotes touch and
    replaces them in a new committed version. ``root`` as in ``stream_ingest_rates``;
    a restart keeps the baselines of the first run.
    """
    p = RatePipeline(spark, folder)
    store = p.store("stream_relative_change", root)
    if store.latest_version("baselines") is None:
        store.write("baselines", p.latest_baselines)
    baselines = store.read("baselines", p.latest_baselines.schema)
    stored = p.landed.stored_quotes
    catalog = p.landed.catalog

    # One table holds both the merge state and the relative change, so each
    # batch commits them together.
    if store.latest_version("progress") is None:
        initial = B.compute_relative_change(stored, baselines)
        empty = spark.createDataFrame([], RATE_STATE)
        store.commit("progress", {"data": empty, "relative_change": initial}, {"batch_id": -1})

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= _last_batch(store, "progress"):
            return
        quotes = X.accepted_rates(X.rate_page_records(batch, catalog)).select(*[f.name for f in RATE_STATE.fields])
        quotes = store.write("rate_batch_quotes", quotes, {"batch_id": batch_id})
        prev = store.read("progress", RATE_STATE)
        state = merge_rate_state(prev, quotes)
        touched = quotes.select("currency", "rate_date").distinct()
        rates = upsert_rates(stored, state).join(touched, ["currency", "rate_date"], "left_semi")
        fresh = B.compute_relative_change(rates, baselines)
        old = store.read("progress", schemas.RELATIVE_CHANGE, part="relative_change")
        kept = old.join(touched, ["currency", "rate_date"], "left_anti")
        merged = kept.unionByName(fresh.select(*old.columns))
        store.commit("progress", {"data": state, "relative_change": merged}, {"batch_id": batch_id})

    run_stream(landed_stream(spark, folder, "rate_pages", files_per_batch), handle, f"{store.root}/_stream/rate_pages")
    return store.read("progress", schemas.RELATIVE_CHANGE, part="relative_change")
