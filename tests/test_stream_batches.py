"""Streams over several appended files: one micro-batch per file, a late file included."""

import os
import shutil
import time

from pyspark.sql import functions as F

from ratelens import schemas
from ratelens.plans import changes, directory, ingest
from ratelens.sources.inputs import LandedTables
from ratelens.sources.store import TableStore
from ratelens.streaming import jobs as streaming

OTHER_TABLES = ["directory_pages", "quote_currencies", "stored_quotes", "stored_baselines", "fetch_requests", "compare_requests"]


def _landing_in_parts(spark, data_dir, root):
    """A landing folder whose rate_pages arrive as four files by page_id range, the newest pages first."""
    src = os.path.join(data_dir, "sf0.01")
    dst = os.path.join(root, "landing")
    os.makedirs(dst)
    for t in OTHER_TABLES:
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))
    pages = spark.read.parquet(os.path.join(src, "rate_pages.parquet"))
    cuts = pages.approxQuantile("page_id", [0.25, 0.5, 0.75], 0.0)
    bounds = [None, *cuts, None]
    parts = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("page_id") > lo)
        if hi is not None:
            cond = cond & (F.col("page_id") <= hi)
        parts.append(pages.where(cond))
    # the last range lands first: its pages were fetched later than pages of the
    # ranges that land after it, so late landings must not overwrite them
    order = [3, 0, 1, 2]
    table_dir = os.path.join(dst, "rate_pages.parquet")
    for i in order:
        tmp = os.path.join(root, f"part{i}")
        parts[i].coalesce(1).write.parquet(tmp)
        f = [n for n in os.listdir(tmp) if n.endswith(".parquet")][0]
        os.makedirs(table_dir, exist_ok=True)
        shutil.copy(os.path.join(tmp, f), os.path.join(table_dir, f"part-{i}.parquet"))
        time.sleep(1.1)  # distinct modification times give the stream its file order
    return dst


def _sorted(df):
    return sorted(map(tuple, df.collect()))


def test_streams_over_several_batches_equal_batch_jobs(spark, data_dir, store_root):
    landing = _landing_in_parts(spark, data_dir, store_root)
    t = LandedTables(spark, landing)
    store = TableStore(spark, os.path.join(store_root, "store"))
    streamed = _sorted(streaming.stream_rates_into(spark, landing, t.catalog, t.stored_quotes, store, files_per_batch=1))
    assert store.metadata("rate_state")["batch_id"] == 3
    assert streamed == _sorted(ingest.ingest_rates(spark, landing))
    batch_rejects = store.read_all("rate_state", schemas.REJECTS, part="rejects")
    assert _sorted(batch_rejects) == _sorted(ingest.extraction_rejects(spark, landing))
    # restart from the checkpoint: nothing new, nothing changes
    assert _sorted(streaming.stream_rates_into(spark, landing, t.catalog, t.stored_quotes, store, files_per_batch=1)) == streamed
    assert _sorted(streaming.stream_relative_change(spark, landing, files_per_batch=1)) == _sorted(
        changes.relative_change_full_history(spark, landing)
    )
    assert _sorted(streaming.stream_sync_directory(spark, landing, files_per_batch=1)) == _sorted(
        directory.sync_directory(spark, landing)
    )
