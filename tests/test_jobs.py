"""Jobs end to end: refresh replay against sequential application, the table store,
streaming against batch, incremental ingest against one-shot ingest, and plan shape."""

import datetime as dt
import random

from pyspark.sql import functions as F

import bruteforce as bf
from ratelens import schemas
from ratelens.operators.refresh import replay, table_after_request
from ratelens.plans import changes, directory, ingest
from ratelens.sources.store import TableStore
from ratelens.streaming import jobs as streaming

D = dt.date


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_replay_matches_sequential_upserts(spark):
    rng = random.Random(7)
    keys = [("C%d" % i, "cur", D(2022, 2, 1 + j)) for i in range(3) for j in range(3)]
    start_rows = [k + (100.0, 0.0) for k in keys[:5]]
    offers = []
    for req in range(6):
        for k in rng.sample(keys, 4):
            rel = rng.choice([0.0, 0.25, 0.5])
            offers.append((req, dt.datetime(2022, 3, 1, 0, 10 - req), *k, float(rng.randint(1, 9)), rel))
    start = spark.createDataFrame(start_rows, schemas.RELATIVE_CHANGE)
    off = spark.createDataFrame(
        offers,
        "request_id long, requested_at timestamp_ntz, country string, currency string, rate_date date, rate double, rel_change double",
    )
    final, log = replay(start, off)

    table = {r[:3]: {"rate": r[3], "rel_change": r[4]} for r in start_rows}
    for o in sorted(offers, key=lambda o: (o[1], o[0])):
        table = bf.sequential_upsert(table, [(o[2:5], {"rate": o[5], "rel_change": o[6]})], ["rel_change"], ["rate", "rel_change"])
    want = sorted(k + (v["rate"], v["rel_change"]) for k, v in table.items())
    assert _sorted(final.select(*[f.name for f in schemas.RELATIVE_CHANGE.fields])) == want
    assert log.where("outcome not in ('inserted', 'updated')").count() == 0

    # the table after each request, read back from the change log, equals the
    # sequential application stopped at that request
    ordered = sorted(offers, key=lambda o: (o[1], o[0]))
    table = {r[:3]: {"rate": r[3], "rel_change": r[4]} for r in start_rows}
    for i, o in enumerate(ordered):
        table = bf.sequential_upsert(table, [(o[2:5], {"rate": o[5], "rel_change": o[6]})], ["rel_change"], ["rate", "rel_change"])
        last_of_request = i + 1 == len(ordered) or ordered[i + 1][0] != o[0]
        if last_of_request:
            after = table_after_request(start, log, o[1], o[0])
            assert _sorted(after) == sorted(k + (v["rate"], v["rel_change"]) for k, v in table.items())


def test_store_reads_only_committed_versions(spark, store_root):
    store = TableStore(spark, store_root)
    empty = store.read("t", schemas.RATES)
    assert empty.count() == 0 and empty.schema == schemas.RATES
    df = spark.createDataFrame([("A", D(2022, 1, 1), 1, 1.0, 0.0)], schemas.RATES)
    store.write("t", df, {"n": 1})
    # a version directory without its commit marker (a stopped write) is never read
    df.write.parquet(f"{store_root}/t/v00000002/data")
    assert store.latest_version("t") == 1
    assert store.metadata("t") == {"n": 1}
    assert store.commit("t", {"data": df.union(df)}) == 3
    assert store.read("t", schemas.RATES).count() == 2


def test_stream_ingest_equals_batch_ingest(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    batch = _sorted(ingest.ingest_rates(spark, folder))
    assert _sorted(streaming.stream_ingest_rates(spark, folder)) == batch
    assert _sorted(ingest.ingest_rates_resume(spark, folder)) == batch


def test_stream_restart_changes_nothing(spark, data_dir, store_root):
    folder = f"{data_dir}/sf0.001"
    from ratelens.sources.inputs import LandedTables

    t = LandedTables(spark, folder)
    store = TableStore(spark, store_root)
    first = _sorted(streaming.stream_rates_into(spark, folder, t.catalog, t.stored_quotes, store))
    again = _sorted(streaming.stream_rates_into(spark, folder, t.catalog, t.stored_quotes, store))
    assert first == again


def test_stream_directory_and_relative_change_equal_batch(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    assert _sorted(streaming.stream_sync_directory(spark, folder)) == _sorted(directory.sync_directory(spark, folder))
    assert _sorted(streaming.stream_relative_change(spark, folder)) == _sorted(
        changes.relative_change_full_history(spark, folder)
    )


def test_ingest_rerun_on_own_output_is_stable(spark, data_dir, store_root):
    from ratelens.sources.inputs import LandedTables

    t = LandedTables(spark, f"{data_dir}/sf0.001")
    store = TableStore(spark, store_root)
    once = ingest.ingest_rates_job(spark, t.rate_pages, t.catalog, t.stored_quotes, store)
    twice = ingest.ingest_rates_job(spark, t.rate_pages, t.catalog, once, store)
    assert _sorted(once) == _sorted(twice)
    none = ingest.ingest_rates_job(spark, t.rate_pages.limit(0), t.catalog, t.stored_quotes, store)
    assert _sorted(none) == _sorted(t.stored_quotes)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_prune_columns(spark, data_dir):
    from ratelens.plans.requests import refetch_waste

    folder = f"{data_dir}/sf0.001"
    plan = _plan(changes.backfill_relative_change(spark, folder)) + _plan(ingest.extract_rates(spark, folder))
    for python_node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert python_node not in plan
    waste = _plan(refetch_waste(spark, folder))
    scans = [line for line in waste.split("\n") if "ReadSchema" in line]
    assert scans and all("html" not in line.split("ReadSchema")[1] for line in scans)


def test_filters_reach_the_scan(spark, data_dir):
    from ratelens.operators.rates import filter_dates
    from ratelens.sources.inputs import LandedTables

    t = LandedTables(spark, f"{data_dir}/sf0.001")
    plan = _plan(filter_dates(t.stored_quotes, "2023-01-01", "2023-12-31").where(F.col("currency") == "x"))
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(rate_date,2023-01-01)" in pushed


def test_monthly_rates_match_pandas(spark, data_dir):
    from ratelens.plans import reports

    folder = f"{data_dir}/odd"
    rates = ingest.ingest_rates(spark, folder).toPandas()
    rates = rates[rates.nominal > 0].copy()
    rates["unit"] = rates.rate / rates.nominal
    rates["month"] = rates.rate_date.map(lambda d: d.replace(day=1))
    rates = rates.sort_values("rate_date")
    want = {}
    for (cur, month), g in rates.groupby(["currency", "month"]):
        want[(cur, month)] = (g.unit.iloc[0], g.unit.max(), g.unit.min(), g.unit.iloc[-1], len(g))
    got = {(r.currency, r.month): (r.open, r.high, r.low, r.close, r.quotes) for r in reports.monthly_rates(spark, folder).collect()}
    assert got == want


def test_rejects_by_day_totals_equal_rejects(spark, data_dir):
    from ratelens.plans import reports

    folder = f"{data_dir}/odd"
    by_day = reports.rejects_by_day(spark, folder).collect()
    rejects = ingest.extraction_rejects(spark, folder).collect()
    assert sum(r.pages for r in by_day if r.reason not in ("bad_date", "bad_number")) == sum(1 for r in rejects if r.row_no is None)
    assert sum(r.records for r in by_day) == sum(1 for r in rejects if r.row_no is not None)


def test_resume_equals_one_shot_for_every_split_and_stop(spark, data_dir, store_root):
    from ratelens.sources.inputs import LandedTables

    t = LandedTables(spark, f"{data_dir}/sf0.001")
    want = _sorted(ingest.ingest_rates_job(spark, t.rate_pages, t.catalog, t.stored_quotes, TableStore(spark, f"{store_root}/one")))
    for batch_pages, stop in [(7, 1), (13, 2), (100, 1)]:
        store = TableStore(spark, f"{store_root}/b{batch_pages}")
        ingest.ingest_rates_resume_job(spark, t.rate_pages, t.catalog, t.stored_quotes, store, batch_pages, stop_after=stop)
        first = store.metadata("rate_state")["max_page_id"]
        got = ingest.ingest_rates_resume_job(spark, t.rate_pages, t.catalog, t.stored_quotes, store, batch_pages)
        assert _sorted(got) == want
        assert store.metadata("rate_state")["max_page_id"] >= first
        # a restart with no new pages commits nothing and changes nothing
        versions = store.latest_version("rate_state")
        again = ingest.ingest_rates_resume_job(spark, t.rate_pages, t.catalog, t.stored_quotes, store, batch_pages)
        assert store.latest_version("rate_state") == versions
        assert _sorted(again) == want
