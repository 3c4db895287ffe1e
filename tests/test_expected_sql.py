"""Spark jobs against their expected-result SQL, run by DuckDB over the same landed tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from ratelens.plans import changes, ingest, reports, requests

CASES = {
    "currency_catalog": (ingest.currency_catalog, ingest.CATALOG_SQL),
    "read_table": (ingest.read_table, ingest.STORED_QUOTES_SQL),
    "attach_currency_name": (ingest.attach_currency_name, ingest.PAGE_CURRENCY_NAMES_SQL),
    "validate_fetch_requests": (requests.validate_fetch_requests, requests.FETCH_REQUEST_REASONS_SQL),
    "clamp_windows": (requests.clamp_windows, requests.REPAIRED_WINDOWS_SQL),
    "request_fetch_plan": (requests.request_fetch_plan, requests.REQUEST_FETCH_URLS_SQL),
    "plan_requests": (requests.plan_requests, requests.BACKFILL_FETCH_URLS_SQL),
    "refetch_waste": (requests.refetch_waste, requests.REQUEST_FETCH_WASTE_SQL),
    "landing_duplicates": (reports.landing_duplicates, reports.LANDED_PAGE_COPIES_SQL),
    "baseline_window": (changes.baseline_window, changes.BASELINE_WINDOW_ENDS_SQL),
}

TABLES = ["rate_pages", "quote_currencies", "stored_quotes", "stored_baselines", "fetch_requests", "compare_requests"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_expected_sql(spark, duck, name):
    folder, con = duck
    job, sql = CASES[name]
    got = job(spark, folder)
    want = con.execute(sql)
    assert [c.lower() for c in got.columns] == [d[0].lower() for d in want.description]
    assert _rows(got.collect()) == _rows(want.fetchall())
