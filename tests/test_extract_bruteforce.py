"""Spark extraction against a standard-library HTML tokenizer over the landed sample tables."""

import os

import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from ratelens.operators import extract as X
from ratelens.sources.inputs import LandedTables

FOLDERS = ["sf0.01", "odd"]


def _rows(path, cols):
    return pq.read_table(path, columns=cols).to_pylist()


@pytest.fixture(scope="module", params=FOLDERS)
def landed(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, LandedTables(spark, folder)


def test_rate_extraction_matches_tokenizer(landed):
    folder, t = landed
    pages = _rows(f"{folder}/rate_pages.parquet", ["page_id", "url", "status", "html", "fetched_at"])
    catalog = _rows(f"{folder}/quote_currencies.parquet", ["currency_id", "currency"])
    want_records, want_rejects = bf.rate_pages(pages, catalog)

    got = X.extract_rates(t.rate_pages, t.catalog).collect()
    got_records = {(r.page_id, r.row_no, r.currency, r.rate_date, r.nominal, r.rate, r.daily_change) for r in got}
    assert len(got) == len(got_records)
    assert got_records == {(p, n, c, d, nom, v, ch) for p, n, _, c, d, nom, v, ch in want_records}

    rejects = {tuple(r) for r in X.extraction_rejects(t.rate_pages, t.catalog).collect()}
    assert rejects == set(want_rejects)


def test_clean_cells_match_tokenizer(landed):
    folder, t = landed
    pages = _rows(f"{folder}/rate_pages.parquet", ["page_id", "html"])
    want = set()
    for r in pages:
        found, _, cells = bf.table_cells(r["html"], "karramba")
        if found:
            want |= {(r["page_id"], i + 1, c) for i, c in enumerate(cells)}
    got = {tuple(r) for r in X.table_cells(t.rate_pages).collect()}
    assert got == want


def test_directory_extraction_matches_tokenizer(landed):
    folder, t = landed
    pages = _rows(f"{folder}/directory_pages.parquet", ["page_id", "url", "status", "html", "fetched_at"])
    want = {(p, n, c, cur, a, num) for p, n, _, c, cur, a, num in bf.directory_pages(pages)}
    got = {
        (r.page_id, r.row_no, r.country, r.currency, r.alpha_code, r.numeric_code)
        for r in X.extract_directory(t.directory_pages).collect()
    }
    assert got == want
