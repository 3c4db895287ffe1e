"""Odd markup, odd landings and restarts: one bad page or row must not spoil a job. All pages here are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ratelens import schemas
from ratelens.functions.html import clean_text
from ratelens.operators import extract as X
from ratelens.operators import reports as R
from ratelens.plans import changes, ingest, reports, requests
from ratelens.sources.inputs import LandedTables
from ratelens.sources.store import TableStore
from ratelens.streaming import jobs as streaming

TEXTS = {
    "&#9999999;": "�", "&#xFFFFFF;": "�", "&#xD800;": "�", "&#0;": "�", "&#123456789012345678901234;": "�",
    "&#38;amp;": "&amp;", "&#38;#65;": "&#65;", "&amp;lt;": "&lt;", "&amp;#65;": "&#65;", "&#x41;&#0066;&lt;": "AB<",
    '<b title="a>b">x</b>': "x", "<b title='>' id=q>y</b>": "y", "<b title=it's>z</b>": "z", '<b title="open>w</b>': "w",
}


def test_cell_text_of_odd_markup(spark):
    df = spark.createDataFrame([(k,) for k in TEXTS], "raw string").select("raw", clean_text(F.col("raw")).alias("text"))
    assert {r.raw: r.text for r in df.collect()} == TEXTS


def test_latest_directory_page_may_be_empty(spark):
    full = "<table><tr><td>A</td><td>a</td><td>AAA</td><td>001</td></tr></table>"
    day = dt.datetime(2024, 1, 1)
    rows = [(1, "u", 200, full, day), (2, "u", 200, "<table></table>", day + dt.timedelta(1)), (3, "u", 502, full, day + dt.timedelta(2))]
    pages = spark.createDataFrame(rows, schemas.LANDED["directory_pages"])
    assert X.current_directory_rows(X.directory_page_records(pages)).count() == 0
    assert X.current_directory_rows(X.directory_page_records(pages.where("page_id <> 2"))).count() == 1


def test_copies_that_differ_in_microseconds_are_not_identical(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [(1, day, None), (1, day + dt.timedelta(microseconds=1), None), (2, day, "x"), (2, day, "x"), (3, day, "y")]
    found = R.landing_duplicates(spark.createDataFrame(rows, "page_id bigint, fetched_at timestamp_ntz, html string"))
    assert {(r.page_id, r.copies, r.identical) for r in found.collect()} == {(1, 2, False), (2, 2, True)}


def test_store_expires_only_its_own_versions(spark, store_root):
    first = TableStore(spark, store_root)
    first.write("t", spark.range(1))
    again = TableStore(spark, store_root)
    for n in (2, 3, 4):
        again.write("t", spark.range(n))
    again.expire("t", 1)
    assert sorted(os.listdir(os.path.join(store_root, "t"))) == ["v00000001", "v00000004"]
    assert again.read("t", spark.range(1).schema).count() == 4


def test_resumed_ingest_commits_rates_with_its_progress(spark, data_dir, store_root):
    t = LandedTables(spark, f"{data_dir}/sf0.001")
    store = TableStore(spark, store_root)
    width = t.rate_pages.agg(F.max("page_id") - F.min("page_id")).first()[0] // 3 + 1
    ingest.ingest_rates_resume_job(spark, t.rate_pages, t.catalog, t.stored_quotes, store, width, stop_after=1)
    assert store.read("rate_state", schemas.RATES, part="rates").count() >= t.stored_quotes.count()
    done = ingest.ingest_rates_resume_job(spark, t.rate_pages, t.catalog, t.stored_quotes, store, width)
    assert store.metadata("rate_state")["max_page_id"] == t.rate_pages.agg(F.max("page_id")).first()[0]
    assert sorted(map(tuple, done.collect())) == sorted(map(tuple, ingest.ingest_rates(spark, f"{data_dir}/sf0.001").collect()))


@pytest.mark.parametrize("job", [streaming.stream_ingest_rates, streaming.stream_sync_directory, streaming.stream_relative_change])
def test_streams_restart_from_their_folder(spark, data_dir, store_root, job):
    rows = [sorted(map(str, job(spark, f"{data_dir}/sf0.001", root=store_root).collect())) for _ in range(2)]
    assert rows[0] == rows[1] and rows[0]


def test_daily_rates_fill_every_day(spark, data_dir):
    quotes = {}
    for r in ingest.ingest_rates(spark, f"{data_dir}/sf0.001").collect():
        quotes.setdefault(r.currency, {})[r.rate_date] = (r.nominal, r.rate)
    expected = set()
    for currency, known in quotes.items():
        day, last = min(known), None
        while day <= max(known):
            last = day if day in known else last
            expected.add((currency, day, last, *known[last]))
            day += dt.timedelta(1)
    found = reports.daily_rates(spark, f"{data_dir}/sf0.001").collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_change_table_after_all_and_before_any_request(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = lambda df: sorted(map(str, df.select("country", "currency", "rate_date", "rate", "rel_change").collect()))
    assert rows(requests.relative_change_as_of_request(spark, folder, "2100-01-01")) == rows(requests.refresh_countries(spark, folder))
    assert rows(requests.relative_change_as_of_request(spark, folder, "1990-01-01")) == rows(changes.backfill_relative_change(spark, folder))
