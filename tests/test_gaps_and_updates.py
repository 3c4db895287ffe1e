"""Posting gaps, gap fetches, currency correlations and the regular update against plain-Python versions."""

import datetime as dt
import math
from urllib.parse import parse_qs, urlsplit

import pytest

import bruteforce as bf
from ratelens import schemas
from ratelens.operators import gaps as G
from ratelens.operators.movements import currency_correlations
from ratelens.plans import ingest, nightly, reports
from ratelens.sources.inputs import LandedTables, read_crawled_pages, read_landed

D = dt.date


def two_years_on(day):
    return D(day.year + 2, day.month, 1) + dt.timedelta(day.day - 1)


def covered_days(page, catalog):
    """(currency, days) that an accepted page covers; None when it is refused."""
    records, rejects = bf.rate_pages([page], catalog)
    if any(r[1] is None for r in rejects):
        return None
    q = parse_qs(urlsplit(page["url"]).query)
    start, end = (bf.parse_date(".".join(q.get(side + part, [""])[0] for part in "dmy")) for side in "be")
    if start is None or end is None:
        return None
    end = min(end, page["fetched_at"].date()) if start <= end else start - dt.timedelta(1)
    currency = {r["currency_id"]: r["currency"] for r in catalog}[bf.cur_param(page["url"])]
    return currency, {start + dt.timedelta(i) for i in range((end - start).days + 1)}


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_posting_gaps_and_their_fetches(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    t = LandedTables(spark, folder)
    catalog = [r.asDict() for r in t.catalog.collect()]
    calendar = sorted(r.posting_date for r in t.posting_days.collect())
    quoted = {}
    for r in ingest.ingest_rates(spark, folder).collect():
        quoted.setdefault(r.currency, set()).add(r.rate_date)
    fetched = {}
    for page in t.rate_pages.collect():
        found = covered_days(page.asDict(), catalog)
        if found:
            fetched.setdefault(found[0], set()).update(found[1])
    want = {(c, d, d in fetched.get(c, ())) for c, days in quoted.items() for d in calendar if min(days) <= d <= max(days) and d not in days}
    got = reports.posting_gaps(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want

    ids = {r["currency"]: r["currency_id"] for r in catalog}
    windows = set()
    for c in ids:
        run = None
        for d in calendar:
            if (c, d, False) not in want:
                run = None
            elif run and d <= two_years_on(run[0]):
                run[1:] = [d, run[2] + 1]
            else:
                run = [d, d, 1]
            if run:
                windows = {w for w in windows if w[:3] != (ids[c], c, run[0])} | {(ids[c], c, *run)}
    plan = reports.plan_gap_fetches(spark, folder).collect()
    assert len(plan) == len(windows) and {tuple(r)[:5] for r in plan} == windows
    assert all(f"cur={r.currency_id}&bd={r.start_date:%d}&bm={r.start_date:%m}&by={r.start_date:%Y}&ed={r.end_date:%d}" in r.url for r in plan)


def test_long_gap_is_cut_after_two_years(spark):
    days = [D(2020, 2, 29) + dt.timedelta(i) for i in range(1500)]
    calendar = spark.createDataFrame([(d,) for d in days], schemas.POSTING_DAYS)
    gaps = spark.createDataFrame([("a", d, False) for d in days if d != D(2024, 3, 3)], "currency string, posting_date date, fetched boolean")
    catalog = spark.createDataFrame([("1", "a")], schemas.CATALOG)
    got = sorted((r.start_date, r.end_date, r.days) for r in G.gap_fetches(gaps, calendar, catalog).collect())
    assert got == [(D(2020, 2, 29), D(2022, 3, 1), 732), (D(2022, 3, 2), D(2024, 3, 2), 732), (D(2024, 3, 4), days[-1], 1500 - 732 * 2 - 1)]


def test_correlations_match_plain_python(spark, data_dir):
    rates = ingest.ingest_rates(spark, f"{data_dir}/sf0.001")
    moves = {}
    by_currency = {}
    for r in sorted(rates.collect()):
        if r.nominal >= 1:
            by_currency.setdefault(r.currency, []).append((r.rate_date, r.rate / r.nominal))
    for c, quotes in by_currency.items():
        moves[c] = {(a[0], b[0]): b[1] / a[1] - 1 for a, b in zip(quotes, quotes[1:]) if a[1]}
    want = {}
    for a in moves:
        for b in moves:
            shared = moves[a].keys() & moves[b].keys()
            if a < b and len(shared) >= 2:
                x, y = ([moves[c][k] for k in shared] for c in (a, b))
                mx, my = sum(x) / len(x), sum(y) / len(y)
                spread = math.sqrt(sum((v - mx) ** 2 for v in x) * sum((v - my) ** 2 for v in y))
                flat = len(set(x)) == 1 or len(set(y)) == 1
                want[a, b] = len(shared), None if flat else sum((v - mx) * (w - my) for v, w in zip(x, y)) / spread
    got = {(r.currency_a, r.currency_b): (r.moves, r.correlation) for r in currency_correlations(rates).collect()}
    assert got.keys() == want.keys() and got
    for k, (n, value) in want.items():
        assert got[k] == (n, value if value is None else pytest.approx(value, abs=1e-9))


def test_steady_currency_has_no_correlation(spark):
    rows = [(c, D(2024, 1, i + 1), 1, r, 0.0) for c, series in {"a": [1, 2, 4, 8], "b": [1, 3, 2, 5], "z": [0, 0, 0, 1]}.items() for i, r in enumerate(map(float, series))]
    got = currency_correlations(spark.createDataFrame(rows, schemas.RATES)).collect()
    assert [tuple(r) for r in got] == [("a", "b", 3, None)]


def test_update_writes_only_changed_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    report = {(r.run, r.table_name): r for r in nightly.nightly_update(spark, folder).collect()}
    assert len(report) == 12
    for (run, _), r in report.items():
        assert r.written == (r.inserted + r.updated > 0) and (run < 3 or not r.written)
    last = report[3, "rates"]
    assert last.unchanged + last.kept == ingest.ingest_rates(spark, folder).count()


def test_crawled_pages_take_their_facts_from_the_index(spark, store_root):
    import os

    os.makedirs(f"{store_root}/pages")
    # made-up page bodies with different line breaks
    bodies = {"a.html": "<p>1\r\n2\n", "b.html": "x", "c.html": "not in the index"}
    for name, body in bodies.items():
        with open(f"{store_root}/pages/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(body)
    day = dt.datetime(2024, 1, 1)
    index = spark.createDataFrame([("a.html", 1, "u1", 200, day), ("b.html", 2, "u2", 404, day)], schemas.CRAWL_INDEX)
    pages = read_crawled_pages(spark, f"{store_root}/pages", index)
    assert sorted(map(tuple, pages.collect())) == [(1, None, "u1", 200, "<p>1\r\n2\n", day), (2, None, "u2", 404, "x", day)]


@pytest.mark.parametrize("missing", ["currency_id", "currency"])
def test_file_without_a_column_fails_the_read(spark, store_root, missing):
    whole = spark.createDataFrame([("1", "a")], schemas.CATALOG)
    path = f"{store_root}/quote_currencies.parquet"
    whole.write.parquet(path)
    assert read_landed(spark, store_root, "quote_currencies").count() == 1
    whole.drop(missing).write.mode("append").parquet(path)
    with pytest.raises(ValueError, match=missing):
        read_landed(spark, store_root, "quote_currencies")


def test_page_file_without_bodies_fails_when_they_are_used(spark, store_root):
    page = spark.createDataFrame([(1, None, "u", 200, "x", dt.datetime(2024, 1, 1))], schemas.RATE_PAGES)
    page.write.parquet(f"{store_root}/rate_pages.parquet")
    page.drop("html").write.mode("append").parquet(f"{store_root}/rate_pages.parquet")
    pages = read_landed(spark, store_root, "rate_pages")
    assert pages.select("page_id").count() == 2
    with pytest.raises(Exception, match="lacks the column html"):
        pages.collect()
