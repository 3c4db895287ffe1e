"""Comparisons and reports against plain-Python versions over the sample tables.

The inputs (rates, relative change, extracted quotes) come from the jobs that
the extraction tests already check; each report is then recomputed here with
loops and dictionaries.
"""

import math
import os
from collections import defaultdict

import pytest

import bruteforce as bf

from ratelens.operators import baselines as B
from ratelens.plans import changes, directory, ingest, reports, requests
from ratelens.plans.pipeline import RatePipeline


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def rates(spark, folder):
    return [r.asDict() for r in RatePipeline(spark, folder).rates.collect()]


@pytest.fixture(scope="module")
def rel(spark, folder):
    return [r.asDict() for r in RatePipeline(spark, folder).backfill.collect()]


@pytest.fixture(scope="module")
def compare_reqs(spark, folder):
    return [r.asDict() for r in RatePipeline(spark, folder).landed.compare_requests.collect()]


def _set(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _by_currency(rates):
    out = defaultdict(list)
    for r in rates:
        out[r["currency"]].append(r)
    for v in out.values():
        v.sort(key=lambda r: r["rate_date"])
    return out


def test_compare_and_filter_countries(spark, folder, rel, compare_reqs):
    want_cmp, want_filter = [], []
    for q in compare_reqs:
        names = set(q["countries"] or [])
        for r in rel:
            if r["country"] in names:
                row = (q["request_id"], r["country"], r["currency"], r["rate_date"], r["rel_change"])
                want_filter.append(row)
                if q["start_date"] and q["end_date"] and q["start_date"] <= r["rate_date"] <= q["end_date"]:
                    want_cmp.append(row)
    assert _set(requests.compare_countries(spark, folder)) == sorted(want_cmp, key=repr)
    assert _set(requests.filter_countries(spark, folder)) == sorted(want_filter, key=repr)


def test_rate_window_reports(spark, folder, rates):
    nominal, coverage, daily = [], [], []
    for cur, rows in _by_currency(rates).items():
        gaps = [(b["rate_date"] - a["rate_date"]).days for a, b in zip(rows, rows[1:])]
        coverage.append((cur, rows[0]["rate_date"], rows[-1]["rate_date"], len(rows), max(gaps, default=0),
                         sum(1 for r in rows if r["rate"] == 0)))
        for a, b in zip(rows, rows[1:]):
            if a["nominal"] != b["nominal"]:
                nominal.append((cur, b["rate_date"], a["nominal"], b["nominal"], a["rate"], b["rate"]))
            expected = round(b["rate"] - a["rate"], 4)
            if b["daily_change"] is None or abs(b["daily_change"] - expected) > 0.00005:
                daily.append((cur, b["rate_date"], b["rate"], a["rate"], b["daily_change"]))
    assert _set(reports.nominal_changes(spark, folder)) == sorted(nominal, key=repr)
    assert _set(reports.currency_coverage(spark, folder)) == sorted(coverage, key=repr)
    got_daily = sorted((r[:5] for r in reports.daily_change_check(spark, folder).collect()), key=repr)
    assert got_daily == sorted(daily, key=repr)


def test_change_reports(spark, folder, rel):
    pairs = defaultdict(list)
    for r in rel:
        pairs[(r["country"], r["currency"])].append(r)
    extremes, latest = [], []
    for (c, cur), rows in pairs.items():
        hi = max(r["rel_change"] for r in rows)
        lo = min(r["rel_change"] for r in rows)
        extremes.append((c, cur, hi, min(r["rate_date"] for r in rows if r["rel_change"] == hi),
                         lo, min(r["rate_date"] for r in rows if r["rel_change"] == lo), len(rows)))
        last = max(rows, key=lambda r: r["rate_date"])
        latest.append((c, cur, last["rate_date"], last["rel_change"]))
    assert _set(changes.relative_change_extremes(spark, folder)) == sorted(extremes, key=repr)
    latest.sort(key=lambda x: (-abs(x[3]), x[0].encode(), x[1].encode()))
    want_top = [(i + 1, *x) for i, x in enumerate(latest[:10])]
    assert [tuple(r) for r in changes.top_movers(spark, folder).orderBy("rank").collect()] == want_top


def test_validate_compare_requests(spark, folder, compare_reqs):
    known = {r.country for r in directory.current_directory_rows(spark, folder).collect() if r.country is not None}
    want = []
    for q in compare_reqs:
        listed = set(q["countries"] or [])
        k = len(listed & known)
        if not listed:
            reason = "no_countries"
        elif q["start_date"] is not None and q["end_date"] is not None and q["start_date"] > q["end_date"]:
            reason = "start_after_end"
        elif len(listed) > k:
            reason = "unknown_country"
        else:
            reason = None
        want.append((q["request_id"], len(listed), k, reason))
    assert _set(requests.validate_compare_requests(spark, folder)) == sorted(want, key=repr)


def test_quote_revisions_and_serving(spark, folder):
    p = RatePipeline(spark, folder)
    quotes = [r.asDict() for r in p.quotes.dropDuplicates(["page_id", "row_no"]).collect()]
    keyed = defaultdict(list)
    for q in quotes:
        keyed[(q["currency"], q["rate_date"])].append(q)
    want = []
    for key, rows in keyed.items():
        values = {r["rate"] for r in rows}
        if len(values) < 2:
            continue
        first = min(rows, key=lambda r: (r["fetched_at"], r["page_id"], r["row_no"]))
        last = max(rows, key=lambda r: (r["fetched_at"], r["page_id"], r["row_no"]))
        seen = min(r["fetched_at"] for r in rows if r["rate"] == last["rate"])
        want.append((*key, len({r["page_id"] for r in rows}), len(values), first["rate"], last["rate"], seen))
    assert _set(reports.quote_revisions(spark, folder)) == sorted(want, key=repr)

    fetch_ids = {r.request_id for r in p.landed.fetch_requests.collect()}
    pages = {}
    for r in p.rate_records.where("row_no is null and reason is null").collect():
        if r.request_id in fetch_ids:
            best = pages.get(r.request_id)
            if best is None or (r.fetched_at, r.page_id) > best:
                pages[r.request_id] = (r.fetched_at, r.page_id)
    served = {}
    for q in sorted(quotes, key=lambda q: q["row_no"]):
        chosen = pages.get(q["request_id"])
        if chosen and chosen[1] == q["page_id"]:
            served[(q["request_id"], q["rate_date"])] = (q["nominal"], q["rate"], q["daily_change"])
    want_served = sorted(((k[0], k[1], *v) for k, v in served.items()), key=repr)
    assert _set(ingest.serve_rate_history(spark, folder)) == want_served


def test_per_unit_change(spark, folder, rates):
    p = RatePipeline(spark, folder)
    fanned = {(r.country, r.currency): (r.rate, r.nominal) for r in B.attach_countries(p.first_quotes, p.current_rows).collect()}
    want = []
    for r in rates:
        if not (changes.BACKFILL_START <= r["rate_date"] <= changes.BACKFILL_END):
            continue
        for (c, cur), (brate, bnom) in fanned.items():
            if cur == r["currency"]:
                unit, base = r["rate"] / r["nominal"], brate / bnom
                want.append((c, cur, r["rate_date"], unit, 0.0 if base == 0 else (unit - base) / base))
    got = changes.per_unit_relative_change(spark, folder).collect()
    assert len(got) == len(want)
    got_d = {(g[0], g[1], g[2]): (g[3], g[4]) for g in got}
    for c, cur, d, unit, ch in want:
        gu, gc = got_d[(c, cur, d)]
        assert math.isclose(gu, unit, rel_tol=1e-12) and math.isclose(gc, ch, rel_tol=1e-9, abs_tol=1e-12)


def test_refresh_countries_equals_requests_applied_one_by_one(spark, folder, rel, compare_reqs):
    p = RatePipeline(spark, folder)
    baselines = [r.asDict() for r in p.latest_baselines.collect()]
    by_currency = defaultdict(list)
    for b in baselines:
        by_currency[b["currency"]].append(b)
    quotes = defaultdict(list)
    for q in p.quotes.where("request_id is not null").collect():
        quotes[q.request_id].append(q)
    table = {(r["country"], r["currency"], r["rate_date"]): {"rate": r["rate"], "rel_change": r["rel_change"]} for r in rel}
    for req in sorted(compare_reqs, key=lambda q: (q["requested_at"], q["request_id"])):
        listed = set(req["countries"] or [])
        wanted = {b["currency"] for b in baselines if b["country"] in listed}
        latest = {}
        for q in quotes.get(req["request_id"], []):
            if q.currency in wanted:
                k = (q.currency, q.rate_date)
                if k not in latest or (q.fetched_at, q.page_id, q.row_no) > latest[k][0]:
                    latest[k] = ((q.fetched_at, q.page_id, q.row_no), q.rate)
        offers = []
        for (cur, day), (_, rate) in latest.items():
            for b in by_currency[cur]:
                base = b["baseline_rate"]
                change = 0.0 if base == 0 else (rate - base) / base
                offers.append(((b["country"], cur, day), {"rate": rate, "rel_change": change}))
        table = bf.sequential_upsert(table, offers, ["rel_change"], ["rate", "rel_change"])
    want = sorted(((*k, v["rate"], v["rel_change"]) for k, v in table.items()), key=repr)
    assert _set(requests.refresh_countries(spark, folder)) == want


def test_change_log_overlays_to_the_refreshed_table(spark, folder):
    from ratelens.operators.refresh import table_after_request

    p = RatePipeline(spark, folder)
    log = requests.request_change_log(spark, folder)
    assert {r.outcome for r in log.select("outcome").distinct().collect()} <= {"inserted", "updated"}
    assert _set(table_after_request(p.backfill, log)) == _set(requests.refresh_countries(spark, folder))
