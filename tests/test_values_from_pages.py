"""Jobs against plain-Python versions that start from the landed pages.

The folder has the sample tables, with the directory's earlier fetches in place of its
few current ones, so that directories change and countries switch currency.
"""

import datetime as dt
import math
import os
from collections import Counter, defaultdict
from urllib.parse import parse_qs, urlsplit

import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from ratelens.operators import gaps as G
from ratelens.operators import movements
from ratelens.plans import changes, directory, ingest, reports, requests

D = dt.date
TABLES = ["rate_pages", "directory_snapshots", "quote_currencies", "posting_days", "stored_quotes", "stored_baselines", "fetch_requests", "compare_requests"]


class World:
    """The sample tables, and what follows from them by the documented rules."""

    def __init__(self, folder):
        for name in [*TABLES, "directory_pages"]:
            setattr(self, name, pq.read_table(f"{folder}/{name}.parquet").to_pylist())
        self.records, self.rejects = bf.rate_pages(self.rate_pages, self.quote_currencies)
        self.names = {r["currency_id"]: r["currency"] for r in self.quote_currencies}
        self.rates = {(r["currency"], r["rate_date"]): (r["nominal"], r["rate"], r["daily_change"]) for r in self.stored_quotes}
        # later fetches come later, then greater page ids, then later rows
        for r in sorted(self.records, key=lambda r: (r[2], r[0], r[1])):
            self.rates[r[3], r[4]] = r[5:]
        self.directory = sorted(bf.directory_pages(self.directory_pages), key=lambda r: (r[2], r[0], r[1]))
        last = self.directory[-1][0] if self.directory else None
        self.current = [r for r in self.directory if r[0] == last]
        anchor = D(2022, 2, 1)
        first = {}
        for (currency, day), (_, rate, _) in sorted(self.rates.items()):
            if anchor <= day <= anchor + dt.timedelta(365):
                first.setdefault(currency, (day, rate))
        self.fresh = {(r[3], r[4], first[r[4]][0]): first[r[4]][1] for r in self.current if r[4] in first}
        self.stored = {(r["country"], r["currency"], r["baseline_date"]): r["baseline_rate"] for r in self.stored_baselines}
        self.baselines = self.stored | self.fresh


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("landed")
    for name in TABLES:
        os.symlink(f"{data_dir}/{request.param}/{name}.parquet", folder / f"{name}.parquet")
    os.symlink(f"{data_dir}/{request.param}/directory_snapshots.parquet", folder / "directory_pages.parquet")
    return str(folder), World(str(folder))


def rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def outcome(old, new, key):
    if key not in new:
        return "kept"
    if key not in old:
        return "inserted"
    return "unchanged" if old[key] == new[key] else "updated"


def test_stored_rates_and_selections(spark, case):
    folder, w = case
    assert rows(ingest.ingest_rates(spark, folder)) == Counter((c, d, *v) for (c, d), v in w.rates.items())
    assert rows(ingest.conform(spark, folder)) == Counter(r[3:] for r in w.records)
    asked = {r["page_id"]: "backfill" if r["request_id"] is None else "request" for r in w.rate_pages}
    assert rows(ingest.union_batches_query(spark, folder)) == Counter((asked[r[0]], r[0], r[1], *r[3:]) for r in w.records)
    assert rows(ingest.filter_dates_query(spark, folder)) == Counter((c, d, *v) for (c, d), v in w.rates.items() if d.year == 2023)
    window = {k: v for k, v in w.rates.items() if D(2022, 2, 1) <= k[1] <= D(2024, 2, 1)}
    assert rows(ingest.quoted_currencies(spark, folder)) == Counter((i, c) for i, c in w.names.items() if any(k[0] == c for k in window))
    first = w.names[min(w.names)]
    history = [tuple(r) for r in ingest.rate_history(spark, folder).collect()]
    assert history == [(d, *v) for (c, d), v in sorted(window.items()) if c == first]


def test_directory_and_baselines(spark, case):
    folder, w = case
    final = {r[3]: r[4:] for r in w.directory}
    assert len({r[0] for r in w.directory}) > 10
    assert rows(directory.sync_directory(spark, folder)) == Counter((c, *v) for c, v in final.items())
    split = dt.datetime(2020, 1, 1)
    old, new = ({r[3]: r[4:] for r in w.directory if (r[2] >= split) == late} for late in (False, True))
    assert rows(directory.upsert_directory(spark, folder)) == Counter((c, *v, outcome(old, new, c)) for c, v in (old | new).items())

    assert w.fresh and rows(changes.build_baselines(spark, folder)) == Counter((*k, v) for k, v in w.baselines.items())
    assert rows(changes.ensure_baselines(spark, folder)) == Counter((*k, v) for k, v in w.stored.items())
    assert rows(changes.upsert_baselines(spark, folder)) == Counter((*k, v, outcome(w.stored, w.fresh, k)) for k, v in w.baselines.items())
    drift = [(*k, v, w.rates.get((k[1], k[2]), (None, None))[1]) for k, v in w.stored.items()]
    assert rows(changes.baseline_drift(spark, folder)) == Counter(r for r in drift if r[3] != r[4])


def test_requests_name_currencies(spark, case):
    folder, w = case
    pairs = [(r["request_id"], k[0], k[1]) for r in w.compare_requests for k in w.baselines if k[0] in (r["countries"] or [])]
    assert pairs and rows(requests.currencies_for_countries(spark, folder)) == Counter(pairs)
    ids = {c: i for i, c in w.names.items()}
    assert rows(requests.resolve_currency_ids(spark, folder)) == Counter({(r, ids[c], c) for r, _, c in pairs if c in ids})


def test_series_are_in_order(spark, case):
    folder, w = case
    users = defaultdict(set)
    for r in w.current:
        users[r[4]].add(r[3])
    users.pop(None, None)
    shared = min(users, key=lambda c: (-len(users[c]), c))
    latest = {k[:2]: v for k, v in sorted(w.baselines.items())}
    want = []
    for (country, currency), base in latest.items():
        if country in users[shared]:
            for (c, day), (_, rate, _) in w.rates.items():
                if c == currency and D(2022, 6, 1) <= day <= D(2023, 6, 1):
                    want.append((country, day, currency, rate, (rate - base) / base if base else 0.0))
    got = [(r.country, r.rate_date, r.currency, r.rate, r.rel_change) for r in changes.country_series(spark, folder).collect()]
    assert want and got == sorted(want)


def test_reports(spark, case):
    folder, w = case
    seen = defaultdict(set)
    for r in w.directory:
        seen[r[3], r[4]].add((r[2], r[0]))
    now = {(r[3], r[4]) for r in w.current}
    want = Counter((*k, min(v)[0], max(v)[0], len({p for _, p in v}), k in now) for k, v in seen.items())
    assert rows(directory.directory_history(spark, folder)) == want
    listed = defaultdict(set)
    for country, currency in now:
        listed[country].update({currency} - {None})
    assert rows(directory.multi_currency_countries(spark, folder)) == Counter((c, tuple(sorted(v)), len(v)) for c, v in listed.items() if len(v) > 1)
    users = {c: {a for a, b in now if b == c} for _, c in now if c is not None}
    only = [("catalog_only", c, 0) for c in w.names.values() if c not in users] + [("directory_only", c, len(v)) for c, v in users.items() if c not in w.names.values()]
    assert rows(directory.unmatched_currencies(spark, folder)) == Counter(only)
    days = defaultdict(list)
    for r in w.records:
        days[r[3]].append(r[4])
    assert rows(reports.approx_quote_keys(spark, folder)) == Counter((c, len(set(v)), len(v)) for c, v in days.items())

    pages = {r["page_id"]: bf.cur_param(r["url"]) for r in w.rate_pages}
    refused = {p: reason for p, row, reason in w.rejects if row is None}
    bad = Counter(pages[p] for p, row, _ in w.rejects if row is not None)
    found = reports.fetch_success_by_currency(spark, folder).collect()
    assert {r.currency_id for r in found} == set(pages.values())
    for r in found:
        mine = [refused.get(p) for p, c in pages.items() if c == r.currency_id]
        assert (r.pages, r.accepted, r.bad_rows) == (len(mine), mine.count(None), bad[r.currency_id])
        assert all(r[reason] == mine.count(reason) for reason in set(refused.values()))


def test_quotes_as_known_at_any_moment(spark, case):
    folder, w = case
    spans = reports.quotes_as_known(spark, folder).collect()
    times = sorted({r[2] for r in w.records})
    for moment in [*times[:: max(1, len(times) // 12)], times[-1], times[0] - dt.timedelta(1)]:
        known = {}
        for r in sorted(w.records, key=lambda r: (r[2], r[0], r[1])):
            if r[2] <= moment:
                known[r[3], r[4]] = r[5:]
        got = [(r.currency, r.rate_date, r.nominal, r.rate, r.daily_change) for r in spans if r.known_from <= moment and (r.known_to is None or moment < r.known_to)]
        assert Counter(got) == Counter((*k, *v) for k, v in known.items())
    by_key = defaultdict(list)
    for r in sorted(spans, key=lambda r: r.known_from):
        by_key[r.currency, r.rate_date].append(r)
    for spans in by_key.values():
        assert all(a.known_to == b.known_from and a[2:5] != b[2:5] for a, b in zip(spans, spans[1:])) and spans[-1].known_to is None
    assert any(len(s) > 1 for s in by_key.values())


def test_countries_have_the_currency_of_the_day(spark, case):
    folder, w = case
    accepted = {}
    for page in w.directory_snapshots:
        found, nested, cells = bf.table_cells(page["html"], None)
        if page["status"] == 200 and found and not nested and len(cells) % 4 == 0:
            day = page["fetched_at"].date()
            accepted[day] = max(accepted.get(day, (dt.datetime.min, 0)), (page["fetched_at"], page["page_id"]))
    listed = defaultdict(set)
    for r in bf.directory_pages(w.directory_snapshots):
        if r[3] is not None:
            listed[r[0], r[4]].add(r[3])
    want = Counter()
    for (currency, day), (nominal, rate, _) in w.rates.items():
        before = [d for d in accepted if d <= day]
        if before:
            want.update((country, currency, day, nominal, rate) for country in listed[accepted[max(before)][1], currency])
    assert want and rows(reports.rates_in_use_by_country(spark, folder)) == want


def test_avoidable_fetches(spark, case):
    folder, w = case
    covered = defaultdict(list)
    refused = {p for p, row, _ in w.rejects if row is None}
    for page in w.rate_pages:
        q = parse_qs(urlsplit(page["url"]).query)
        start, end = (bf.parse_date(".".join(q.get(side + part, [""])[0] for part in "dmy")) for side in "be")
        if page["page_id"] not in refused and start and end and start <= end:
            covered[bf.cur_param(page["url"])].append((start, min(end, page["fetched_at"].date()), page["fetched_at"]))
    asked_at = {r["request_id"]: r["requested_at"] for r in w.fetch_requests}
    want = Counter()
    for r in requests.request_fetch_plan(spark, folder).collect():
        at = asked_at[r.request_id]
        days = [p["posting_date"] for p in w.posting_days if r.start_date <= p["posting_date"] <= min(r.end_date, at.date())]
        held = sum(any(s <= d <= e and f < at for s, e, f in covered[r.currency_id]) for d in days)
        want[r.request_id, r.currency_id, len(days), held, held == len(days)] += 1
    assert want and rows(reports.avoidable_fetches(spark, folder)) == want


def test_home_index(spark, case):
    folder, w = case
    unit = defaultdict(dict)
    for (c, d), (nominal, rate, _) in w.rates.items():
        if nominal >= 1 and 0 < rate < math.inf:
            unit[c][d] = rate / nominal
    days = sorted({d for q in unit.values() for d in q})
    value, want = 100.0, {days[0]: (0, 100.0)}
    latest = {c: (q[days[0]] if days[0] in q else None) for c, q in unit.items()}
    for p, d in zip(days, days[1:]):
        moves = []
        for c, q in unit.items():
            before, latest[c] = latest[c], q.get(d, latest[c])
            if before is not None and max(q) >= d:
                moves.append(math.log(latest[c] / before))
        value /= math.exp(sum(moves) / len(moves)) if moves else 1
        want[d] = len(moves), value
    got = reports.home_currency_index(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        assert (r.currencies, r.home_index) == (want[r.rate_date][0], pytest.approx(want[r.rate_date][1], rel=1e-9))


def test_struck_off_zeros_leave_no_jump(spark):
    # a strikes off four zeros while its nominal changes, b gains two, c falls to an eighth
    series = {"a": [(100, 4.0), (100, 4.2), (1, 431.0), (10, 4300.0)], "b": [(1, 50.0), (1, 0.52), (1, 0.5)], "c": [(1, 8.0), (1, 1.0)], "d": [(0, 1.0), (1, 0.0), (1, 7.0)]}
    table = [(c, D(2024, 1, i + 1), n, r, 0.0) for c, quotes in series.items() for i, (n, r) in enumerate(quotes)]
    got = {}
    for r in sorted(movements.redenominated_rates(spark.createDataFrame(table, "currency string, rate_date date, nominal int, rate double, daily_change double")).collect()):
        got.setdefault(r.currency, []).append(r.present_rate)
    assert got == {"a": pytest.approx([400.0, 420.0, 431.0, 430.0]), "b": pytest.approx([0.5, 0.52, 0.5]), "c": [8.0, 1.0], "d": [7.0]}


def test_request_without_posting_days_is_avoidable(spark):
    at = dt.datetime(2024, 1, 5)
    asked = spark.createDataFrame([(1, "7", D(2024, 2, 1), D(2024, 2, 9), at), (2, "7", D(2024, 1, 1), D(2024, 1, 9), at)], "request_id bigint, currency_id string, start_date date, end_date date, requested_at timestamp_ntz")
    calendar = spark.createDataFrame([(D(2024, 1, 2),), (D(2024, 1, 5),), (D(2024, 1, 8),)], "posting_date date")
    url = "https://h/a?cur=7&bd=01&bm=01&by=2024&ed=03&em=01&ey=2024"
    pages = spark.createDataFrame([("7", url, dt.datetime(2024, 1, 4)), ("7", url, at)], "currency_id string, url string, fetched_at timestamp_ntz")
    assert rows(G.avoidable_fetches(asked, calendar, pages)) == {(1, "7", 0, 0, True): 1, (2, "7", 2, 1, False): 1}
