"""Thinned series and misplaced decimal marks against plain Python and planted errors."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from ratelens import schemas
from ratelens.operators.misprints import misplaced_decimal_marks
from ratelens.operators.thinning import thin_series
from ratelens.plans import changes


def thinned(rows, points):
    """The dates of one series that stay; rows are (date, change) in order."""
    if len(rows) <= points:
        return {d for d, _ in rows}
    best = {}
    for i in range(1, len(rows) - 1):
        (a, u), (b, v), (c, w) = rows[i - 1 : i + 2]
        area = abs((b - a).days * (w - v) - (c - b).days * (v - u))
        part = (i - 1) * (points - 2) // (len(rows) - 2)
        if part not in best or area > best[part][0]:
            best[part] = area, b
    return {rows[0][0], rows[-1][0]} | {d for _, d in best.values()}


@pytest.mark.parametrize("points", [3, 20])
def test_thinned_series_equal_plain_python(spark, data_dir, points):
    rel = changes.relative_change_full_history(spark, f"{data_dir}/sf0.001")
    series = defaultdict(list)
    for r in rel.collect():
        series[r.country, r.currency].append((r.rate_date, r.rel_change))
    got = defaultdict(set)
    for r in thin_series(rel, points).collect():
        assert (r.rate_date, r.rel_change) in series[r.country, r.currency] and r.rate_date not in got[r.country, r.currency]
        got[r.country, r.currency].add(r.rate_date)
    assert got == {k: thinned(sorted(rows), points) for k, rows in series.items()}
    assert max(map(len, series.values())) > points


def test_short_flat_and_missing_series(spark):
    day = dt.date(2024, 1, 1)
    rows = [("one", "a", day, 1.0, 0.5), ("two", "a", day, 1.0, 0.5), ("two", "a", day + dt.timedelta(1), 1.0, 0.5), ("none", "a", day, 1.0, None)]
    rows += [("flat", "a", day + dt.timedelta(i), 1.0, 0.0) for i in range(9)]
    got = sorted((r.country, r.rate_date.day) for r in thin_series(spark.createDataFrame(rows, schemas.RELATIVE_CHANGE), 3).collect())
    assert got == [("flat", 1), ("flat", 2), ("flat", 9), ("one", 1), ("two", 1), ("two", 2)]
    with pytest.raises(ValueError):
        thin_series(spark.createDataFrame(rows, schemas.RELATIVE_CHANGE), 2)


def test_only_planted_marks_are_found(spark):
    rnd = random.Random(1)
    start = dt.date(2024, 1, 1)
    planted = {("calm", 20): 1, ("calm", 50): -1, ("calm", 51): -1, ("calm", 80): 2, ("struck", 30): 1}
    rows = []
    for currency in ("calm", "struck", "wild"):
        rate = 50.0
        for i in range(100):
            rate *= 10 ** rnd.uniform(-1.2, 1.2) if currency == "wild" else 1 + rnd.uniform(-0.02, 0.02)
            unit = rate * (10_000 if currency == "struck" and i < 60 else 1)
            rows.append((currency, start + dt.timedelta(i), 100, 100 * unit * 10.0 ** planted.get((currency, i), 0), 0.0))
    rows += [("calm", start + dt.timedelta(200), 0, 5.0, 0.0), ("calm", start + dt.timedelta(201), 1, 0.0, 0.0), ("lone", start, 1, 5.0, 0.0)]
    true = {(c, d): r / n for c, d, n, r, _ in rows if n}
    got = {(r.currency, (r.rate_date - start).days): r for r in misplaced_decimal_marks(spark.createDataFrame(rows, schemas.RATES)).collect()}
    assert {k: r.places for k, r in got.items() if k[0] != "wild"} == planted
    assert not [k for k in got if k[0] == "wild"]
    for (c, i), r in got.items():
        assert r.likely_unit_rate == pytest.approx(true[c, start + dt.timedelta(i)] / 10.0 ** r.places)
    assert misplaced_decimal_marks(spark.createDataFrame([], schemas.RATES)).count() == 0
