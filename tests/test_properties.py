"""Properties: upserts against one-by-one application, independence from partitioning,
and zero change on the baseline date."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import bruteforce as bf
from ratelens import schemas
from ratelens.operators import baselines as B
from ratelens.operators import extract as X
from ratelens.operators.merge import last_write_wins, upsert
from ratelens.sources.inputs import LandedTables

KEYS = st.tuples(st.sampled_from(["A", "B"]), st.integers(1, 3))
VALUES = st.tuples(st.sampled_from([1, 10, None]), st.sampled_from([1.0, 2.0, None]))


def _run_upsert(spark, target, batch, compare):
    schema = "cur string, day int, nominal int, rate double"
    t = spark.createDataFrame([(k[0], k[1], v[0], v[1]) for k, v in target.items()], schema)
    b = spark.createDataFrame([(k[0], k[1], v[0], v[1], i) for i, (k, v) in enumerate(batch)], schema + ", seq int")
    reduced = last_write_wins(b, ["cur", "day"], ["seq"]).drop("seq")
    got = upsert(t, reduced, ["cur", "day"], compare=compare, update=["nominal", "rate"])
    return got, reduced


def _as_rows(table):
    return sorted(((k[0], k[1], v["nominal"], v["rate"]) for k, v in table.items()), key=repr)


def _collected(df):
    return sorted(map(tuple, df.collect()), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.dictionaries(KEYS, VALUES, max_size=5), batch=st.lists(st.tuples(KEYS, VALUES), max_size=8))
def test_upsert_collapses_repeated_keys_then_merges(spark, target, batch):
    """Repeated batch keys collapse to their last row first; the merge then compares only ``rate``."""
    got, reduced = _run_upsert(spark, target, batch, ["rate"])
    last = {}
    for k, v in batch:
        last[k] = v
    want = bf.sequential_upsert(
        {k: {"nominal": v[0], "rate": v[1]} for k, v in target.items()},
        [(k, {"nominal": v[0], "rate": v[1]}) for k, v in last.items()],
        ["rate"],
        ["nominal", "rate"],
    )
    assert _collected(got) == _as_rows(want)
    again = upsert(got, reduced, ["cur", "day"], compare=["rate"], update=["nominal", "rate"])
    assert _collected(again) == _collected(got)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.dictionaries(KEYS, VALUES, max_size=5), batch=st.lists(st.tuples(KEYS, VALUES), max_size=8))
def test_upsert_comparing_every_column_equals_one_by_one(spark, target, batch):
    """When every updated column is compared, collapsing first is the same as applying rows in order."""
    got, _ = _run_upsert(spark, target, batch, ["nominal", "rate"])
    want = bf.sequential_upsert(
        {k: {"nominal": v[0], "rate": v[1]} for k, v in target.items()},
        [(k, {"nominal": v[0], "rate": v[1]}) for k, v in batch],
        ["nominal", "rate"],
        ["nominal", "rate"],
    )
    assert _collected(got) == _as_rows(want)


def test_extraction_does_not_depend_on_partitioning(spark, data_dir):
    t = LandedTables(spark, os.path.join(data_dir, "odd"))
    base = sorted(map(tuple, X.extract_rates(t.rate_pages, t.catalog).collect()))
    for n in (1, 3, 17):
        shuffled = t.rate_pages.repartition(n, F.rand(seed=n))
        assert sorted(map(tuple, X.extract_rates(shuffled, t.catalog).collect())) == base


def test_change_is_zero_on_the_baseline_date(spark, data_dir):
    from ratelens.plans.pipeline import RatePipeline

    p = RatePipeline(spark, os.path.join(data_dir, "sf0.01"))
    base = p.latest_baselines
    rel = B.compute_relative_change(p.rates, base)
    on_base = rel.join(base.select("country", "currency", F.col("baseline_date").alias("rate_date"), "baseline_rate"),
                       ["country", "currency", "rate_date"])
    rows = on_base.collect()
    assert rows
    assert all(r.rel_change == 0.0 for r in rows if r.rate == r.baseline_rate)
    assert rel.where(F.col("rel_change").isNull() | F.isnan("rel_change")).count() == 0
    assert rel.count() == rel.select(*schemas.RELATIVE_CHANGE_KEY).distinct().count()


def test_change_quantiles_within_rank_error(spark, data_dir):
    import math

    from ratelens.plans import changes

    folder = os.path.join(data_dir, "sf0.01")
    got = {r.country: r for r in changes.approx_change_quantiles(spark, folder).collect()}
    full = changes.relative_change_full_history(spark, folder).select("country", "rel_change").toPandas()
    assert set(got) == set(full.country)
    for country, g in full.groupby("country"):
        values = sorted(g.rel_change)
        n = len(values)
        r = got[country]
        assert r.n == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            # some rank held by the returned value lies within 1% of n of the exact rank
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_quote_keys_sketch_within_five_percent(spark, data_dir):
    from ratelens.operators.reports import quote_keys
    from ratelens.plans.pipeline import RatePipeline

    quotes = RatePipeline(spark, os.path.join(data_dir, "sf0.01")).extracted
    exact = {r.currency: (r.quote_days, r.rows) for r in quote_keys(quotes).collect()}
    approx = {r.currency: (r.quote_days, r.rows) for r in quote_keys(quotes, exact=False).collect()}
    assert set(exact) == set(approx)
    for cur, (days, rows) in exact.items():
        assert approx[cur][1] == rows
        assert abs(approx[cur][0] - days) <= 0.05 * days
