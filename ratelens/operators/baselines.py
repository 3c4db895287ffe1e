"""Baselines and relative change.

A baseline is a currency's first quote in the search window after an anchor date,
fanned out to every country that uses the currency. Relative change compares each
quote with its country's baseline: ``(rate - baseline) / baseline``, a fraction,
0.0 when the baseline is zero. The nominal (units quoted) plays no part, so a
quote that moves from per 100 units to per 10 shows a false 90% fall; see
``per_unit_relative_change`` for the nominal-aware form.

Sizes: baselines hold one row per (country, currency, anchor), bounded by the
world's countries and currencies, so they are the small side of every join here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens import schemas
from ratelens.functions.windows import BASELINE_WINDOW_DAYS, as_date, baseline_window_end
from ratelens.operators.merge import upsert


def first_quote(rates: DataFrame, anchor, days: int = BASELINE_WINDOW_DAYS) -> DataFrame:
    """Each currency's earliest quote in [anchor, anchor + days], whatever order pages listed it in.

    Returns currency, rate_date, nominal, rate. Currencies without a quote in the
    window are absent. One aggregate of the minimum (rate_date, ...) struct per
    currency, reduced map-side before its shuffle.
    """
    a = as_date(anchor)
    in_window = rates.where(F.col("rate_date").between(a, baseline_window_end(a, days)))
    first = in_window.groupBy("currency").agg(F.min(F.struct("rate_date", "nominal", "rate")).alias("q"))
    return first.select("currency", "q.rate_date", "q.nominal", "q.rate")


def attach_countries(first_quotes: DataFrame, directory_rows: DataFrame) -> DataFrame:
    """Fan each first quote out to every directory row with exactly the same currency name.

    Case, spaces and letters must agree; misspelled pairs drop silently. Repeated
    directory rows stay separate rows. Returns row_no, country, currency, rate_date,
    rate (plus nominal for callers that need it).
    """
    d = directory_rows.select("row_no", "country", "currency").where(F.col("currency").isNotNull())
    return d.join(first_quotes, "currency", "inner").select(
        "row_no", "country", "currency", "rate_date", "rate", "nominal"
    )


def baseline_batch(first_quotes: DataFrame, directory_rows: DataFrame) -> DataFrame:
    """Fresh baselines, one per (country, currency, baseline_date), from the fan-out."""
    fan = attach_countries(first_quotes, directory_rows)
    return fan.select(
        "country",
        "currency",
        F.col("rate_date").alias("baseline_date"),
        F.col("rate").alias("baseline_rate"),
    ).dropDuplicates(schemas.BASELINES_KEY)


def conform_baselines(df: DataFrame) -> DataFrame:
    """Exactly the stored baselines columns, in order, typed."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.BASELINES.fields])


def upsert_baselines(target: DataFrame, batch: DataFrame, outcome_col: str | None = None) -> DataFrame:
    """Merge fresh baselines into stored ones on (country, currency, baseline_date); compares the rate."""
    return upsert(
        conform_baselines(target),
        conform_baselines(batch),
        schemas.BASELINES_KEY,
        compare=["baseline_rate"],
        outcome_col=outcome_col,
    )


def latest_baselines(baselines: DataFrame) -> DataFrame:
    """One row per (country, currency): the one with the greatest baseline_date.

    Pairs whose only rows come from older anchors keep those rows.
    """
    agg = baselines.groupBy("country", "currency").agg(
        F.max(F.struct("baseline_date", "baseline_rate")).alias("b")
    )
    return agg.select("country", "currency", "b.baseline_date", "b.baseline_rate")


def attach_baseline(rates: DataFrame, baselines: DataFrame) -> DataFrame:
    """Pair every quote with every baseline of its currency, ignoring dates.

    Inner equi-join on the exact currency name; a quote dated before its baseline
    still joins, and quotes of currencies without a baseline drop. Returns
    country, currency, rate_date, rate, baseline_date, baseline_rate.
    """
    b = baselines.select("country", "currency", "baseline_date", "baseline_rate")
    return rates.select("currency", "rate_date", "rate").join(b, "currency", "inner").select(
        "country", "currency", "rate_date", "rate", "baseline_date", "baseline_rate"
    )


def relative_change(rate: Column, base: Column) -> Column:
    """``(rate - base) / base``, or 0.0 when base is numerically zero.

    The zero test is explicit because ``/`` raises under ANSI mode and
    ``try_divide`` would give NULL.
    """
    return F.when(base == 0, F.lit(0.0)).otherwise((rate - base) / base).cast("double")


def with_relative_change(paired: DataFrame) -> DataFrame:
    """country, currency, rate_date, rate and rel_change of each (quote, baseline) pair."""
    return paired.select(
        "country",
        "currency",
        "rate_date",
        "rate",
        relative_change(F.col("rate"), F.col("baseline_rate")).alias("rel_change"),
    )


def compute_relative_change(rates: DataFrame, baselines: DataFrame, start=None, end=None) -> DataFrame:
    """Relative change of every quote in [start, end] (all dates when omitted) against latest baselines.

    ``baselines`` should already be reduced by ``latest_baselines``, which makes
    the output unique on (country, currency, rate_date).
    """
    r = rates
    if start is not None or end is not None:
        r = r.where(F.col("rate_date").between(as_date(start), as_date(end)))
    return with_relative_change(attach_baseline(r, baselines))


def upsert_relative_change(target: DataFrame, batch: DataFrame, outcome_col: str | None = None) -> DataFrame:
    """Merge relative change rows on (country, currency, rate_date), comparing only the change.

    A matched row takes the batch rate and change only when the change differs,
    so a rate-only correction (as under a zero baseline) keeps the stored rate.
    """
    conform = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.RELATIVE_CHANGE.fields]
    return upsert(
        target.select(*conform),
        batch.select(*conform),
        schemas.RELATIVE_CHANGE_KEY,
        compare=["rel_change"],
        update=["rate", "rel_change"],
        outcome_col=outcome_col,
    )


def per_unit_relative_change(rates: DataFrame, fanned_first_quotes: DataFrame, start, end) -> DataFrame:
    """Relative change on the rate per single unit, so a change of nominal is not a move.

    ``fanned_first_quotes`` is ``attach_countries`` output (with nominal).
    unit_rate = rate / nominal; base_unit = baseline rate / baseline nominal.
    """
    base = fanned_first_quotes.select(
        "country", "currency", (F.col("rate") / F.col("nominal")).alias("base_unit")
    ).dropDuplicates(["country", "currency"])
    r = rates.where(F.col("rate_date").between(as_date(start), as_date(end))).select(
        "currency", "rate_date", (F.col("rate") / F.col("nominal")).alias("unit_rate")
    )
    return r.join(base, "currency", "inner").select(
        "country",
        "currency",
        "rate_date",
        "unit_rate",
        relative_change(F.col("unit_rate"), F.col("base_unit")).alias("rel_change"),
    )
