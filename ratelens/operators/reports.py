"""Data-quality and monitoring reports over pages, quotes, directories and relative change.

Each report is one or two aggregations. Per-currency window steps run over the
rates table, whose rows per currency are bounded by calendar days, so no
partition grows with the landed page volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ratelens.functions.parse import url_query_param
from ratelens.operators.extract import PAGE_REASONS

EXACT_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def landing_duplicates(pages: DataFrame) -> DataFrame:
    """page_ids landed in two or more rows: copies, and whether all copies are identical.

    Identity is tested on a SHA-256 digest of each whole row (NULL-safe through
    its JSON form, times to the microsecond), computed where the row is read; only (page_id, digest)
    travels through the shuffle, never the page body.
    """
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in pages.columns]), {"timestampNTZFormat": EXACT_TIME, "timestampFormat": EXACT_TIME}), 256)
    agg = pages.select("page_id", digest.alias("_d")).groupBy("page_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("_d").alias("_lo"), F.max("_d").alias("_hi")
    )
    return agg.where("copies >= 2").select("page_id", "copies", (F.col("_lo") == F.col("_hi")).alias("identical"))


def refetch_waste(pages: DataFrame) -> DataFrame:
    """Per request: pages fetched, distinct currencies needed, the redundant rest, and failures.

    Reads only ids, urls and statuses; page bodies are pruned from the scan.
    """
    p = (
        pages.where(F.col("request_id").isNotNull())
        .select("request_id", "page_id", "status", url_query_param(F.col("url"), "cur").alias("cur"))
        .dropDuplicates(["page_id"])
    )
    agg = p.groupBy("request_id").agg(
        F.countDistinct("page_id").alias("pages"),
        F.countDistinct("cur").alias("currencies"),
        F.sum(F.when(F.col("status").isNull() | (F.col("status") != 200), 1).otherwise(0)).alias("failed"),
    )
    return agg.select(
        "request_id",
        "pages",
        "currencies",
        (F.col("pages") - F.col("currencies")).alias("redundant"),
        F.col("failed").cast("long").alias("failed"),
    )


def fetch_success_by_currency(records: DataFrame) -> DataFrame:
    """Per currency id in page urls: pages, accepted pages, refused pages by reason, and bad rows.

    ``records`` is ``rate_page_records`` output (page rows and record rows).
    """
    pages = records.where(F.col("row_no").isNull()).select("page_id", "currency_id", "reason").dropDuplicates(["page_id"])
    counts = [F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).alias("accepted")]
    counts += [F.sum(F.when(F.col("reason") == r, 1).otherwise(0)).alias(r) for r in PAGE_REASONS]
    per_page = pages.groupBy("currency_id").agg(F.count(F.lit(1)).alias("pages"), *counts)
    bad = (
        records.where(F.col("row_no").isNotNull() & F.col("reason").isNotNull())
        .select("page_id", "row_no", "currency_id")
        .dropDuplicates(["page_id", "row_no"])
        .groupBy(F.col("currency_id").alias("bad_id"))
        .agg(F.count(F.lit(1)).alias("bad_rows"))
    )
    j = per_page.join(bad, F.col("currency_id").eqNullSafe(F.col("bad_id")), "left")
    return j.select(
        "currency_id",
        F.col("pages").cast("long"),
        *[F.col(c).cast("long").alias(c) for c in ["accepted", *PAGE_REASONS]],
        F.coalesce("bad_rows", F.lit(0)).cast("long").alias("bad_rows"),
    )


def quote_revisions(quotes: DataFrame) -> DataFrame:
    """(currency, rate_date) keys shown with two or more different rates across pages.

    first_rate comes from the earliest fetch (ties: smaller page_id, then row_no),
    latest_rate is the latest_quotes value, first_seen_latest the earliest fetch
    showing that value.
    """
    key = ["currency", "rate_date"]
    pos = ["fetched_at", "page_id", "row_no"]
    per_key = quotes.groupBy(*key).agg(
        F.countDistinct("page_id").alias("pages"),
        F.countDistinct("rate").cast("int").alias("rates"),
        F.min(F.struct(*pos, "rate")).alias("_first"),
        F.max(F.struct(*pos, "rate")).alias("_last"),
    ).where("rates >= 2")
    per_value = quotes.groupBy(*key, "rate").agg(F.min("fetched_at").alias("first_seen_latest"))
    j = per_key.join(
        per_value,
        [per_key["currency"] == per_value["currency"], per_key["rate_date"] == per_value["rate_date"],
         F.col("_last.rate") == per_value["rate"]],
        "inner",
    )
    return j.select(
        per_key["currency"],
        per_key["rate_date"],
        "pages",
        "rates",
        F.col("_first.rate").alias("first_rate"),
        F.col("_last.rate").alias("latest_rate"),
        "first_seen_latest",
    )


def _by_currency_date():
    return Window.partitionBy("currency").orderBy("rate_date")


def nominal_changes(rates: DataFrame) -> DataFrame:
    """Dates where a currency's nominal differs from its previous quote's."""
    w = _by_currency_date()
    r = rates.select(
        "currency",
        "rate_date",
        F.lag("nominal").over(w).alias("old_nominal"),
        F.col("nominal").alias("new_nominal"),
        F.lag("rate").over(w).alias("old_rate"),
        F.col("rate").alias("new_rate"),
        F.row_number().over(w).alias("_rn"),
    )
    return r.where((F.col("_rn") > 1) & ~F.col("old_nominal").eqNullSafe(F.col("new_nominal"))).drop("_rn")


def currency_coverage(rates: DataFrame) -> DataFrame:
    """Per currency: first and last date, quotes, longest gap in days, zero rates."""
    w = _by_currency_date()
    gaps = rates.select(
        "currency", "rate_date", "rate", F.datediff("rate_date", F.lag("rate_date").over(w)).alias("_gap")
    )
    return gaps.groupBy("currency").agg(
        F.min("rate_date").alias("first_date"),
        F.max("rate_date").alias("last_date"),
        F.count(F.lit(1)).alias("quotes"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
        F.sum(F.when(F.col("rate") == 0, 1).otherwise(0)).cast("long").alias("zero_rates"),
    )


DAILY_CHANGE_TOLERANCE = 0.00005


def daily_change_check(rates: DataFrame, tolerance: float = DAILY_CHANGE_TOLERANCE) -> DataFrame:
    """Rows whose published day change is NULL or disagrees with rate minus the previous rate.

    expected = round(rate - prev_rate, 4); a currency's first row is never listed.
    """
    w = _by_currency_date()
    r = rates.select(
        "currency", "rate_date", "rate", "daily_change", F.lag("rate").over(w).alias("prev_rate"),
        F.row_number().over(w).alias("_rn"),
    ).where("_rn > 1")
    r = r.withColumn("expected", F.round(F.col("rate") - F.col("prev_rate"), 4))
    bad = F.col("daily_change").isNull() | (F.abs(F.col("daily_change") - F.col("expected")) > F.lit(tolerance))
    return r.where(bad).select("currency", "rate_date", "rate", "prev_rate", "daily_change", "expected")


def baseline_drift(baselines: DataFrame, rates: DataFrame) -> DataFrame:
    """Baselines whose rate no longer matches the stored quote of that currency and date."""
    q = rates.select("currency", F.col("rate_date").alias("baseline_date"), F.col("rate").alias("current_rate"))
    j = baselines.join(q, ["currency", "baseline_date"], "left")
    return j.where(F.col("current_rate").isNull() | (F.col("current_rate") != F.col("baseline_rate"))).select(
        "country", "currency", "baseline_date", "baseline_rate", "current_rate"
    )


def directory_history(directory_rows: DataFrame, current_rows: DataFrame) -> DataFrame:
    """When each (country, currency) pairing was first and last seen, on how many pages, and if current."""
    cur = current_rows.select("country", "currency").distinct().withColumn("_cur", F.lit(True))
    agg = directory_rows.groupBy("country", "currency").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.countDistinct("page_id").alias("pages"),
    )
    cond = agg["country"].eqNullSafe(cur["country"]) & agg["currency"].eqNullSafe(cur["currency"])
    j = agg.join(cur, cond, "left")
    return j.select(
        agg["country"], agg["currency"], "first_seen", "last_seen", "pages",
        F.coalesce(F.col("_cur"), F.lit(False)).alias("current"),
    )


def unmatched_currencies(catalog: DataFrame, directory_rows: DataFrame) -> DataFrame:
    """Currency names the exact catalog-directory join drops, on either side.

    side 'catalog_only' (countries 0) or 'directory_only' (countries = distinct
    directory countries using the name).
    """
    d = directory_rows.where(F.col("currency").isNotNull())
    per_name = d.groupBy("currency").agg(F.countDistinct("country").alias("countries"))
    cat_names = catalog.select("currency").distinct()
    catalog_only = cat_names.join(per_name, "currency", "left_anti").select(
        F.lit("catalog_only").alias("side"), "currency", F.lit(0).cast("long").alias("countries")
    )
    directory_only = per_name.join(cat_names, "currency", "left_anti").select(
        F.lit("directory_only").alias("side"), "currency", F.col("countries").cast("long")
    )
    return catalog_only.unionByName(directory_only)


def relative_change_extremes(rel: DataFrame) -> DataFrame:
    """Per (country, currency): largest rise and fall and the earliest date reaching each, and days."""
    day = F.unix_date("rate_date")
    agg = rel.groupBy("country", "currency").agg(
        F.max(F.struct(F.col("rel_change"), (-day).alias("d"))).alias("_hi"),
        F.min(F.struct(F.col("rel_change"), day.alias("d"))).alias("_lo"),
        F.count(F.lit(1)).alias("days"),
    )
    return agg.select(
        "country",
        "currency",
        F.col("_hi.rel_change").alias("max_change"),
        F.date_from_unix_date(-F.col("_hi.d")).alias("max_date"),
        F.col("_lo.rel_change").alias("min_change"),
        F.date_from_unix_date(F.col("_lo.d")).alias("min_date"),
        "days",
    )


def top_movers(rel: DataFrame, k: int = 10) -> DataFrame:
    """The k (country, currency) pairs whose latest change is largest in size, ranked from 1.

    Ties by country, then currency. The global ranking is a top-k per partition
    merged in one final step (``orderBy().limit()``), never a full sort.
    """
    latest = rel.groupBy("country", "currency").agg(F.max(F.struct("rate_date", "rel_change")).alias("_l")).select(
        "country", "currency", F.col("_l.rate_date").alias("rate_date"), F.col("_l.rel_change").alias("rel_change")
    )
    top = latest.orderBy(F.abs("rel_change").desc(), F.col("country").asc(), F.col("currency").asc()).limit(k)
    w = Window.orderBy(F.abs("rel_change").desc(), F.col("country").asc(), F.col("currency").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "country", "currency", "rate_date", "rel_change")


def change_quantiles(rel: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per country: exact row count n and approximate p10, p50, p90 of rel_change.

    ``percentile_approx`` keeps a bounded sketch per country (rank error about
    n / accuracy) and merges sketches across tasks, so no country's values are
    gathered in one place.
    """
    q = F.percentile_approx("rel_change", [0.1, 0.5, 0.9], accuracy)
    agg = rel.groupBy("country").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "country", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")
    )


def quote_keys(quotes: DataFrame, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Per currency: distinct quote dates across all pages, and the exact row count.

    By default the distinct count is exact: (currency, rate_date) pairs are
    bounded by the calendar, so the partial aggregation below ships at most one
    row per pair and task, which is cheaper than a sketch and never off. With
    ``exact=False`` a HyperLogLog sketch (relative standard deviation ``rsd``)
    is merged across tasks instead, for key spaces without such a bound.
    """
    if not exact:
        return quotes.groupBy("currency").agg(
            F.approx_count_distinct("rate_date", rsd).alias("quote_days"), F.count(F.lit(1)).alias("rows")
        )
    per_day = quotes.groupBy("currency", "rate_date").agg(F.count(F.lit(1)).alias("_rows"))
    return per_day.groupBy("currency").agg(
        F.count(F.lit(1)).alias("quote_days"), F.sum("_rows").cast("long").alias("rows")
    )


def monthly_rates(rates: DataFrame) -> DataFrame:
    """Per currency and calendar month: open, high, low and close of the rate per unit, and quotes.

    The rate per unit is rate / nominal, so a change of the quoted nominal does
    not show as a jump. Open and close are the first and last quote days of the
    month. One aggregate per (currency, month), combined map-side.
    """
    unit = (F.col("rate") / F.col("nominal")).alias("unit_rate")
    r = rates.where(F.col("nominal") > 0).select("currency", F.trunc("rate_date", "month").alias("month"), "rate_date", unit)
    agg = r.groupBy("currency", "month").agg(
        F.min(F.struct("rate_date", "unit_rate")).alias("_open"),
        F.max(F.struct("rate_date", "unit_rate")).alias("_close"),
        F.max("unit_rate").alias("high"),
        F.min("unit_rate").alias("low"),
        F.count(F.lit(1)).alias("quotes"),
    )
    return agg.select(
        "currency", "month", F.col("_open.unit_rate").alias("open"), "high", "low",
        F.col("_close.unit_rate").alias("close"), "quotes",
    )


def rejects_by_day(records: DataFrame) -> DataFrame:
    """Per fetch day and refusal reason: how many pages and how many records extraction refused.

    ``records`` is ``rate_page_records`` output. Page-level reasons count pages,
    record-level reasons count records; pages landed twice count once.
    """
    refused = records.where(F.col("reason").isNotNull()).select(
        F.to_date("fetched_at").alias("fetch_day"), "reason", "page_id", "row_no"
    ).dropDuplicates(["page_id", "row_no"])
    agg = refused.groupBy("fetch_day", "reason").agg(
        F.countDistinct("page_id").alias("pages"),
        F.sum(F.when(F.col("row_no").isNotNull(), 1).otherwise(0)).cast("long").alias("records"),
    )
    return agg.select("fetch_day", "reason", "pages", "records")


def daily_rates(rates: DataFrame) -> DataFrame:
    """One row per currency and calendar day with the latest quote on or before that day.

    A quote is in force until the day before the currency's next one; the last
    quote only on its own day.
    """
    following = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    until = F.coalesce(F.date_sub(following, 1), F.col("rate_date"))
    days = F.explode(F.sequence("rate_date", "until")).alias("day")
    return rates.withColumn("until", until).select("currency", days, F.col("rate_date").alias("quote_date"), "nominal", "rate")
