"""Form requests: validation, window repair, and the archive urls to fetch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions.html import trim_unicode
from ratelens.functions.windows import (
    ARCHIVE_URL_TEMPLATE,
    MAX_SPAN_YEARS,
    archive_url,
    as_date,
    clamp_window,
    shift_years,
)
from ratelens.operators.joins import small_dimension

FETCH_REASONS = ["null_date", "unknown_currency", "start_after_end", "over_two_years"]
COMPARE_REASONS = ["no_countries", "start_after_end", "unknown_country"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; rows landed twice are identical copies."""
    return requests.dropDuplicates(["request_id"])


def validate_fetch_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Single-currency requests with the first reason each cannot be served as sent.

    Reasons, in order: ``null_date`` (a NULL start or end), ``unknown_currency``
    (trimmed id in no catalog row), ``start_after_end``, ``over_two_years`` (end
    later than start moved two years forward); NULL when valid. Returns
    request_id, currency_id (trimmed), start_date, end_date, reason.
    """
    r = distinct_requests(requests).select(
        "request_id", trim_unicode(F.col("currency_id")).alias("currency_id"), "start_date", "end_date"
    )
    known = small_dimension(catalog.select("currency_id").distinct()).withColumn("_known", F.lit(True))
    r = r.join(known, "currency_id", "left")
    reason = (
        F.when(F.col("start_date").isNull() | F.col("end_date").isNull(), "null_date")
        .when(F.col("_known").isNull(), "unknown_currency")
        .when(F.col("start_date") > F.col("end_date"), "start_after_end")
        .when(F.col("end_date") > shift_years(F.col("start_date"), MAX_SPAN_YEARS), "over_two_years")
    )
    return r.select("request_id", "currency_id", "start_date", "end_date", reason.alias("reason"))


def clamp_windows(requests: DataFrame, keeps: Sequence[str] = ("start", "end")) -> DataFrame:
    """Each distinct request's window repaired as the forms do, once per ``keep`` mode.

    Returns request_id, keep, start_date, end_date.
    """
    r = distinct_requests(requests).select("request_id", "start_date", "end_date")
    out = None
    for keep in keeps:
        s, e = clamp_window(F.col("start_date"), F.col("end_date"), keep)
        part = r.select("request_id", F.lit(keep).alias("keep"), s.alias("start_date"), e.alias("end_date"))
        out = part if out is None else out.unionByName(part)
    return out


def request_fetch_plan(validated: DataFrame) -> DataFrame:
    """Archive urls of servable requests, windows repaired keeping the start.

    Servable: reason NULL, ``start_after_end`` or ``over_two_years`` (both are
    repaired). Returns request_id, currency_id, start_date, end_date, url.
    """
    ok = validated.where(F.col("reason").isNull() | F.col("reason").isin("start_after_end", "over_two_years"))
    s, e = clamp_window(F.col("start_date"), F.col("end_date"), "start")
    fixed = ok.select("request_id", "currency_id", s.alias("start_date"), e.alias("end_date"))
    return fixed.withColumn("url", archive_url(F.col("currency_id"), F.col("start_date"), F.col("end_date")))


def plan_requests(
    catalog: DataFrame, windows: Sequence[tuple[str, object, object]], url_template: str = ARCHIVE_URL_TEMPLATE
) -> DataFrame:
    """One archive url per catalog currency and named window ``(name, start, end)``.

    The windows are a short fixed list, so each catalog row is expanded by a
    generator rather than joined. Returns currency_id, currency, window,
    start_date, end_date, url.
    """
    w = F.array(
        *[
            F.struct(F.lit(name).alias("window"), as_date(start).alias("start_date"), as_date(end).alias("end_date"))
            for name, start, end in windows
        ]
    )
    out = catalog.select("currency_id", "currency", F.inline(w))
    return out.withColumn("url", archive_url(F.col("currency_id"), F.col("start_date"), F.col("end_date"), url_template))


def validate_compare_requests(requests: DataFrame, directory_rows: DataFrame) -> DataFrame:
    """Comparison requests with listed and known country counts and the first failing reason.

    listed = distinct list elements; known = those equal exactly to a directory
    country. Reasons, in order: ``no_countries`` (NULL or empty list),
    ``start_after_end``, ``unknown_country`` (listed > known); else NULL.
    """
    base = requests.select(
        "request_id", "start_date", "end_date", F.array_distinct("countries").alias("_listed")
    )
    names = directory_rows.where(F.col("country").isNotNull()).select("country").distinct()
    exploded = base.select("request_id", F.explode("_listed").alias("country"))
    known = exploded.join(names, "country", "left_semi").groupBy("request_id").agg(F.count(F.lit(1)).alias("known"))
    j = base.join(known, "request_id", "left")
    listed = F.when(F.col("_listed").isNull(), F.lit(0)).otherwise(F.size("_listed"))
    known_c = F.coalesce(F.col("known"), F.lit(0))
    reason = (
        F.when(listed == 0, "no_countries")
        .when(F.col("start_date") > F.col("end_date"), "start_after_end")
        .when(listed > known_c, "unknown_country")
    )
    return j.select(
        "request_id", listed.cast("int").alias("listed"), known_c.cast("int").alias("known"), reason.alias("reason")
    )
