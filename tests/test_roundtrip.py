"""Round trip: quotes rendered as archive pages by Spark, then extracted, give the quotes back."""

import os

from pyspark.sql import functions as F

from ratelens.operators import extract as X
from ratelens.sources.inputs import LandedTables


def _decimal_comma(c, places=4):
    # digit groups separated by spaces, decimal comma: 1234.5 -> "1 234,5000"
    return F.replace(F.replace(F.format_number(c, places), F.lit(","), F.lit(" ")), F.lit("."), F.lit(","))


def _render_pages(quotes):
    """One page per (currency, year), rows in date order, cells in the archive's formats."""
    grouped = quotes.groupBy("currency_id", F.year("rate_date").alias("y")).agg(
        F.array_sort(F.collect_list(F.struct("rate_date", "nominal", "rate", "daily_change"))).alias("qs")
    )
    def row(q):
        return F.concat(
            F.lit("<tr><td>"), F.date_format(q["rate_date"], "dd.MM.yyyy"),
            F.lit("</td><td>"), q["nominal"].cast("string"),
            F.lit("</td><td><b>"), _decimal_comma(q["rate"]),
            F.lit("</b></td><td>&nbsp;"), _decimal_comma(q["daily_change"]),
            F.lit("</td></tr>"),
        )

    body = F.array_join(F.transform("qs", row), "\n")
    # the commented-out table and the decoy table before the real one are made up for the test
    html = F.concat(
        F.lit('<html><body><!-- <table class="karramba"><tr><td>old</td></tr></table> -->'),
        F.lit('<table class="karramba-x"><tr><td>decoy</td></tr></table>'),
        F.lit('<TABLE class="data karramba"><tr><th>Дата</th><th>Кол-во</th><th>Курс</th><th>Изменение</th></tr>\n'),
        body,
        F.lit("</TABLE></body></html>"),
    )
    return grouped.select(
        F.monotonically_increasing_id().alias("page_id"),
        F.lit(None).cast("long").alias("request_id"),
        F.concat(F.lit("https://example.test/archive?cur="), F.col("currency_id")).alias("url"),
        F.lit(200).alias("status"),
        html.alias("html"),
        F.lit("2024-01-01 00:00:00").cast("timestamp_ntz").alias("fetched_at"),
    )


def test_rendered_pages_extract_back_to_their_quotes(spark, data_dir):
    t = LandedTables(spark, os.path.join(data_dir, "sf0.01"))
    quotes = (
        t.stored_quotes.where(F.col("daily_change").isNotNull() & (F.col("nominal") > 0))
        .join(t.catalog, "currency")
        .select("currency_id", "currency", "rate_date", "nominal", F.round("rate", 4).alias("rate"),
                F.round("daily_change", 4).alias("daily_change"))
    )
    pages = _render_pages(quotes)
    got = X.extract_rates(pages, t.catalog).select("currency", "rate_date", "nominal", "rate", "daily_change")
    assert X.extraction_rejects(pages, t.catalog).count() == 0
    want = quotes.select("currency", "rate_date", "nominal", "rate", "daily_change")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert got.count() > 0
