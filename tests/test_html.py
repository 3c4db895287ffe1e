"""Cell cutting and parsing on small made-up pages with the odd shapes real pages show."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratelens.functions.html import clean_text, with_table_cells
from ratelens.functions.parse import parse_date, parse_decimal, parse_integer, url_query_param

PAGES = {
    "plain": '<table class="karramba"><tr><th>h</th></tr><tr><td>1</td><td>2</td></tr></table>',
    "decoy_first": '<table class="karramba-x"><tr><td>x</td></tr></table><table class="a karramba b"><tr><td>y</td></tr></table>',
    "commented": '<!-- <table class="karramba"><tr><td>old</td></tr></table> --><table class=karramba><tr><td>new</td></tr></table>',
    "upper": '<TABLE CLASS="karramba"><TR><TD class="c"> A </TD><TD>B</TD></TR></TABLE>',
    "nested": '<table class="karramba"><tr><td>1<table class="tip"><tr><td>*</td></tr></table></td><td>2</td></tr></table>',
    "unclosed_cells": '<table class="karramba"><tr><td>1<td>2<tr><td>3</table>',
    "unclosed_table": '<table class="karramba"><tr><td>1</td><td>2</td>',
    "header_only": '<table class="karramba"><tr><th>a</th><th>b</th></tr></table>',
    "missing": "<p>no table here</p>",
    "script": '<script>var t = "<table class=\\"karramba\\"><td>js</td></table>";</script><table class="karramba"><td>real</td></table>',
    "entities": '<table class="karramba"><td>&nbsp;a&amp;b&lt;c&gt;&#1044;&#x414;&amp;lt;&nbsp;</td></table>',
}

WANT = {
    "plain": (True, False, ["1", "2"]),
    "decoy_first": (True, False, ["y"]),
    "commented": (True, False, ["new"]),
    "upper": (True, False, ["A", "B"]),
    "nested": (True, True, ["1*", "2"]),
    "unclosed_cells": (True, False, ["1", "2", "3"]),
    "unclosed_table": (True, False, ["1", "2"]),
    "header_only": (True, False, []),
    "missing": (False, False, []),
    "script": (True, False, ["real"]),
    "entities": (True, False, ["a&b<c>ДД&lt;"]),
}


def test_table_cells_on_odd_pages(spark):
    df = spark.createDataFrame(list(PAGES.items()), "name string, html string")
    t = with_table_cells(df, css_class="karramba")
    got = {
        r.name: (r.t_found, r.t_nested, r.cells)
        for r in t.select("name", "t_found", "t_nested", F.transform("t_cells", clean_text).alias("cells")).collect()
    }
    assert got == WANT


def test_directory_table_is_the_first_table_of_any_class(spark):
    df = spark.createDataFrame([("<table id=d><td>x</td></table><table class=k><td>y</td></table>",)], "html string")
    r = with_table_cells(df, css_class=None).select(F.transform("t_cells", clean_text)).first()[0]
    assert r == ["x"]


def test_characters_outside_the_basic_plane_do_not_shift_the_end_of_the_table(spark):
    df = spark.createDataFrame([("<table><td>😀😀<td>2</table><p>after</p>",)], "html string")
    r = with_table_cells(df).select(F.transform("t_cells", clean_text)).first()[0]
    assert r == ["😀😀", "2"]


@pytest.mark.parametrize(
    "text, want",
    [("1.2.2022", dt.date(2022, 2, 1)), ("01.02.2022", dt.date(2022, 2, 1)), ("31.02.2019", None),
     ("29.02.2024", dt.date(2024, 2, 29)), ("", None), ("01.02.2022x", None), ("1.2.22", None), (None, None)],
)
def test_parse_date(spark, text, want):
    assert spark.createDataFrame([(text,)], "t string").select(parse_date(F.col("t"))).first()[0] == want


@pytest.mark.parametrize(
    "text, want",
    [("1 234,5", 1234.5), ("1 234,5000", 1234.5), ("+0,5000", 0.5), ("-0,0711", -0.0711), ("12.5", 12.5),
     ("0,0000", 0.0), ("n/a", None), ("NaN", None), ("", None), ("1,2,3", None), ("12 34,5", None), ("1  234", None)],
)
def test_parse_decimal(spark, text, want):
    assert spark.createDataFrame([(text,)], "t string").select(parse_decimal(F.col("t"))).first()[0] == want


@pytest.mark.parametrize(
    "text, want",
    [("036", 36), ("0010", 10), ("100000", 100000), ("2147483648", None), ("-1", None), ("1 0", None), ("1.0", None), ("", None)],
)
def test_parse_integer(spark, text, want):
    assert spark.createDataFrame([(text,)], "t string").select(parse_integer(F.col("t"))).first()[0] == want


def test_url_currency_id(spark):
    urls = [
        ("https://h/a?src=1&cur=%s&bd=01#archive" % "61022",),
        ("https://h/a?cur= 61022 &utm_src=m1#archive",),
        ("https://h/a?src=1#archive",),
    ]
    got = [r[0] for r in spark.createDataFrame(urls, "u string").select(url_query_param(F.col("u"), "cur")).collect()]
    assert got == ["61022", "61022", None]


def test_strict_extraction_raises_on_refused_input(spark):
    from ratelens import schemas
    from ratelens.operators import extract as X

    catalog = spark.createDataFrame([("1", "Made-up currency")], schemas.CATALOG)
    good = '<table class="karramba"><td>01.02.2022</td><td>1</td><td>1,5</td><td>0,0</td></table>'
    bad = '<table class="karramba"><td>31.02.2022</td><td>1</td><td>1,5</td><td>0,0</td></table>'
    rows = [(1, None, "https://h/a?cur=1", 200, good, dt.datetime(2022, 2, 2)),
            (2, None, "https://h/a?cur=1", 200, bad, dt.datetime(2022, 2, 2))]
    pages = spark.createDataFrame(rows, schemas.RATE_PAGES)
    assert X.extract_rates(pages.where("page_id = 1"), catalog, strict=True).count() == 1
    with pytest.raises(X.RejectedInput, match="bad_date"):
        X.extract_rates(pages, catalog, strict=True)


def test_raw_page_files_source(spark, store_root):
    import os

    from ratelens.operators import extract as X
    from ratelens.sources.inputs import read_page_files

    # two made-up page files: one archive table, one page without a table
    folder = os.path.join(store_root, "pages")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.html"), "w", encoding="utf-8") as f:
        f.write('<table class="karramba"><tr><td>01.02.2022</td><td>1</td><td>80,5</td><td>+0,5</td></tr></table>')
    with open(os.path.join(folder, "b.html"), "w", encoding="utf-8") as f:
        f.write("<p>Подтвердите, что вы не робот.</p>")
    pages = read_page_files(spark, folder)
    assert pages.count() == 2
    rows = X.extract_table_rows(pages).collect()
    assert [(r.cell_1, r.cell_2, r.cell_3, r.cell_4) for r in rows] == [("01.02.2022", "1", "80,5", "+0,5")]
