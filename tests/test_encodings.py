"""Pages in several encodings, table tags with awkward attributes, and files that lack a column."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from ratelens import schemas
from ratelens.operators import extract as X
from ratelens.plans import ingest
from ratelens.sources.inputs import decode_pages, read_crawled_pages, read_landed

META = '<meta charset="{}">'
TEXT = "<p>Курс «евро» № 5 —\n"


@pytest.mark.parametrize("body,charset,text", [
    (TEXT.encode(), "utf-8", TEXT),
    (TEXT.encode("cp1251"), "windows-1251", TEXT),
    ((META.format("utf-8") + TEXT).encode("cp1251"), "windows-1251", META.format("utf-8") + TEXT),
    (b"\xef\xbb\xbf" + (META.format("windows-1251") + TEXT).encode(), "utf-8", META.format("windows-1251") + TEXT),
    (b"\xff\xfe" + TEXT.encode("utf-16-le"), "utf-16le", TEXT),
    (b"\xfe\xff" + TEXT.encode("utf-16-be"), "utf-16be", TEXT),
    ((META.format("KOI8-R") + "Курс").encode("koi8-r"), "koi8-r", META.format("KOI8-R") + "Курс"),
    # valid as UTF-8 too, but declared otherwise
    ((META.format("cp1251") + "РџСЂ").encode("cp1251"), "windows-1251", META.format("cp1251") + "РџСЂ"),
    (('<!-- ' + META.format("koi8-r") + ' --><meta http-equiv=Content-Type content="text/html; charset=windows-1251">Курс').encode("cp1251"), "windows-1251", None),
    (('<meta name="a>b" content=x><META CHARSET = \'windows-1251\'/>Курс').encode("cp1251"), "windows-1251", None),
    ((META.format("no-such") + "x").encode(), "utf-8", None),
    (b"", "utf-8", ""),
])
def test_encoding_is_found(spark, body, charset, text):
    row = decode_pages(spark.createDataFrame([(1, bytearray(body))], "page_id bigint, content binary")).first()
    assert row.charset == charset
    assert row.html == (text if text is not None else body.decode(charset))


def test_files_in_mixed_encodings_give_the_same_rates(spark, data_dir, store_root):
    folder = f"{data_dir}/sf0.001"
    os.makedirs(f"{store_root}/pages")
    index, seen = [], set()
    for r in pq.read_table(f"{folder}/rate_pages.parquet").to_pylist():
        if r["page_id"] in seen:
            continue
        seen.add(r["page_id"])
        kind = len(seen) % 4
        try:
            body = [b"" + r["html"].encode(), r["html"].encode("cp1251"), b"\xff\xfe" + r["html"].encode("utf-16-le"), b"\xef\xbb\xbf" + r["html"].encode()][kind]
        except UnicodeEncodeError:
            body = r["html"].encode()
        with open(f"{store_root}/pages/{r['page_id']}", "wb") as f:
            f.write(body)
        index.append((str(r["page_id"]), r["page_id"], r["url"], r["status"], r["fetched_at"]))
    found = ingest.ingest_page_files(spark, f"{store_root}/pages", spark.createDataFrame(index, schemas.CRAWL_INDEX), folder)
    assert sorted(found.collect()) == sorted(ingest.ingest_rates(spark, folder).collect())


def test_many_small_page_files_share_a_task(spark, store_root):
    os.makedirs(f"{store_root}/pages")
    for i in range(300):
        with open(f"{store_root}/pages/{i}", "w") as f:
            f.write(f"<p>{i}</p>")
    index = spark.range(300).selectExpr("string(id) file_name", "id page_id", "'u' url", "200 status", "timestamp_ntz'2022-02-01 00:00:00' fetched_at")
    pages = read_crawled_pages(spark, f"{store_root}/pages", index)
    assert pages.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert {(r.page_id, r.html) for r in pages.collect()} == {(i, f"<p>{i}</p>") for i in range(300)}


def test_table_tags_are_read_by_attribute(spark):
    # made-up start tags; the second table is the fallback that a wrong reading would miss or take
    tags = [
        '<table title="a>b" class="karramba">', '<table class="karramba" title="a>b">', "<table title='x class=karramba' border=1>",
        '<table data-note=" class=karramba ">', "<TABLE CLASS=karramba>", "<table class = 'data karramba' >", "<table class=karramba-x>",
        '<table class="other" class="karramba">', "<table class class=karramba>", "<table/class=karramba>", "<table border=0 class=karramba width=5>",
        '<table data-class="karramba">', "<tablet class=karramba>", '<table a=">" b=\'>\' class="x\nkarramba">', "<table>",
    ]
    pages = [(i, f"{tag}<tr><td>a<td>b<td>c<td>{i}</table><table class=karramba><td>1<td>2<td>3<td>4</table>") for i, tag in enumerate(tags)]
    got = {r.page_id: r.cell_4 for r in X.extract_table_rows(spark.createDataFrame(pages, "page_id bigint, html string")).collect()}
    assert got == {i: bf.table_cells(html, "karramba")[2][3] for i, html in pages}
    assert [i for i in got if got[i] == str(i)] == [0, 1, 4, 5, 9, 10, 13]
    assert X.table_cells(spark.createDataFrame([(1, '<table title=">x"><td>1</table>')], "page_id bigint, html string"), None).first().text == "1"


@pytest.mark.parametrize("name,missing,row", [
    ("rate_pages", "request_id", (1, 5, "u", 200, "x", dt.datetime(2024, 1, 1))),
    ("stored_quotes", "daily_change", ("a", dt.date(2024, 1, 1), 1, 1.0, None)),
    ("compare_requests", "countries", (1, None, None, None, dt.datetime(2024, 1, 1))),
    ("fetch_requests", "end_date", (1, "7", None, None, dt.datetime(2024, 1, 1))),
])
def test_file_without_an_optional_column_fails_the_read(spark, store_root, name, missing, row):
    whole = spark.createDataFrame([row], schemas.LANDED[name])
    path = f"{store_root}/{name}.parquet"
    whole.write.parquet(path)
    assert read_landed(spark, store_root, name).count() == 1
    whole.drop(missing).write.mode("append").parquet(path)
    with pytest.raises(ValueError, match=missing):
        read_landed(spark, store_root, name)
