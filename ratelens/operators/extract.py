"""Extraction of landed HTML pages into typed rows, with a reject for everything refused.

All steps are narrow (one page per row, native expressions): the catalog lookup
is a hash join against a small dimension, so pages are never shuffled. Where pages
may be landed twice, removing the copies shuffles the small extracted records;
``distinct=True`` says that each page_id occurs once, and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions.html import clean_text, cut_records, with_table_cells
from ratelens.functions.parse import parse_date, parse_decimal, parse_integer, url_query_param
from ratelens.operators.joins import small_dimension

ARCHIVE_CLASS = "karramba"
RATE_COLUMNS = 4  # date, nominal, rate, change
DIRECTORY_COLUMNS = 4  # country, currency, alphabetic code, numeric code

# Page-level reasons, in the order they are checked, then record-level reasons.
PAGE_REASONS = ["status", "unknown_currency", "no_table", "nested_table", "ragged"]
RECORD_REASONS = ["bad_date", "bad_number"]


def extract_table_rows(pages: DataFrame, n_cols: int = RATE_COLUMNS, css_class: str | None = ARCHIVE_CLASS,
                       distinct: bool = False) -> DataFrame:
    """Cut each page's first matching table into records of n_cols cleaned cell texts.

    Pages without the table, with a nested table, or whose cell count is not a
    multiple of n_cols give no rows. Returns ``page_id, row_no, cell_1..cell_n``;
    an empty cell is the empty string. Pages landed twice count once.
    """
    t = with_table_cells(pages.select("page_id", "html"), css_class=css_class)
    ok = F.col("t_found") & ~F.col("t_nested") & ((F.size("t_cells") % n_cols) == 0)
    rows = t.where(ok).select("page_id", F.inline(cut_records(F.col("t_cells"), n_cols)))
    cells = [f"cell_{k + 1}" for k in range(n_cols)]
    rows = rows.select("page_id", "row_no", *[clean_text(F.col(c)).alias(c) for c in cells])
    return rows if distinct else rows.dropDuplicates(["page_id", "row_no"])


def table_cells(pages: DataFrame, css_class: str | None = ARCHIVE_CLASS, distinct: bool = False) -> DataFrame:
    """Every ``<td>`` of each page's matching table, ragged and nested tables included.

    One row per cell: ``page_id, cell_no`` (from 1, document order) and its cleaned
    ``text``. A nested table's cells are part of the enclosing cell's text.
    """
    t = with_table_cells(pages.select("page_id", "html"), css_class=css_class)
    cells = t.where("t_found").select("page_id", F.posexplode("t_cells").alias("pos", "raw"))
    cells = cells.select("page_id", (F.col("pos") + 1).cast("int").alias("cell_no"), clean_text(F.col("raw")).alias("text"))
    return cells if distinct else cells.dropDuplicates(["page_id", "cell_no"])


def _page_records(t: DataFrame, page_reason, n_cols: int) -> DataFrame:
    """Explode each page into one page row (``row_no`` NULL) followed by its records.

    The page row carries the page's refusal reason (NULL when accepted); only an
    accepted page contributes records.
    """
    records = cut_records(F.col("t_cells"), n_cols)
    page_row = F.array(
        F.struct(
            F.lit(None).cast("int").alias("row_no"),
            *[F.lit(None).cast("string").alias(f"cell_{k + 1}") for k in range(n_cols)],
        )
    )
    return t.withColumn("page_reason", page_reason).withColumn(
        "items",
        F.concat(page_row, F.when(F.col("page_reason").isNull(), records).otherwise(F.slice(page_row, 1, 0))),
    )


def rate_page_records(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every record of every rate page, typed, with a ``reason`` when it is refused.

    A page is accepted when its status is 200, the ``cur`` parameter of its url
    (trimmed) is a catalog id, and it has an archive table (the first ``<table>``
    with class ``karramba``) that holds no nested table and a multiple of four
    cells. Every page gives one page row (``row_no`` NULL) whose reason is NULL
    when accepted, else the first of ``status, unknown_currency, no_table,
    nested_table, ragged``. Records of an accepted page follow, refused as
    ``bad_date`` or else ``bad_number`` (nominal not a positive integer, or rate
    or change not a number).

    Pages landed twice are not de-duplicated here; see ``extract_rates``.
    """
    cat = small_dimension(catalog.select("currency_id", "currency"))
    p = pages.select(
        "page_id", "request_id", "status", "fetched_at", "html",
        url_query_param(F.col("url"), "cur").alias("currency_id"),
    ).join(cat, "currency_id", "left")
    t = with_table_cells(p, css_class=ARCHIVE_CLASS)
    page_reason = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), "status")
        .when(F.col("currency").isNull(), "unknown_currency")
        .when(~F.col("t_found"), "no_table")
        .when(F.col("t_nested"), "nested_table")
        .when((F.size("t_cells") % RATE_COLUMNS) != 0, "ragged")
    )
    r = _page_records(t, page_reason, RATE_COLUMNS).select(
        "page_id", "request_id", "fetched_at", "currency_id", "currency", "page_reason", F.inline("items")
    )
    texts = r.select(
        "page_id", "request_id", "row_no", "fetched_at", "currency_id", "currency", "page_reason",
        *[clean_text(F.col(f"cell_{k}")).alias(f"cell_{k}") for k in range(1, RATE_COLUMNS + 1)],
    )
    typed = texts.select(
        "page_id",
        "request_id",
        "row_no",
        "fetched_at",
        "currency_id",
        "currency",
        parse_date(F.col("cell_1")).alias("rate_date"),
        parse_integer(F.col("cell_2")).alias("nominal"),
        parse_decimal(F.col("cell_3")).alias("rate"),
        parse_decimal(F.col("cell_4")).alias("daily_change"),
        "page_reason",
    )
    bad_number = (
        F.col("nominal").isNull() | (F.col("nominal") <= 0) | F.col("rate").isNull() | F.col("daily_change").isNull()
    )
    reason = (
        F.when(F.col("row_no").isNull(), F.col("page_reason"))
        .when(F.col("rate_date").isNull(), "bad_date")
        .when(bad_number, "bad_number")
    )
    return typed.withColumn("reason", reason).drop("page_reason")


EXTRACTED_RATE_COLUMNS = ["page_id", "row_no", "fetched_at", "currency", "rate_date", "nominal", "rate", "daily_change"]


def accepted_rates(records: DataFrame) -> DataFrame:
    """Accepted quote rows of ``rate_page_records``; pages landed twice still appear twice."""
    return records.where(F.col("row_no").isNotNull() & F.col("reason").isNull())


def page_outcomes(records: DataFrame) -> DataFrame:
    """The page rows of a ``*_page_records`` frame, one per page_id; reason NULL when accepted."""
    return records.where(F.col("row_no").isNull()).drop("row_no").dropDuplicates(["page_id"])


class RejectedInput(ValueError):
    """Raised in strict mode when extraction refuses a page or record."""


def require_no_rejects(records: DataFrame) -> None:
    """Raise ``RejectedInput`` with counts by reason if any page or record was refused."""
    refused = records.where(F.col("reason").isNotNull())
    if not refused.isEmpty():
        counts = {r["reason"]: r["n"] for r in refused.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
        raise RejectedInput(f"extraction refused input: {counts}")


def extract_rates(pages: DataFrame, catalog: DataFrame, strict: bool = False) -> DataFrame:
    """Typed quote rows of every accepted rate page, one per (page_id, row_no).

    Columns: page_id, row_no, fetched_at, currency, rate_date, nominal, rate,
    daily_change. ``row_no`` is the record's position on the page from 1, counted
    before refused records are dropped. Refused input goes to the rejects
    (``extraction_rejects``); with ``strict=True`` any refusal raises instead.
    """
    records = rate_page_records(pages, catalog)
    if strict:
        require_no_rejects(records)
    rows = accepted_rates(records).select(*EXTRACTED_RATE_COLUMNS)
    return rows.dropDuplicates(["page_id", "row_no"])


def rejects_of(records: DataFrame) -> DataFrame:
    """The quarantine rows of a ``*_page_records`` frame: page_id, row_no, reason."""
    return records.where(F.col("reason").isNotNull()).select("page_id", "row_no", "reason").dropDuplicates(
        ["page_id", "row_no"]
    )


def extraction_rejects(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every rate page or record that ``extract_rates`` refuses, with one reason each."""
    return rejects_of(rate_page_records(pages, catalog))


def _null_if_empty(c):
    return F.when(c != "", c)


def directory_page_records(pages: DataFrame) -> DataFrame:
    """Every record of every directory page, with a ``reason`` when its page is refused.

    The directory is the page's first ``<table>`` (any class). A page is refused
    for ``status`` (not 200), ``no_table``, ``nested_table`` or ``ragged`` (cells
    not a multiple of four). Cells empty after cleaning become NULL; the numeric
    code is the integer of an all-digit cell (``036`` gives 36), else NULL.
    """
    t = with_table_cells(pages.select("page_id", "status", "fetched_at", "html"), css_class=None)
    page_reason = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), "status")
        .when(~F.col("t_found"), "no_table")
        .when(F.col("t_nested"), "nested_table")
        .when((F.size("t_cells") % DIRECTORY_COLUMNS) != 0, "ragged")
    )
    r = _page_records(t, page_reason, DIRECTORY_COLUMNS).select(
        "page_id", "fetched_at", "page_reason", F.inline("items")
    )
    r = r.select(
        "page_id", "row_no", "fetched_at", "page_reason",
        *[clean_text(F.col(f"cell_{k}")).alias(f"cell_{k}") for k in range(1, DIRECTORY_COLUMNS + 1)],
    )
    return r.select(
        "page_id",
        "row_no",
        "fetched_at",
        _null_if_empty(F.col("cell_1")).alias("country"),
        _null_if_empty(F.col("cell_2")).alias("currency"),
        _null_if_empty(F.col("cell_3")).alias("alpha_code"),
        parse_integer(F.col("cell_4")).alias("numeric_code"),
        F.col("page_reason").alias("reason"),
    )


DIRECTORY_ROW_COLUMNS = ["page_id", "row_no", "fetched_at", "country", "currency", "alpha_code", "numeric_code"]


def extract_directory(pages: DataFrame) -> DataFrame:
    """Country, currency and code rows of every accepted directory page.

    Every record is kept, several per multi-currency country and repeats on one
    page included; one row per (page_id, row_no).
    """
    rows = directory_page_records(pages).where(F.col("row_no").isNotNull() & F.col("reason").isNull())
    rows = rows.select(*DIRECTORY_ROW_COLUMNS)
    return rows.dropDuplicates(["page_id", "row_no"])


def current_directory_rows(records: DataFrame) -> DataFrame:
    """All rows of the latest accepted directory page (greatest fetched_at, then page_id).

    ``records`` are those of ``directory_page_records``: the page is chosen from
    its page rows, so a latest page with an empty table gives no rows. Rows of
    older pages are not used, even for countries missing from the latest one.
    """
    accepted = records.where(F.col("reason").isNull())
    latest = accepted.where(F.col("row_no").isNull()).agg(F.max(F.struct("fetched_at", "page_id")).alias("m")).select(
        F.col("m.page_id").alias("page_id")
    )
    rows = accepted.where(F.col("row_no").isNotNull()).select(*DIRECTORY_ROW_COLUMNS).dropDuplicates(["page_id", "row_no"])
    # a single-row key: the join is a broadcast of one row
    return rows.join(F.broadcast(latest), "page_id", "left_semi")
