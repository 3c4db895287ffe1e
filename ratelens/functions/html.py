"""Column expressions that cut an HTML table into cleaned cell texts.

Everything here is a native Spark expression (regular expressions and
higher-order array functions), so extraction runs inside whole-stage codegen,
one page per row, with no Python in the plan and no shuffle.

How a table is found and cut:

1. Comments, scripts and styles are removed, so a commented-out table never counts.
2. The first ``<table>`` start tag (whose class list holds ``css_class`` as a whole
   word, when a class is asked for) opens the table; the rest of the page follows it.
3. Table start and end tags after it are walked with a depth counter, so the
   table ends at its own ``</table>`` even when another table is nested inside.
   A nested table's tags are dropped and its text stays in the enclosing cell.
4. Every ``<td>`` of the table is a cell. A cell ends at its ``</td>``, or where
   the next cell, header cell or row starts, as an HTML parser closes it.
5. Each cell loses its tags, has entities decoded and Unicode white space trimmed
   (``clean_text``), after the cells have become rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space for trimming: the Unicode White_Space characters (tab to carriage
# return, space, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F,
# U+205F, U+3000) plus the four ASCII separators U+001C-U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Markup that is never part of the document's tables.
NON_CONTENT_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|$)"
    r"|script\b[^>]*>.*?(?:</script\s*>|$)"
    r"|style\b[^>]*>.*?(?:</style\s*>|$))"
)
# The rest of a tag after its name; a quoted attribute value may hold a ">".
TAG_REST = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+>"""
TABLE_START = r"<(?i:table)(?=[\s/>])"
# Attributes up to the first one named class; white space and slashes stand between them.
OTHER_ATTRIBUTES = (
    r"""(?:[\s/]++(?:(?!(?i:class)[\s/>=])[^\s/>][^\s/>=]*+"""
    r"""(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+)?+)?+)?+)*+"""
)
# Any tag: a start, end, declaration or processing tag.
TAG_PATTERN = r"(?s)<[/!?]?[A-Za-z]" + TAG_REST
TABLE_TAG_PATTERN = r"(?i)</?table\b" + TAG_REST
TABLE_TAG_KIND_PATTERN = r"(?i)<(/?)table\b" + TAG_REST
# A cell's content runs to the first cell, header, row or row-group boundary. Only a "<" can start
# one, so the text between them is taken in one go.
CELL_PATTERN = r"(?i)<td\b" + TAG_REST + r"([^<]*+(?:<(?!/?t(?:d|h|r|body|head|foot)\b)[^<]*+)*+)"
ENTITY_PATTERN = r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|nbsp|lt|gt|quot|apos|amp);"

# Named entities decoded in cell text; &amp; comes last so that "&amp;lt;" stays
# the literal text "&lt;".
NAMED_ENTITIES = [
    ("&nbsp;", "\u00a0"),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&apos;", "'"),
    ("&amp;", "&"),
]


def table_start_pattern(css_class: str | None) -> str:
    """Regex of a ``<table>`` start tag, optionally one whose class list holds css_class.

    The tag is read attribute by attribute, so neither a ``>`` in a quoted value nor
    a ``class=`` inside one is mistaken for markup. Of several class attributes the first counts.
    """
    if css_class is None:
        return TABLE_START + TAG_REST
    q = r"\Q" + css_class + r"\E"
    return (
        TABLE_START + OTHER_ATTRIBUTES + r"(?i:class)\s*+=\s*+(?:"
        rf"\"(?:[^\"]*\s)?{q}(?:\s[^\"]*)?\""
        rf"|'(?:[^']*\s)?{q}(?:\s[^']*)?'"
        rf"|{q}(?=[\s>])"
        r")" + TAG_REST
    )


def trim_unicode(c: Column) -> Column:
    """Strip leading and trailing Unicode white space (NBSP and tabs included)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def _entity_to_char(entity: Column) -> Column:
    """The character an entity stands for; U+FFFD for a number that is no character."""
    digits = F.regexp_extract(entity, r"&#[xX]?0*([0-9a-fA-F]*);", 1)
    is_hex = F.lower(entity).startswith("&#x")
    # seven digits reach beyond the last code point in either base; longer numbers are cut before they overflow
    short = F.concat(F.lit("0"), F.substring(digits, 1, 7))
    code = F.when(is_hex, F.conv(short, 16, 10)).otherwise(F.conv(short, 10, 10)).cast("long")
    valid = (F.length(digits) <= 7) & (code > 0) & (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    char = F.decode(F.unhex(F.lpad(F.hex(F.when(valid, code).otherwise(0xFFFD)), 8, "0")), "UTF-32")
    for name, named in reversed(NAMED_ENTITIES):
        char = F.when(entity == name, F.lit(named)).otherwise(char)
    return char


def decode_entities(c: Column) -> Column:
    """Decode the common named entities and every numeric character reference, each once."""
    named = c
    for entity, char in NAMED_ENTITIES:
        named = F.replace(named, F.lit(entity), F.lit(char))
    # a decoded "&#38;" must not start another entity, so texts with numbers are decoded in one pass
    parts = F.split(c, ENTITY_PATTERN, -1)
    chars = F.transform(F.regexp_extract_all(c, F.lit(ENTITY_PATTERN), 0), _entity_to_char)
    joined = F.array_join(F.zip_with(parts, chars, lambda p, ch: F.concat(p, F.coalesce(ch, F.lit("")))), "")
    return F.when(c.contains("&#"), joined).otherwise(named)


def clean_text(c: Column) -> Column:
    """Cell text as a reader sees it: tags removed, entities decoded, ends trimmed.

    Most cells hold neither markup nor entities, so both steps are skipped
    unless a ``<`` or ``&`` is present.
    """
    untagged = F.when(c.contains("<"), F.regexp_replace(c, TAG_PATTERN, "")).otherwise(c)
    decoded = F.when(untagged.contains("&"), decode_entities(untagged)).otherwise(untagged)
    return trim_unicode(decoded)


def computed_once(df: DataFrame, keep: list[str], computed: dict[str, Column]) -> DataFrame:
    """Select ``keep`` plus ``computed`` columns, evaluating each computed column once per row.

    Catalyst may inline a column's expression into every place that uses it,
    including the body of an array lambda, where it would then run once per
    array element. Producing the columns through a one-row ``inline`` generator
    stops that: later steps read the stored value instead of re-running, for
    example, a whole page's HTML parsing for each record of the page.
    """
    packed = F.array(F.struct(*[c.alias(n) for n, c in computed.items()]))
    return df.select(*keep, F.inline(packed))


def with_table_cells(
    df: DataFrame,
    html_col: str = "html",
    css_class: str | None = None,
    prefix: str = "t_",
) -> DataFrame:
    """Add ``{prefix}found``, ``{prefix}nested`` and ``{prefix}cells`` for each page.

    ``found`` tells whether the page has the table at all, ``nested`` whether a
    table sits inside it, and ``cells`` holds the raw content of every ``<td>``
    in document order (header cells are not included), to be passed through
    ``clean_text`` once cells are rows: plain projections are compiled by
    whole-stage codegen, array lambdas are not. Pages without the table get
    ``found = false`` and an empty cell list.
    """
    start = table_start_pattern(css_class)
    body, pieces, kinds, depths, end, n_inner = (prefix + s for s in ("body", "pieces", "kinds", "depths", "end", "n"))
    cols = df.columns
    # the text before the table's start tag and the text after it; a page without the table stays in one piece
    out = df.withColumn(prefix + "split", F.split(F.regexp_replace(F.col(html_col), NON_CONTENT_PATTERN, ""), start, 2))
    out = out.withColumn(prefix + "found", F.size(prefix + "split") == 2).withColumn(
        body, F.coalesce(F.get(prefix + "split", F.lit(1)), F.lit(""))
    )
    # Fast path, nearly every page: the next table tag, if any, is an end tag, so
    # the table is the text up to that tag and nothing is nested.
    out = out.withColumn(prefix + "cut", F.split(F.col(body), r"(?i)<(?=/?table\b)", 2))
    simple = F.coalesce(F.get(F.col(prefix + "cut"), F.lit(1)).startswith("/"), F.lit(True))
    flat = F.get(F.col(prefix + "cut"), F.lit(0))
    # Otherwise walk the table start and end tags with a depth counter: the
    # depth of each piece between table tags is 0 inside the table itself, > 0
    # in a nested table, and -1 once the table's own end tag has passed.
    pieces_c = F.split(F.col(body), TABLE_TAG_PATTERN, -1)
    kinds_c = F.regexp_extract_all(F.col(body), F.lit(TABLE_TAG_KIND_PATTERN), 1)
    out = out.withColumn("_simple", simple).withColumn(
        pieces, F.when(~F.col("_simple"), pieces_c)
    ).withColumn(kinds, F.when(~F.col("_simple"), kinds_c))
    out = out.withColumn(
        depths,
        F.aggregate(
            F.col(kinds),
            F.array(F.lit(0)),
            lambda acc, k: F.concat(acc, F.array(F.element_at(acc, -1) + F.when(k == "/", -1).otherwise(1))),
        ),
    )
    out = out.withColumn(end, F.array_position(F.col(depths), -1)).withColumn(
        n_inner, F.when(F.col(end) == 0, F.size(F.col(pieces))).otherwise(F.col(end) - 1).cast("int")
    )
    inner_depths = F.slice(F.col(depths), 1, F.col(n_inner))
    walked = F.array_join(
        F.zip_with(
            F.slice(F.col(pieces), 1, F.col(n_inner)),
            inner_depths,
            lambda p, d: F.when(d == 0, p).otherwise(F.regexp_replace(p, TAG_PATTERN, "")),
        ),
        "",
    )
    content = F.when(F.col("_simple"), flat).otherwise(walked)
    nested = ~F.col("_simple") & F.exists(inner_depths, lambda d: d > 0)
    return computed_once(
        out,
        cols,
        {
            prefix + "found": F.col(prefix + "found"),
            prefix + "nested": F.col(prefix + "found") & F.coalesce(nested, F.lit(False)),
            prefix + "cells": F.when(
                F.col(prefix + "found"), F.regexp_extract_all(content, F.lit(CELL_PATTERN), 1)
            ).otherwise(F.array().cast("array<string>")),
        },
    )


def cut_records(cells: Column, n_cols: int) -> Column:
    """Cut a cell list into consecutive records of n_cols cells.

    Returns an array of structs ``(row_no, cell_1 .. cell_n)``; a trailing partial
    record is dropped, so callers check ``size(cells) % n_cols`` first.
    """
    n_records = (F.size(cells) / F.lit(n_cols)).cast("int")
    return F.transform(
        F.array_repeat(F.lit(0), n_records),
        lambda _, i: F.struct(
            (i + 1).cast("int").alias("row_no"),
            *[cells[i * n_cols + k].alias(f"cell_{k + 1}") for k in range(n_cols)],
        ),
    )
