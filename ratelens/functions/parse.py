"""Typed parsing of cell texts: day.month.year dates, decimal-comma numbers, integers.

Each parser checks the text's shape with a regular expression first and then
converts with a ``try_`` cast, so anything malformed becomes NULL instead of
failing the job (Spark runs in ANSI mode, where a plain cast would throw).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# D.M.YYYY with one or two digit day and month.
DATE_SHAPE = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"
DATE_FORMAT = "d.M.yyyy"

# Optional sign; digits, optionally grouped in threes by single spaces (regular or
# no-break); optional fraction after one comma or dot.
DECIMAL_SHAPE = r"^[+-]?(?:[0-9]{1,3}(?:[ \x{A0}][0-9]{3})+|[0-9]+)(?:[.,][0-9]+)?$"

INTEGER_SHAPE = r"^[0-9]+$"


def parse_date(text: Column) -> Column:
    """'1.2.2022' and '01.02.2022' give 2022-02-01; impossible days and other text give NULL."""
    return F.when(text.rlike(DATE_SHAPE), F.try_to_date(text, DATE_FORMAT))


def parse_decimal(text: Column) -> Column:
    """'1 234,5' gives 1234.5 and '+0,5000' gives 0.5; empty text, 'n/a' or 'NaN' give NULL."""
    # the comma becomes a dot, and spaces go
    plain = F.translate(text, ", \u00a0", ".")
    return F.when(text.rlike(DECIMAL_SHAPE), plain.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """ASCII digits that fit a 32-bit int, leading zeros dropped ('036' gives 36); else NULL."""
    return F.when(text.rlike(INTEGER_SHAPE), text.try_cast("int"))


def url_query_param(url: Column, name: str) -> Column:
    """Value of a url query parameter (first occurrence), trimmed of white space; NULL when absent.

    Read with a pattern over the query part rather than a URI parser, so a url
    with stray spaces around a value still yields it.
    """
    from ratelens.functions.html import trim_unicode

    pattern = rf"^[^?#]*\?(?:[^#]*?&)?\Q{name}\E=([^&#]*)"
    return F.when(url.rlike(pattern), trim_unicode(F.regexp_extract(url, pattern, 1)))
