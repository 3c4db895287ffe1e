"""Date-window expressions: the baseline search window, form-style window repair,
and the archive url of a currency and window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The baseline search window runs from the anchor to the anchor plus this many
# days, inclusive; a fixed number of days, not a calendar year.
BASELINE_WINDOW_DAYS = 365

# Longest span a request form accepts, in years.
MAX_SPAN_YEARS = 2

# Archive page address; {cur} is the catalog currency id, the rest the window's
# zero-padded start and end day, month and four-digit year.
ARCHIVE_URL_TEMPLATE = (
    "https://kursarchiv.example.test/rates/archive?src=7301&pv=1"
    "&cur={cur}&bd={bd}&bm={bm}&by={by}&ed={ed}&em={em}&ey={ey}#archive"
)


def as_date(value) -> Column:
    """A date literal from a ``date``, an ISO string, or a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def baseline_window_end(anchor: Column, days: int = BASELINE_WINDOW_DAYS) -> Column:
    """Last day of the baseline search window: anchor + 365 days (2019-03-01 gives 2020-02-29)."""
    return F.date_add(anchor, days)


def shift_years(d: Column, years: int) -> Column:
    """Move a date by whole years keeping month and day; 29 February rolls to 1 March.

    This is how a browser's ``setFullYear`` moves a date, unlike ``add_months``,
    which would clamp to 28 February.
    """
    first_of_month = F.make_date(F.year(d) + F.lit(years), F.month(d), F.lit(1))
    return F.date_add(first_of_month, F.dayofmonth(d) - 1)


def clamp_window(start: Column, end: Column, keep: str) -> tuple[Column, Column]:
    """Repair a (start, end) window as the request forms do.

    If start > end, end becomes start + 1 day. Otherwise a span longer than two
    years is cut: ``keep='start'`` moves the end to start + 2 years, ``keep='end'``
    moves the start to end - 2 years. A span of exactly two years is kept, and a
    NULL date leaves both dates unchanged.
    """
    if keep not in ("start", "end"):
        raise ValueError("keep must be 'start' or 'end'")
    both = start.isNotNull() & end.isNotNull()
    reversed_ = both & (start > end)
    if keep == "start":
        limit = shift_years(start, MAX_SPAN_YEARS)
        new_start = start
        new_end = (
            F.when(reversed_, F.date_add(start, 1)).when(both & (end > limit), limit).otherwise(end)
        )
    else:
        limit = shift_years(end, -MAX_SPAN_YEARS)
        new_start = F.when(~reversed_ & both & (start < limit), limit).otherwise(start)
        new_end = F.when(reversed_, F.date_add(start, 1)).otherwise(end)
    return new_start, new_end


def archive_url(currency_id: Column, start: Column, end: Column, template: str = ARCHIVE_URL_TEMPLATE) -> Column:
    """Archive url for a currency id and window, days and months zero-padded."""
    parts = {
        "cur": currency_id,
        "bd": F.date_format(start, "dd"),
        "bm": F.date_format(start, "MM"),
        "by": F.date_format(start, "yyyy"),
        "ed": F.date_format(end, "dd"),
        "em": F.date_format(end, "MM"),
        "ey": F.date_format(end, "yyyy"),
    }
    # Split the template on its placeholders and concatenate literal text and values.
    pieces: list[Column] = []
    rest = template
    while "{" in rest:
        head, _, tail = rest.partition("{")
        name, _, rest = tail.partition("}")
        if head:
            pieces.append(F.lit(head))
        pieces.append(parts[name])
    if rest:
        pieces.append(F.lit(rest))
    return F.concat(*pieces)
