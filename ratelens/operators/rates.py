"""Quote tables: collapsing repeated quotes, merging them into stored rates, and reading them back.

The rates table holds one row per (currency, rate_date), so its size is bounded by
currencies x calendar days however many pages are landed; the heavy work is the
page extraction before it, which is narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens import schemas
from ratelens.functions.windows import as_date
from ratelens.operators.merge import last_write_wins, upsert

QUOTE_ORDER = ["fetched_at", "page_id", "row_no"]
QUOTE_VALUES = ["nominal", "rate", "daily_change"]


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """One row per (currency, rate_date): the quote from the latest fetch.

    The winner has the greatest fetched_at, ties by greater page_id, then greater
    row_no, which is what applying the quotes as successive upserts in that order
    gives. So a later correction replaces an earlier value, and a page fetched
    earlier but landed later does not. Pages landed twice make no difference.
    Returns currency, rate_date, nominal, rate, daily_change, page_id, fetched_at.
    """
    cols = ["currency", "rate_date", *QUOTE_ORDER, *QUOTE_VALUES]
    reduced = last_write_wins(quotes.select(*cols), ["currency", "rate_date"], QUOTE_ORDER)
    return reduced.select("currency", "rate_date", *QUOTE_VALUES, "page_id", "fetched_at")


def conform_rates(rows: DataFrame) -> DataFrame:
    """Fit rows to the stored rates schema: exactly its columns, in its order, typed by name."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.RATES.fields])


def upsert_rates(target: DataFrame, latest: DataFrame, outcome_col: str | None = None) -> DataFrame:
    """Merge latest quotes into stored rates on (currency, rate_date).

    Compares and updates nominal, rate and daily_change NULL-safely, so a stored
    NULL daily_change is replaced by a non-NULL one.
    """
    return upsert(
        conform_rates(target),
        conform_rates(latest),
        schemas.RATES_KEY,
        compare=QUOTE_VALUES,
        update=QUOTE_VALUES,
        outcome_col=outcome_col,
    )


def filter_dates(df: DataFrame, start, end, col: str = "rate_date") -> DataFrame:
    """Rows whose date lies in [start, end], both ends included; start > end keeps nothing."""
    return df.where(F.col(col).between(as_date(start), as_date(end)))


def quoted_currencies(catalog: DataFrame, rates: DataFrame, start, end) -> DataFrame:
    """Catalog currencies with at least one quote in [start, end]; the others are skipped."""
    quoted = filter_dates(rates, start, end).select("currency")
    return catalog.join(quoted, "currency", "left_semi").select("currency_id", "currency")
