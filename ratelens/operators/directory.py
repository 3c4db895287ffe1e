"""The stored country directory: one currency row per country, last row wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens import schemas
from ratelens.operators.merge import last_write_wins, upsert

DIRECTORY_ORDER = ["fetched_at", "page_id", "row_no"]
DIRECTORY_VALUES = ["currency", "alpha_code", "numeric_code"]


def last_row_per_country(rows: DataFrame) -> DataFrame:
    """One row per country: its last extracted row by (fetched_at, page_id, row_no).

    For a country listing several currencies the last listed one on the latest
    page wins, as applying the rows one by one would.
    """
    r = last_write_wins(rows.select("country", *DIRECTORY_VALUES, *DIRECTORY_ORDER), ["country"], DIRECTORY_ORDER)
    return r.select(*[F.col(f.name).cast(f.dataType) for f in schemas.DIRECTORY.fields])


def upsert_directory(target: DataFrame, rows: DataFrame, outcome_col: str | None = None) -> DataFrame:
    """Merge extracted directory rows into a stored directory keyed by country alone.

    ``rows`` are extracted rows (with fetched_at, page_id, row_no); they are
    reduced to the last row per country first. Currency and both codes are
    compared NULL-safely; a country absent from ``rows`` keeps its stored row.
    """
    batch = last_row_per_country(rows)
    conform = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.DIRECTORY.fields]
    return upsert(target.select(*conform), batch, schemas.DIRECTORY_KEY, compare=DIRECTORY_VALUES, outcome_col=outcome_col)
