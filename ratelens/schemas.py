"""Declared schemas of every landed and stored table.

Tables are always read with these schemas, never inferred, so a file whose
columns drift fails loudly instead of yielding NULLs.
"""

from pyspark.sql import types as T

_S, _D, _I, _L, _F, _TS, _B = (
    T.StringType(),
    T.DateType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.TimestampNTZType(),
    T.BooleanType(),
)


def _struct(*fields):
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


# Landed inputs -----------------------------------------------------------------

RATE_PAGES = _struct(
    ("page_id", _L),
    ("request_id", _L),
    ("url", _S),
    ("status", _I),
    ("html", _S),
    ("fetched_at", _TS),
)

DIRECTORY_PAGES = _struct(
    ("page_id", _L),
    ("url", _S),
    ("status", _I),
    ("html", _S),
    ("fetched_at", _TS),
)

CATALOG = _struct(("currency_id", _S), ("currency", _S))

POSTING_DAYS = _struct(("posting_date", _D))

# What a crawler notes of each page file that it saved.
CRAWL_INDEX = _struct(("file_name", _S), ("page_id", _L), ("url", _S), ("status", _I), ("fetched_at", _TS))

FETCH_REQUESTS = _struct(
    ("request_id", _L),
    ("currency_id", _S),
    ("start_date", _D),
    ("end_date", _D),
    ("requested_at", _TS),
)

COMPARE_REQUESTS = _struct(
    ("request_id", _L),
    ("countries", T.ArrayType(_S)),
    ("start_date", _D),
    ("end_date", _D),
    ("requested_at", _TS),
)

# Stored tables -----------------------------------------------------------------

RATES = _struct(
    ("currency", _S),
    ("rate_date", _D),
    ("nominal", _I),
    ("rate", _F),
    ("daily_change", _F),
)
RATES_KEY = ["currency", "rate_date"]

DIRECTORY = _struct(
    ("country", _S),
    ("currency", _S),
    ("alpha_code", _S),
    ("numeric_code", _I),
)
DIRECTORY_KEY = ["country"]

BASELINES = _struct(
    ("country", _S),
    ("currency", _S),
    ("baseline_date", _D),
    ("baseline_rate", _F),
)
BASELINES_KEY = ["country", "currency", "baseline_date"]

RELATIVE_CHANGE = _struct(
    ("country", _S),
    ("currency", _S),
    ("rate_date", _D),
    ("rate", _F),
    ("rel_change", _F),
)
RELATIVE_CHANGE_KEY = ["country", "currency", "rate_date"]

REJECTS = _struct(("page_id", _L), ("row_no", _I), ("reason", _S))

# Extracted rows carry their page, position and fetch time until they are merged.

EXTRACTED_RATES = _struct(
    ("page_id", _L),
    ("row_no", _I),
    ("fetched_at", _TS),
    ("currency", _S),
    ("rate_date", _D),
    ("nominal", _I),
    ("rate", _F),
    ("daily_change", _F),
)

EXTRACTED_DIRECTORY = _struct(
    ("page_id", _L),
    ("row_no", _I),
    ("fetched_at", _TS),
    ("country", _S),
    ("currency", _S),
    ("alpha_code", _S),
    ("numeric_code", _I),
)

# Name of each landed table and its schema, as found in a folder of landed tables.
LANDED = {
    "rate_pages": RATE_PAGES,
    "directory_pages": DIRECTORY_PAGES,
    "directory_snapshots": DIRECTORY_PAGES,
    "quote_currencies": CATALOG,
    "posting_days": POSTING_DAYS,
    "stored_quotes": RATES,
    "stored_baselines": BASELINES,
    "fetch_requests": FETCH_REQUESTS,
    "compare_requests": COMPARE_REQUESTS,
}

# Landed columns that are never NULL. A file that lacks one of them would read as NULL.
REQUIRED = {
    "rate_pages": ["page_id", "url", "status", "html", "fetched_at"],
    "directory_pages": ["page_id", "url", "status", "html", "fetched_at"],
    "directory_snapshots": ["page_id", "url", "status", "html", "fetched_at"],
    "quote_currencies": ["currency_id", "currency"],
    "posting_days": ["posting_date"],
    "stored_quotes": ["currency", "rate_date", "nominal", "rate"],
    "stored_baselines": ["country", "currency", "baseline_date", "baseline_rate"],
    "fetch_requests": ["request_id", "currency_id", "requested_at"],
    "compare_requests": ["request_id", "requested_at"],
}

# Values that no landed table has, as SQL: what a file without an optional column reads as.
ABSENT = {
    "bigint": "-9223372036854775807L",
    "double": "-1.7976931348623157E308D",
    "date": "DATE '0001-01-01'",
    "array<string>": "array('column is absent')",
}
