"""The character encoding of a page, worked out from its bytes, and its text.

In this order: the encoding that a byte order mark names; the one that the page
declares, if all its bytes are valid in that; UTF-8, if they are valid; else the
legacy encoding that most pages of the archive's language have.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LEGACY = "windows-1251"
# Byte order marks and the encodings they name.
MARKS = {"EFBBBF": "utf-8", "FFFE": "utf-16le", "FEFF": "utf-16be"}
# Encodings of one byte per character that pages may declare, each with its other names.
SINGLE_BYTE = {
    "windows-1251": ["cp1251", "x-cp1251"],
    "windows-1252": ["cp1252", "iso-8859-1", "latin1", "us-ascii"],
    "koi8-r": ["koi8", "koi"],
    "iso-8859-5": ["cyrillic"],
}
# A page whose declaration can be read as ASCII cannot be in UTF-16, so that name means UTF-8.
UTF_8_NAMES = ["utf-8", "utf8", "utf-16", "utf-16le", "utf-16be"]

COMMENT = r"(?s)<!--.*?(?:-->|$)"
DECLARATION = r"""(?is)<meta(?=[\s/])(?:[^>"']|"[^"]*"|'[^']*')*?[\s/"';]charset\s*=\s*["']?\s*([^\s"'/>;]+)"""
UPPER_HALF = bytes(range(128, 256)).decode("iso-8859-1")
UNKNOWN = "�"


def upper_half(charset: str) -> str:
    """The characters of the bytes 128 to 255, U+FFFD where there is none."""
    return bytes(range(128, 256)).decode(charset, "replace")


def _as_bytes(content: Column) -> Column:
    """The bytes as characters of the same numbers."""
    return F.decode(content, "ISO-8859-1")


def declared_charset(content: Column) -> Column:
    """The encoding in the first ``<meta>`` that names one; NULL if none does or it is not known."""
    text = _as_bytes(content)
    name = F.lower(F.regexp_extract(F.when(text.contains("<!--"), F.regexp_replace(text, COMMENT, "")).otherwise(text), DECLARATION, 1))
    found = F.when(name.isin(UTF_8_NAMES), "utf-8")
    for charset, others in SINGLE_BYTE.items():
        found = found.when(name.isin(charset, *others), charset)
    return found


def charset_of(content: Column) -> Column:
    """Name of the encoding of a page's bytes."""
    by_mark = None
    for mark, charset in MARKS.items():
        begins = F.hex(F.substring(content, 1, len(mark) // 2)) == mark
        by_mark = F.when(begins, charset) if by_mark is None else by_mark.when(begins, charset)
    is_utf_8 = F.is_valid_utf8(content.cast("string"))
    declared = declared_charset(content)
    valid = F.when(declared == "utf-8", is_utf_8)
    for charset in SINGLE_BYTE:
        gaps = "".join(b for b, c in zip(UPPER_HALF, upper_half(charset)) if c == UNKNOWN)
        valid = valid.when(declared == charset, ~_as_bytes(content).rlike(f"[{gaps}]") if gaps else F.lit(True))
    return F.coalesce(by_mark, F.when(valid, declared), F.when(is_utf_8, "utf-8"), F.lit(LEGACY))


def decode_body(content: Column, charset: Column) -> Column:
    """The text of a page's bytes in an encoding that ``charset_of`` names, without a byte order mark.

    Bytes that are not valid in it become U+FFFD; in UTF-16 they fail the query.
    """
    def after_mark(length: int) -> Column:
        return F.substring(content, length + 1, 2**31 - 1)

    marked = F.hex(F.substring(content, 1, 3)) == "EFBBBF"
    text = F.when(charset == "utf-8", F.make_valid_utf8(F.when(marked, after_mark(3)).otherwise(content).cast("string")))
    for name in ("utf-16le", "utf-16be"):
        text = text.when(charset == name, F.decode(after_mark(2), name.upper()))
    for name in SINGLE_BYTE:
        text = text.when(charset == name, F.translate(_as_bytes(content), UPPER_HALF, upper_half(name)))
    return text
