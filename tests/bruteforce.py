"""Plain-Python versions of the jobs, used to check the Spark ones.

They follow the documented rules directly (a real HTML tokenizer from the
standard library, Python loops over rows) and are only meant for small inputs.
"""

from __future__ import annotations

import datetime as dt
import re
from html.parser import HTMLParser
from urllib.parse import parse_qs, urlsplit


class _TableCells(HTMLParser):
    """Collect the <td> texts of the first table whose class holds css_class."""

    def __init__(self, css_class):
        super().__init__(convert_charrefs=True)
        self.css_class = css_class
        self.found = False
        self.nested = False
        self.done = False
        self.depth = 0
        self.cells = []
        self.current = None

    def _close_cell(self):
        if self.current is not None:
            self.cells.append("".join(self.current))
            self.current = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            if not self.found:
                # of repeated attributes the first counts
                classes = (dict(reversed(attrs)).get("class") or "").split()
                if self.css_class is None or self.css_class in classes:
                    self.found = True
                    self.depth = 1
                return
            self.depth += 1
            self.nested = True
            return
        if not self.found or self.depth != 1:
            return
        if tag == "td":
            self._close_cell()
            self.current = []
        elif tag in ("th", "tr", "tbody", "thead", "tfoot"):
            self._close_cell()

    def handle_endtag(self, tag):
        if self.done or not self.found:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._close_cell()
                self.done = True
            return
        if self.depth == 1 and tag in ("td", "th", "tr", "tbody", "thead", "tfoot"):
            self._close_cell()

    def handle_data(self, data):
        if self.found and not self.done and self.current is not None:
            self.current.append(data)


def table_cells(html: str, css_class: str | None):
    """(found, nested, cleaned cell texts) of the page's first matching table."""
    p = _TableCells(css_class)
    p.feed(html)
    p.close()
    if p.found and not p.done:
        p._close_cell()
    return p.found, p.nested, [c.strip() for c in p.cells]


def parse_date(text):
    if text is None or not re.fullmatch(r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}", text):
        return None
    d, m, y = (int(x) for x in text.split("."))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


_DEC = re.compile("[+-]?(?:[0-9]{1,3}(?:[ \u00a0][0-9]{3})+|[0-9]+)(?:[.,][0-9]+)?")


def parse_decimal(text):
    if text is None or not _DEC.fullmatch(text):
        return None
    return float(text.replace(" ", "").replace("\u00a0", "").replace(",", "."))


def parse_integer(text):
    if text is None or not re.fullmatch(r"[0-9]+", text):
        return None
    v = int(text)
    return v if v < 2**31 else None


def cur_param(url):
    q = parse_qs(urlsplit(url).query, keep_blank_values=True)
    vals = q.get("cur")
    return vals[0].strip() if vals else None


def rate_pages(rows, catalog):
    """(accepted records, rejects) of rate page rows given as dicts; pages landed twice count once."""
    ids = {r["currency_id"]: r["currency"] for r in catalog}
    seen = set()
    records, rejects = [], []
    for r in rows:
        if r["page_id"] in seen:
            continue
        seen.add(r["page_id"])
        found, nested, cells = table_cells(r["html"], "karramba")
        cur = cur_param(r["url"])
        if r["status"] != 200:
            reason = "status"
        elif cur not in ids:
            reason = "unknown_currency"
        elif not found:
            reason = "no_table"
        elif nested:
            reason = "nested_table"
        elif len(cells) % 4:
            reason = "ragged"
        else:
            reason = None
        if reason:
            rejects.append((r["page_id"], None, reason))
            continue
        for i in range(len(cells) // 4):
            c = cells[4 * i: 4 * i + 4]
            d, n, v, ch = parse_date(c[0]), parse_integer(c[1]), parse_decimal(c[2]), parse_decimal(c[3])
            if d is None:
                rejects.append((r["page_id"], i + 1, "bad_date"))
            elif n is None or n <= 0 or v is None or ch is None:
                rejects.append((r["page_id"], i + 1, "bad_number"))
            else:
                records.append((r["page_id"], i + 1, r["fetched_at"], ids[cur], d, n, v, ch))
    return records, rejects


def directory_pages(rows):
    """Accepted directory rows (page_id, row_no, fetched_at, country, currency, alpha, numeric)."""
    out = []
    for r in rows:
        if r["status"] != 200:
            continue
        found, nested, cells = table_cells(r["html"], None)
        if not found or nested or len(cells) % 4:
            continue
        for i in range(len(cells) // 4):
            c = [x if x != "" else None for x in cells[4 * i: 4 * i + 4]]
            out.append((r["page_id"], i + 1, r["fetched_at"], c[0], c[1], c[2], parse_integer(c[3])))
    return out


def sequential_upsert(target: dict, batch_rows, compare, update):
    """Apply batch rows one by one: insert new keys, update when a compared value differs."""
    out = dict(target)
    for key, values in batch_rows:
        if key not in out:
            out[key] = dict(values)
        elif any(out[key].get(c) != values.get(c) for c in compare):
            new = dict(out[key])
            for c in update:
                new[c] = values[c]
            out[key] = new
    return out
