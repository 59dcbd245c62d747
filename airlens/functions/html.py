"""HTML table pieces as column expressions.

Landed portal pages are flat documents (a menu table and a data table, no
nesting), so tables, rows and cells are cut out with non-greedy regular
expressions evaluated in the JVM; no page leaves it for a Python parser.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from airlens.functions.text import strip_ws

# Named character references with their characters; a fixed space counts as a plain one.
NAMED_ENTITIES = {f"&{name}": text for name, text in html5.items() if name.endswith(";")} | {"&nbsp;": " "}

_NUMERIC_ENTITY = r"&#([xX][0-9a-fA-F]{1,6}|[0-9]{1,7});"


def table_count(html: Column) -> Column:
    return F.regexp_count(html, F.lit(r"(?i)<table\b"))


def tables(html: Column) -> Column:
    """Inner HTML of each <table> element, in document order."""
    return F.regexp_extract_all(html, F.lit(r"(?is)<table\b[^>]*>(.*?)</table\s*>"), 1)


def rows(table_html: Column) -> Column:
    """Inner HTML of each <tr> of a table."""
    return F.regexp_extract_all(table_html, F.lit(r"(?is)<tr\b[^>]*>(.*?)</tr\s*>"), 1)


def cells(row_html: Column) -> Column:
    """Inner HTML of each <td> or <th> of a row."""
    return F.regexp_extract_all(row_html, F.lit(r"(?is)<t[dh]\b[^>]*>(.*?)</t[dh]\s*>"), 1)


def _numeric_char(entity: Column) -> Column:
    """Character of a numeric reference such as '&#233;' or '&#xE9;'; a number without a character stays as it is."""
    body = F.regexp_extract(entity, _NUMERIC_ENTITY, 1)
    code = F.when(F.lower(F.substring(body, 1, 1)) == "x",
                  F.conv(F.substring(body, 2, 12), 16, 10)).otherwise(body).try_cast("long")
    known = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    hex8 = F.lpad(F.conv(F.when(known, code).otherwise(F.lit(32)).cast("string"), 10, 16), 8, "0")
    return F.when(known, F.decode(F.unhex(hex8), "UTF-32")).otherwise(entity)


def unescape(text: Column) -> Column:
    """Decode numeric and named character references; unknown names stay.
    '&amp;' is decoded last so '&amp;lt;' stays '&lt;'."""
    found = F.array_distinct(F.regexp_extract_all(text, F.lit(f"({_NUMERIC_ENTITY})"), 1))
    out = F.aggregate(found, text, lambda acc, e: F.replace(acc, e, _numeric_char(e)))
    known = F.from_json(F.lit(json.dumps(NAMED_ENTITIES)), "map<string,string>")
    names = F.array_remove(F.array_distinct(F.regexp_extract_all(text, F.lit("(&[A-Za-z][A-Za-z0-9]*;)"), 1)), "&amp;")
    out = F.aggregate(names, out, lambda acc, name: F.replace(acc, name, F.coalesce(F.try_element_at(known, name), name)))
    out = F.replace(out, F.lit("&amp;"), F.lit("&"))
    return F.when(text.contains("&"), out).otherwise(text)


def cell_text(cell_html: Column, drop_breaks: bool = True) -> Column:
    """Text of a cell: inner tags removed, entities decoded, newlines and tabs
    removed (``drop_breaks``), trimmed; empty text becomes null."""
    text = F.regexp_replace(cell_html, r"<[^>]*>", "")
    if drop_breaks:
        text = F.regexp_replace(text, r"[\r\n\t]", "")
    text = strip_ws(unescape(text))
    return F.when(text != "", text)
