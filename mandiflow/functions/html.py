"""Read price tables out of stored report pages with regular expressions.

Pages are ordinary (not well-formed) HTML, so XML parsers fail on them; the
table, its body rows and cells are cut out with Java regular expressions and
higher-order array functions, all inside the JVM.  Nested tables are not
supported.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first <table> element (any tag case), up to its end tag or the end of the page.
FIRST_TABLE = r"(?is)<table\b[^>]*>(.*?)(?:</table\s*>|$)"
HAS_TABLE = r"(?is)<table\b"
# Header and footer sections, whose rows are not body rows.
HEAD_FOOT = r"(?is)<(thead|tfoot)\b[^>]*>.*?(?:</\1\s*>|$)"
# A row or cell runs to its end tag, the next row or cell, or the end of the text.
ROW = r"(?is)<tr\b[^>]*>(.*?)(?:</tr\s*>|(?=<tr\b)|$)"
CELL = r"(?is)<td\b[^>]*>(.*?)(?:</td\s*>|(?=<td\b)|$)"
# A heading, and what it says when the report holds no data.
HEADING = r"(?is)<h3\b[^>]*>(.*?)(?:</h3\s*>|$)"
NO_DATA = "No Data Available"
# Character entities decoded in cell text, in the order they are replaced
# (&amp; last so '&amp;lt;' decodes once, to '&lt;').
ENTITIES = [("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def has_table(html: Column | str) -> Column:
    return F.coalesce(_c(html).rlike(HAS_TABLE), F.lit(False))


def first_table(html: Column | str) -> Column:
    """Inner HTML of the first table, null when the page has none."""
    h = _c(html)
    return F.when(has_table(h), F.regexp_extract(h, FIRST_TABLE, 1))


def body_rows(table: Column) -> Column:
    """Inner HTML of the table's <tr> rows outside <thead> and <tfoot>."""
    body = F.regexp_replace(table, HEAD_FOOT, "")
    return F.regexp_extract_all(body, F.lit(ROW), 1)


def clean_text(s: Column) -> Column:
    """Tags removed, entities decoded, white space runs as one space, trimmed.

    Most cells hold plain text, so the tag and entity passes run only on
    cells that contain '<' or '&'.
    """
    out = F.when(s.contains("<"), F.regexp_replace(s, r"<[^>]*>", "")).otherwise(s)
    decoded = out
    for entity, char in ENTITIES:
        decoded = F.regexp_replace(decoded, entity, char)
    out = F.when(out.contains("&"), decoded).otherwise(out)
    out = F.regexp_replace(out, r"[\s\u00a0\u2007\u202f]+", " ")
    return F.trim(out)


def row_cells(row: Column) -> Column:
    """Cleaned texts of a row's <td> cells, in order."""
    return F.transform(F.regexp_extract_all(row, F.lit(CELL), 1), clean_text)


def no_data_heading(html: Column | str) -> Column:
    """Whether the text of some <h3>, markup inside it aside, says that there is no data."""
    headings = F.regexp_extract_all(_c(html), F.lit(HEADING), 1)
    said = F.exists(headings, lambda h: F.regexp_replace(h, r"<[^>]*>", "").contains(NO_DATA))
    return F.coalesce(said, F.lit(False))
