"""Text helpers as Column expressions: numbers as text, names, stamps."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Suffix that turns a district into its main market yard name.
MARKET_YARD_SUFFIX = "-Market-Yard"
# Location query suffix per weather provider.
LOCATION_SUFFIX = {"primary": ",IN", "legacy": ", India"}
# A decimal number: optional sign, digits with an optional fraction (or a bare fraction).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_number_text(col: Column | str) -> Column:
    """Text like ' 2,350.50 ' or '1,02,500' to a double; '', 'NR', null give null.

    Leading and trailing white space and every comma are removed, then the
    rest must be a decimal number.
    """
    s = F.regexp_replace(F.regexp_replace(_c(col), r"^\s+|\s+$", ""), ",", "")
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def market_name(district: Column | str = "District") -> Column:
    """'<district>-Market-Yard'."""
    return F.concat(_c(district), F.lit(MARKET_YARD_SUFFIX))


def row_date(ts: Column | str) -> Column:
    """A run time as the row date, 'yyyy-MM-dd'."""
    return F.date_format(_c(ts), "yyyy-MM-dd")


def batch_stamp(ts: Column | str) -> Column:
    """A run time as a batch stamp, 'yyyyMMdd_HHmmss'."""
    return F.date_format(_c(ts), "yyyyMMdd_HHmmss")


def run_day(batch_id: Column | str = "batch_id") -> Column:
    """The run day of a batch stamp (its first eight characters) as a date."""
    return F.try_to_date(F.substring(_c(batch_id), 1, 8), "yyyyMMdd")


def run_date_text(batch_id: Column | str = "batch_id") -> Column:
    """The run day of a batch stamp as 'yyyy-MM-dd' text."""
    b = _c(batch_id)
    return F.concat_ws("-", F.substring(b, 1, 4), F.substring(b, 5, 2), F.substring(b, 7, 2))


def location_query(district: Column | str, provider: Column | str) -> Column:
    """The weather API location query of a district for a provider."""
    p = _c(provider)
    expr = None
    for name, suffix in LOCATION_SUFFIX.items():
        expr = (F.when if expr is None else expr.when)(p == F.lit(name), F.concat(_c(district), F.lit(suffix)))
    return expr


def normal_form(col: Column | str) -> Column:
    """Unicode NFC, outer white space removed, inner runs as one space, case folded.

    Spark has no Unicode normalization function, so this is an Arrow-batched
    pandas UDF; callers apply it to distinct labels only, never to fact rows.
    The helper is defined locally so it is shipped to the Python workers by
    value and needs no installed package there.
    """

    def normalize(s: pd.Series) -> pd.Series:
        import unicodedata

        def one(x: str) -> str:
            return " ".join(unicodedata.normalize("NFC", x).split()).casefold()

        return s.map(one, na_action="ignore")

    return F.pandas_udf(normalize, T.StringType())(_c(col))
