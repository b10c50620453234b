"""String cleaning for ids, postal prefixes, cities, states and route keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder texts that raw exports use for a missing value (compared lower-cased).
MISSING_TEXTS = ["", "nan", "none"]

# Leading and trailing white space of any kind (spaces, tabs, line breaks).
_EDGE_SPACE = r"^\s+|\s+$"

# A postal prefix is valid when it is an integer numeral, optionally followed by ".0";
# the group captures its digits without leading zeros (at least one digit).
_ZIP_DIGITS = r"^\s*0*([0-9]+?)(\.0)?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove white space at both ends (``trim`` alone only removes blanks)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def clean_id(c: str | Column) -> Column:
    """Trimmed, lower-cased id; empty and placeholder texts become null."""
    v = F.lower(strip_space(c))
    return F.when(v.isin(MISSING_TEXTS), F.lit(None).cast("string")).otherwise(v)


def clean_zip(c: str | Column, width: int = 5) -> Column:
    """Postal prefix read as an integer and left-padded to ``width`` digits.

    Longer values are kept whole (unlike ``lpad``, which would truncate);
    anything that is not an integer numeral (optionally ``.0``, with white
    space around it) becomes null. One anchored regular expression strips the
    leading zeros and keeps at least one digit.
    """
    number = F.regexp_extract(_col(c), _ZIP_DIGITS, 1)
    padded = F.when(F.length(number) < width, F.lpad(number, width, "0")).otherwise(number)
    return F.when(number != "", padded).otherwise(F.lit(None).cast("string"))


def region_of_zip(c: str | Column, digits: int = 2) -> Column:
    """Region key: the first ``digits`` characters of the padded prefix."""
    return F.substring(clean_zip(c), 1, digits)


def _clean_place(c: str | Column, upper: bool) -> Column:
    v = strip_space(c)
    v = F.upper(v) if upper else F.lower(v)
    return F.when(F.lower(v).isin(MISSING_TEXTS), F.lit(None).cast("string")).otherwise(v)


def clean_city(c: str | Column) -> Column:
    """City name trimmed and lower-cased; placeholders become null."""
    return _clean_place(c, upper=False)


def clean_state(c: str | Column) -> Column:
    """State code trimmed and upper-cased; placeholders (any case) become null."""
    return _clean_place(c, upper=True)


def route_id(origin: str | Column, destination: str | Column, width: int = 2) -> Column:
    """Route key ``"<origin>_<destination>"`` with both regions padded to ``width``."""
    def pad(x: Column) -> Column:
        return F.when(F.length(x) < width, F.lpad(x, width, "0")).otherwise(x)

    return F.concat(pad(_col(origin)), F.lit("_"), pad(_col(destination)))


def route_part(c: str | Column, part: str) -> Column:
    """Origin (``part="origin"``) or destination of a route key."""
    idx = 1 if part == "origin" else 2
    return F.split_part(_col(c), F.lit("_"), F.lit(idx))
