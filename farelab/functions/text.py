"""Text cleaning: stripping, blanks, city capitalisation and route labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.strip() sees it for ASCII text: space, tab,
# newline, carriage return, vertical tab and form feed.
_EDGE_SPACE = r"^\s+|\s+$"


def strip(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, newlines)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def clean_text(c: Column) -> Column:
    """Stripped text, with empty text and any-case "nan" turned into NULL."""
    s = strip(c)
    return F.when((s == "") | (F.lower(s) == "nan"), F.lit(None).cast("string")).otherwise(s)


def capitalize_words(c: Column) -> Column:
    """First letter of each space-separated word upper case, the rest lower."""
    return F.initcap(c)


def standard_city(c: Column) -> Column:
    """Stripped, per-word capitalised city; NULL for missing, empty or "nan"."""
    return capitalize_words(clean_text(c))


def join_route(src: Column, dst: Column, sep: str = "-") -> Column:
    """Join two names with ``sep``; a NULL side is left out, NULL if both are."""
    return F.when(src.isNull() & dst.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat_ws(sep, src, dst)
    )
