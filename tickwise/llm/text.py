"""Word splitting and other column expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# ASCII letters and digits (lower case) and every non-ASCII character.
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Anything but ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"


def whole(text: Column) -> Column:
    """The text, or the empty string for NULL."""
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, UPPER.lower())))


def plain_words(text: Column) -> Column:
    """Lower-cased words of letters, digits and non-ASCII characters."""
    return F.regexp_extract_all(lower_ascii(whole(text)), F.lit(PLAIN_WORD), F.lit(0))


def spaced_words(text: Column) -> Column:
    """Words between ASCII white space, as written."""
    return F.regexp_extract_all(whole(text), F.lit(SPACED_WORD), F.lit(0))


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not use yet."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
