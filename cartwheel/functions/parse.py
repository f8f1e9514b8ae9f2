"""Strict parsing of numbers stored as text (flags and prices of the goods table)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def strip_blank(col: Column) -> Column:
    """Remove surrounding white space of any kind (blanks, tabs, newlines)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_int(col: Column) -> Column:
    """A whole decimal integer after trimming, else NULL ("", letters, NULL, overflow)."""
    text = strip_blank(col)
    return F.when(text.rlike(_INT_TEXT), text.try_cast("int"))


def parse_double(col: Column) -> Column:
    """A decimal number after trimming, else NULL ("N/A", "", NULL)."""
    text = strip_blank(col)
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def is_blank(col: Column) -> Column:
    """True for NULL or text made only of white space."""
    return col.isNull() | ~col.rlike(r"\S")
