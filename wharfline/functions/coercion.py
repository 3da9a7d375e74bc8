"""Typing of CSV text into declared column types.

A number is an optional sign, digits and an optional fraction, with blanks
around ignored.  It is rounded half away from zero to a whole number, straight
from its text, so no binary or intermediate rounding takes part.  Text that does not convert, or whose value does not fit the
declared type, makes the field invalid; NULL is always valid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wharfline.schemas import CHAR1, DATE, DIGIT, DIGIT_TYPE, KEY, MONEY, MONEY_TYPE, TEXT

NUMBER_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def whole_number(text: Column) -> Column:
    """decimal(38,0) value of numeric text, rounded half away from zero; NULL if not a number."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(MONEY_TYPE))


def coerce_field(text: Column, kind: str) -> Column:
    """Typed value of one field, NULL when the text is NULL or invalid."""
    if kind == KEY:
        return whole_number(text).try_cast("bigint")
    if kind == MONEY:
        return whole_number(text)
    if kind == DIGIT:
        value = whole_number(text)
        return F.when(value.between(-9, 9), value.cast(DIGIT_TYPE))
    if kind == DATE:
        return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))
    if kind in (CHAR1, TEXT):
        return text
    raise ValueError(f"unknown field kind {kind!r}")


def field_is_valid(text: Column, kind: str) -> Column:
    """True when the field is NULL or converts to its declared type."""
    if kind == TEXT:
        return F.lit(True)
    if kind == CHAR1:
        return text.isNull() | (F.length(text) <= 1)
    return text.isNull() | coerce_field(text, kind).isNotNull()
