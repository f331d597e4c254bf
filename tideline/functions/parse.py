"""Checks and casts for typing raw text fields without failing the job on bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def is_integer_text(c: Column) -> Column:
    return F.coalesce(c.rlike(INTEGER_TEXT), F.lit(False))


def as_long(c: Column) -> Column:
    """Integer text as long; null when not an integer or out of range."""
    return F.when(is_integer_text(c), c.try_cast("long"))


def as_int(c: Column) -> Column:
    return F.when(is_integer_text(c), c.try_cast("int"))


def as_decimal(c: Column, precision: int, scale: int) -> Column:
    """Decimal text as ``decimal(precision, scale)``; null when unreadable or too large."""
    return F.when(F.coalesce(c.rlike(DECIMAL_TEXT), F.lit(False)), c.try_cast(f"decimal({precision},{scale})"))


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The message of the first failing check, or null when all hold (a null check fails)."""
    expr = None
    for ok, msg in reversed(checks):
        expr = (F.when(~F.coalesce(ok, F.lit(False)), F.lit(msg)) if expr is None
                else F.when(~F.coalesce(ok, F.lit(False)), F.lit(msg)).otherwise(expr))
    return expr
