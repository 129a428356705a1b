"""Cleaning rules for one usage line, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Answers read as yes or no after trimming spaces and lower-casing.
YES_VALUES = ["yes", "y", "true", "1"]
NO_VALUES = ["no", "n", "false", "0"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def yes_no(c: str | Column) -> Column:
    """True for yes, y, true, 1; false for no, n, false, 0; NULL otherwise.

    Not a cast to boolean: a cast would also accept t and f.
    """
    norm = F.lower(F.trim(_col(c).cast("string")))
    return F.when(norm.isin(*YES_VALUES), F.lit(True)).when(norm.isin(*NO_VALUES), F.lit(False))


def title_case(c: str | Column) -> Column:
    """Trim spaces, then upper-case each space-separated word's first letter."""
    return F.initcap(F.trim(_col(c)))


def null_outside(c: str | Column, lo: float, hi: float) -> Column:
    """Keep values inside the inclusive range; NULL (and NaN) become NULL."""
    v = _col(c)
    return F.when((v >= F.lit(lo)) & (v <= F.lit(hi)), v)


def null_above(c: str | Column, hi: float) -> Column:
    """Keep values at or below ``hi``; NaN counts as above."""
    v = _col(c)
    return F.when(v <= F.lit(hi), v)
