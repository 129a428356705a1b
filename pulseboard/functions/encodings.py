"""Label, code and band encodings used by features and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper inclusive edge of each named age band, youngest first; older is "50+".
AGE_BANDS = [("13-17", 17), ("18-24", 24), ("25-34", 34), ("35-49", 49)]
OLDEST_BAND = "50+"
UNKNOWN_BAND = "unknown"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tier_from_percentile(p: str | Column, high: float = 0.20, medium: float = 0.50) -> Column:
    """High at or below ``high``, Medium at or below ``medium``, else Low."""
    v = _col(p)
    return F.when(v <= high, F.lit("High")).when(v <= medium, F.lit("Medium")).otherwise(F.lit("Low"))


def binary_label(tier: str | Column) -> Column:
    """1 for High, 0 for anything else, NULL included."""
    return F.when(_col(tier) == "High", F.lit(1)).otherwise(F.lit(0))


def three_class_label(tier: str | Column) -> Column:
    """Low 0, Medium 1, anything else (High, NULL) 2."""
    t = _col(tier)
    return F.when(t == "Low", F.lit(0)).when(t == "Medium", F.lit(1)).otherwise(F.lit(2))


def gender_ternary(g: str | Column) -> Column:
    """Male 1, Female 0, anything else -1; case-sensitive on cleaned values."""
    v = _col(g)
    return F.when(v == "Male", F.lit(1)).when(v == "Female", F.lit(0)).otherwise(F.lit(-1))


def gender_binary(g: str | Column) -> Column:
    """Male 1, anything else 0."""
    return F.when(_col(g) == "Male", F.lit(1)).otherwise(F.lit(0))


def age_band(age: str | Column) -> Column:
    """Name of the age band of a cleaned age; 'unknown' when NULL."""
    a = _col(age)
    expr = F.when(a.isNull(), F.lit(UNKNOWN_BAND))
    for name, upper in AGE_BANDS:
        expr = expr.when(a <= upper, F.lit(name))
    return expr.otherwise(F.lit(OLDEST_BAND))


def split_bucket(user_id: str | Column, seed: int = 42, buckets: int = 100) -> Column:
    """Stable bucket of a user id: first 8 hex digits of md5('seed:id') mod 100."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(user_id).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def split_name(bucket: str | Column, test_from: int = 80) -> Column:
    """'test' for buckets at or above ``test_from``, else 'train' (NULL too)."""
    return F.when(_col(bucket) >= test_from, F.lit("test")).otherwise(F.lit("train"))
