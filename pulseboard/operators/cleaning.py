"""Bronze -> silver cleaning and the audits that check it.

Cleaning is one projection: every rule is a built-in expression inside a
single ``select``, so the scan, the cleaning and whatever consumes it run
in one whole-stage-codegen span with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.cleaning import null_above, null_outside, title_case, yes_no
from pulseboard.schemas import (
    CATEGORY_COLUMNS,
    FLAG_COLUMNS,
    MINUTES_CAP,
    MINUTES_COLUMN,
    VALID_RANGES,
)


def clean_rules(
    flags: list[str] = FLAG_COLUMNS,
    categories: list[str] = CATEGORY_COLUMNS,
    ranges: dict[str, tuple[float, float]] = VALID_RANGES,
    minutes_column: str = MINUTES_COLUMN,
    minutes_cap: float = MINUTES_CAP,
) -> dict:
    """Column name -> cleaned expression, for every column a rule touches."""
    rules = {c: yes_no(c) for c in flags}
    rules.update({c: title_case(c) for c in categories})
    rules.update({c: null_outside(c, lo, hi) for c, (lo, hi) in ranges.items()})
    rules[minutes_column] = null_above(minutes_column, minutes_cap)
    return rules


def clean_usage(df: DataFrame, **rule_args) -> DataFrame:
    """Silver rules: normalise flags and categories, NULL out-of-range values.

    Keeps every line and every column in place (country passes unchanged);
    flags become booleans. Applying it twice gives the same result as once.
    """
    rules = clean_rules(**rule_args)
    return df.select(*[rules[c].alias(c) if c in rules else F.col(c) for c in df.columns])


def cleaning_null_audit(raw: DataFrame, **rule_args) -> DataFrame:
    """Per cleaned column: NULLs on input, values the rules nulled, values kept.

    One global aggregate over the raw lines (map-side partial counts, a
    single tiny shuffle), then unpivoted to one row per column.
    """
    rules = clean_rules(**rule_args)
    aggs = []
    for c, expr in rules.items():
        if c in CATEGORY_COLUMNS:
            continue  # title-casing never creates a NULL
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__in"),
            F.count_if(F.col(c).isNotNull() & expr.isNull()).alias(f"{c}__nulled"),
            F.count_if(expr.isNotNull()).alias(f"{c}__kept"),
        ]
    wide = raw.agg(*aggs)
    cols = [c for c in rules if c not in CATEGORY_COLUMNS]
    stack = ", ".join(f"'{c}', `{c}__in`, `{c}__nulled`, `{c}__kept`" for c in cols)
    return wide.selectExpr(
        f"stack({len(cols)}, {stack}) AS (column_name, input_nulls, nulled_by_cleaning, kept_values)"
    )


def range_profile(silver: DataFrame) -> DataFrame:
    """Minimum and maximum of cleaned age, sleep and body-mass index."""
    return silver.agg(
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        F.min("sleep_hours_per_night").alias("min_sleep"),
        F.max("sleep_hours_per_night").alias("max_sleep"),
        F.min("body_mass_index").alias("min_bmi"),
        F.max("body_mass_index").alias("max_bmi"),
    )


def category_value_profile(silver: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Line count of every distinct cleaned value of the category, flag and country columns.

    The columns are unpivoted with ``stack`` inside the scan stage and the
    counts take one shuffle; a hot value only adds to a partial count.
    """
    columns = columns or (CATEGORY_COLUMNS + FLAG_COLUMNS + ["country"])
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    long = silver.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, value)")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("lines"))
