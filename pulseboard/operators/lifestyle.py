"""Habits and living conditions that go with high risk beyond what age and gender explain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.encodings import age_band
from pulseboard.operators.ranking import grouped_rows_ahead
from pulseboard.schemas import CATEGORY_COLUMNS, FLAG_COLUMNS

NAMED = [*FLAG_COLUMNS, *[c for c in CATEGORY_COLUMNS if c != "gender"]]
MEASURED = ["body_mass_index", "sleep_hours_per_night", "exercise_hours_per_week"]


def lifestyle_risk(users: DataFrame, named: list[str] = NAMED, measured: list[str] = MEASURED) -> DataFrame:
    """Per factor and value: high-risk users beside how many their age and gender let one expect.

    ``users`` has one row per user with ``age``, ``gender``, ``high`` (boolean)
    and the factors. Measured factors are cut into fifths of the users that
    have a value, equal values together. NULL is a value of its own, also as a
    gender. Users are counted per factor, value and peer group in one shuffle;
    fifths, expected numbers and ratios come from these counts.
    """
    rows = users.withColumn("peer", F.struct(age_band("age").alias("age_band"), "gender"))
    counted = [F.count(F.lit(1)).alias("users"), F.count_if("high").alias("high_users")]
    peers = rows.groupBy("peer").agg(*counted).select("peer", (F.col("high_users") / F.col("users")).alias("share"))

    value = lambda c: F.struct(
        F.lit(c).alias("factor"),
        (F.col(c).cast("string") if c in named else F.lit(None).cast("string")).alias("value"),
        (F.col(c).cast("double") if c in measured else F.lit(None).cast("double")).alias("score"),
    )
    long = rows.select("peer", "high", F.inline(F.array(*[value(c) for c in [*named, *measured]])))
    counts = long.groupBy("factor", "value", "score", "peer").agg(*counted).checkpoint(eager=True)

    scores = (
        counts.where("score IS NOT NULL")
        .groupBy("factor", "score")
        .agg(F.sum("users").alias("cnt"), F.collect_list(F.struct("peer", "users", "high_users")).alias("groups"))
    )
    fifth = F.expr("CAST(1 + 5 * (n_group - rows_ahead - cnt) DIV n_group AS STRING)")
    in_fifths = grouped_rows_ahead(scores.checkpoint(eager=True), ["factor"]).select("factor", fifth.alias("value"), F.inline("groups"))
    both = in_fifths.unionByName(counts.where("score IS NULL").drop("score"))
    return (
        both.join(peers, "peer")
        .groupBy("factor", "value")
        .agg(F.sum("users").alias("users"), F.sum("high_users").alias("high_users"), F.sum(F.col("users") * F.col("share")).alias("expected_high"))
        .withColumn("risk_ratio", F.when(F.col("expected_high") > 0, F.col("high_users") / F.col("expected_high")))
    )
