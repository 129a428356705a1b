"""Model features of every calendar month, and how a month's model does in the months after it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.encodings import tier_from_percentile
from pulseboard.operators.features import RATIO_FEATURES, ratio_columns, with_split
from pulseboard.operators.models import correct_flag
from pulseboard.operators.ranking import grouped_percent_rank
from pulseboard.operators.rollups import user_engagement
from pulseboard.schemas import TIER_COLUMN, USER_KEYS


def month_features(silver: DataFrame) -> DataFrame:
    """Per month and user row: the ten model features, the high-risk label and the split.

    Averages and risk tiers come from that month's lines alone.
    """
    users = user_engagement(silver.withColumn("month", F.trunc("activity_date", "month")), ["month", *USER_KEYS])
    ranked = grouped_percent_rank(users, ["month"]).withColumn(TIER_COLUMN, tier_from_percentile("risk_percentile"))
    derived = ratio_columns()
    columns = [derived[c].alias(c) if c in derived else F.col(c) for c in RATIO_FEATURES]
    return with_split(ranked.select("month", "user_id", *columns, derived["label"].alias("label")))


def accuracy_by_month(scored: DataFrame) -> DataFrame:
    """Rows, high-risk rows and correct predictions per tested month, beside the share of its commoner label."""
    high = F.count_if(F.col("label") == 1)
    rows = F.count(F.lit(1))
    return scored.groupBy(F.col("month").alias("tested_month")).agg(
        rows.alias("rows"),
        high.alias("high_rows"),
        F.count_if(correct_flag() == 1).alias("correct_rows"),
        (F.count_if(correct_flag() == 1) / rows).alias("accuracy"),
        (F.greatest(high, rows - high) / rows).alias("majority_rate"),
    )
