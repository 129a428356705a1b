"""How long users of each risk tier stay active."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulseboard.schemas import TIER_COLUMN

TIERS = ["Low", "Medium", "High"]


def highest_tiers(seg: DataFrame, risk_col: str = TIER_COLUMN) -> DataFrame:
    """(user_id, tier): the highest tier among each user's rows."""
    place = F.array_position(F.array(*[F.lit(t) for t in TIERS]), F.col(risk_col))
    highest = seg.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.max(place).cast("int").alias("place"))
    return highest.where("place > 0").select("user_id", F.element_at(F.array(*[F.lit(t) for t in TIERS]), F.col("place")).alias(risk_col))


def survival_by_tier(lines: DataFrame, seg: DataFrame, gap: int = 28, risk_col: str = TIER_COLUMN) -> DataFrame:
    """Per risk tier and week since the first active day: the share of users still active, after Kaplan and Meier.

    A user counts as lost after ``gap`` days without activity before the
    latest day of ``lines``. Of the others it isn't known yet when they
    leave; they count among those at risk for as long as they were seen.
    Lines are reduced to one row per user before the join, and to one per tier
    and week before anything is ordered.
    """
    latest = F.lit(lines.agg(F.max("activity_date")).first()[0]).cast("date")
    users = lines.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("activity_date").alias("first"), F.max("activity_date").alias("last"))
    lifetimes = users.select(
        "user_id",
        F.floor(F.datediff("last", "first") / 7).cast("int").alias("week"),
        (F.datediff(latest, F.col("last")) > gap).cast("bigint").alias("lost"),
    )
    ended = lifetimes.join(highest_tiers(seg, risk_col), "user_id").groupBy(risk_col, "week").agg(F.count(F.lit(1)).alias("users"), F.sum("lost").alias("lost_users"))
    weeks = ended.groupBy(risk_col).agg(F.explode(F.sequence(F.lit(0), F.max("week"))).alias("week"))
    by_week = Window.partitionBy(risk_col).orderBy("week")
    counted = weeks.join(ended, [risk_col, "week"], "left").select(
        risk_col,
        "week",
        F.sum(F.coalesce("users", F.lit(0))).over(by_week.rowsBetween(0, Window.unboundedFollowing)).alias("at_risk"),
        F.coalesce("lost_users", F.lit(0)).cast("bigint").alias("lost_users"),
    )
    stay = 1 - F.col("lost_users") / F.col("at_risk")
    return counted.withColumn("still_active", F.product(stay).over(by_week.rowsBetween(Window.unboundedPreceding, 0)))
