"""Gold rollups: per user, per country, per day.

Every rollup is a hash aggregate with a partial (map-side) phase, so a key
that holds a third of all lines -- the shared account -- collapses to one
partial row per input partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulseboard.schemas import SCORE_COLUMN, TIER_COLUMN, USER_KEYS, USER_MEASURES


def user_engagement(silver: DataFrame, keys: list[str] = USER_KEYS, measures=USER_MEASURES) -> DataFrame:
    """Average daily usage and engagement per (user_id, country, age, gender).

    NULL is a key value of its own; NULL measures are skipped.
    """
    return silver.groupBy(*keys).agg(*[F.avg(src).alias(out) for src, out in measures])


def score_summary(users: DataFrame, col: str = SCORE_COLUMN) -> DataFrame:
    """Minimum, maximum and mean engagement score over the user rows."""
    return users.agg(
        F.min(col).alias("min_score"), F.max(col).alias("max_score"), F.avg(col).alias("avg_score")
    )


def _pct(high: F.Column, total: F.Column) -> F.Column:
    """round(high / total * 100, 2) in that operation order; NULL when total is 0."""
    return F.round(F.try_divide(high.cast("double"), total.cast("double")) * F.lit(100.0), 2)


def country_engagement(enriched: DataFrame) -> DataFrame:
    """Per country over enriched rows, with high-risk rows counted as rows.

    ``total_users`` counts distinct ids but ``high_risk_users`` counts rows,
    so a user with several rollup rows can push the percentage above 100.
    """
    agg = enriched.groupBy("country").agg(
        F.count_distinct("user_id").alias("total_users"),
        F.avg("avg_daily_minutes").alias("avg_daily_minutes"),
        F.avg("avg_sessions_per_day").alias("avg_sessions_per_day"),
        F.avg(SCORE_COLUMN).alias("avg_engagement_score"),
        F.sum(F.when(F.col(TIER_COLUMN) == "High", F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("high_risk_users"),
    )
    return agg.withColumn("high_risk_percentage", _pct(F.col("high_risk_users"), F.col("total_users")))


def _per_user_then_group(rows: DataFrame, group: list[str], means: list[tuple[str, str]]) -> DataFrame:
    """Distinct users, distinct high-risk users and row means per group, without Expand.

    Two distinct counts in one aggregate make Spark replicate every row once
    per distinct expression before the shuffle. Here rows are first reduced
    to one per (group, user) -- carrying partial sums and counts and whether
    the user has a High row -- and the second aggregate counts those.
    """
    per_user = rows.groupBy(*group, "user_id").agg(
        *[F.sum(src).alias(f"{out}__sum") for src, out in means],
        *[F.count(src).alias(f"{out}__n") for src, out in means],
        F.max((F.col(TIER_COLUMN) == "High").cast("int")).alias("__high"),
    )
    known = F.col("user_id").isNotNull()
    return per_user.groupBy(*group).agg(
        F.count("user_id").alias("total_users"),
        *[F.try_divide(F.sum(f"{out}__sum"), F.sum(f"{out}__n").cast("double")).alias(out) for _, out in means],
        F.count_if(known & (F.col("__high") == 1)).alias("high_risk_users"),
    )


def country_engagement_by_user(segmented: DataFrame) -> DataFrame:
    """Per country, high-risk share counted by distinct users (never above 100)."""
    means = [("avg_daily_minutes", "avg_daily_minutes"), ("avg_sessions_per_day", "avg_sessions_per_day"),
             (SCORE_COLUMN, "avg_engagement_score")]
    agg = _per_user_then_group(segmented, ["country"], means)
    agg = agg.select("country", "total_users", "avg_daily_minutes", "avg_sessions_per_day",
                     "avg_engagement_score", "high_risk_users")
    return agg.withColumn("high_risk_percentage", _pct(F.col("high_risk_users"), F.col("total_users")))


def rank_countries(countries: DataFrame) -> DataFrame:
    """Order by high-risk percentage (desc, NULLs last), then country (NULL last).

    One row per country, so the global sort is over a few hundred rows at most;
    ``rank_position`` comes from that sort.
    """
    w = Window.orderBy(F.col("high_risk_percentage").desc_nulls_last(), F.col("country").asc_nulls_last())
    return countries.withColumn("rank_position", F.row_number().over(w).cast("int")).orderBy("rank_position")


def daily_usage_trend(silver: DataFrame) -> DataFrame:
    """Per activity day: lines, distinct active users and mean cleaned usage."""
    return silver.groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("user_id").alias("active_users"),
        F.avg("daily_active_minutes").alias("avg_daily_minutes"),
        F.avg("time_on_reels_per_day").alias("avg_reels_time"),
        F.avg("user_engagement_score").alias("avg_engagement_score"),
    )


def user_key_conflicts(users: DataFrame) -> DataFrame:
    """Users whose rollup rows disagree on country, age or gender.

    NULL counts as one value, so each value is wrapped in a one-field array.
    The values are gathered in sets, which no user outgrows: there are only
    so many countries, ages and genders. Several distinct counts in one
    aggregate would copy every row for each of them.
    """
    def values(col: str) -> F.Column:
        return F.size(F.collect_set(F.array(F.col(col)))).cast("bigint")

    agg = users.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("key_sets"),
        values("country").alias("countries"),
        values("age").alias("ages"),
        values("gender").alias("genders"),
    )
    return agg.where(F.col("key_sets") > 1)


def weekly_retention_cohorts(silver: DataFrame) -> DataFrame:
    """Users by the week of their first activity, and the share active in each later week.

    Lines are first reduced to distinct (user, week) pairs (a partial
    aggregate, so the shared account becomes one row per week), the first
    week per user comes from those pairs, and the per-cohort counts are a
    join of two per-user tables and one aggregate. Weeks start on Monday.
    """
    day = F.col("activity_date")
    week = F.date_sub(day, ((F.dayofweek(day) + 5) % 7).cast("int"))
    active = silver.where(F.col("user_id").isNotNull()).select("user_id", week.alias("week")).distinct()
    first = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    counts = (
        active.join(first, "user_id")
        .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    # One row per (cohort, offset): a few hundred rows per year of data.
    cohort = F.max(F.when(F.col("week_offset") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return counts.select(
        "cohort_week",
        "week_offset",
        cohort.alias("cohort_users"),
        "active_users",
        (F.col("active_users") / cohort).alias("retention"),
    )
