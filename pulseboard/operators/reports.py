"""Dashboard reports over tiered user rows.

Each report takes the risk column as an argument, so it runs on the exact
segmentation tiers or on model predictions (``addiction_risk_label``).
All are one hash aggregate; shares over the grouped result use a window on
that result, which has one row per group (a handful of tiers, bands or
countries), never one per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulseboard.functions.encodings import age_band, tier_from_percentile
from pulseboard.operators.ranking import grouped_percent_rank, grouped_rows_ahead
from pulseboard.schemas import TIER_COLUMN


def tier_distribution(seg: DataFrame, risk_col: str = TIER_COLUMN) -> DataFrame:
    """User rows per risk tier."""
    return seg.groupBy(risk_col).agg(F.count(F.lit(1)).alias("users"))


def headline_kpis(df: DataFrame, risk_col: str = TIER_COLUMN) -> DataFrame:
    """Total users, high-risk users, mean daily minutes and the high-risk share."""
    # One row per user first (partial sums, and whether any row is High), so
    # the two distinct counts need no row replication.
    per_user = df.groupBy("user_id").agg(
        F.sum("avg_daily_minutes").alias("m_sum"),
        F.count("avg_daily_minutes").alias("m_n"),
        F.max((F.col(risk_col) == "High").cast("int")).alias("high"),
    )
    out = per_user.agg(
        F.count("user_id").alias("total_users"),
        F.count_if(F.col("user_id").isNotNull() & (F.col("high") == 1)).alias("high_risk_users"),
        F.try_divide(F.sum("m_sum"), F.sum("m_n").cast("double")).alias("avg_daily_minutes"),
    )
    return out.withColumn(
        "high_risk_share", F.try_divide(F.col("high_risk_users").cast("double"), F.col("total_users").cast("double"))
    )


def risk_share(df: DataFrame, risk_col: str = TIER_COLUMN) -> DataFrame:
    """Rows and percentage (2 decimals, half-up) per risk level."""
    counts = df.groupBy(risk_col).agg(F.count(F.lit(1)).alias("users"))
    total = F.sum("users").over(Window.partitionBy())
    return counts.withColumn("percentage", F.round(F.col("users") / total * F.lit(100.0), 2))


def behavior_by_risk(df: DataFrame, risk_col: str = TIER_COLUMN) -> DataFrame:
    """Mean daily, reels, feed and session time per risk level."""
    return df.groupBy(risk_col).agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("avg_daily_minutes").alias("avg_daily_minutes"),
        F.avg("avg_reels_time").alias("avg_reels_time"),
        F.avg("avg_feed_time").alias("avg_feed_time"),
        F.avg("avg_session_length").alias("avg_session_length"),
    )


def country_risk_concentration(df: DataFrame, risk_col: str = TIER_COLUMN) -> DataFrame:
    """Per country: high-risk rate and the country's share of all high-risk rows."""
    counts = df.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(risk_col) == "High").alias("high_risk_rows"),
    )
    all_high = F.sum("high_risk_rows").over(Window.partitionBy())
    return counts.select(
        "country",
        "rows",
        "high_risk_rows",
        (F.col("high_risk_rows") / F.col("rows")).alias("high_risk_rate"),
        F.try_divide(F.col("high_risk_rows").cast("double"), all_high.cast("double")).alias("share_of_high_risk"),
    )


def risk_by_age_band(df: DataFrame, risk_col: str = TIER_COLUMN) -> DataFrame:
    """High-risk rate per age band (13-17, 18-24, 25-34, 35-49, 50+, unknown)."""
    counts = df.groupBy(age_band("age").alias("age_band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(risk_col) == "High").alias("high_risk_rows"),
    )
    return counts.withColumn("high_risk_rate", F.col("high_risk_rows") / F.col("rows"))


def reels_heavy_lift(df: DataFrame, threshold: float = 60.0, risk_col: str = TIER_COLUMN) -> DataFrame:
    """High-risk rate above and at-or-below a reels-time threshold, and their ratio."""
    reels = F.col("avg_reels_time")
    high = F.col(risk_col) == "High"
    heavy = reels > F.lit(threshold)
    light = reels <= F.lit(threshold)
    out = df.where(reels.isNotNull()).agg(
        F.count_if(heavy).alias("heavy_rows"),
        F.count_if(heavy & high).alias("heavy_high"),
        F.count_if(light).alias("light_rows"),
        F.count_if(light & high).alias("light_high"),
    )
    # An empty input aggregates to one row of zeros; rates are then NULL.
    heavy_rate = F.try_divide(F.col("heavy_high").cast("double"), F.col("heavy_rows").cast("double"))
    light_rate = F.try_divide(F.col("light_high").cast("double"), F.col("light_rows").cast("double"))
    return out.select(
        F.lit(float(threshold)).alias("threshold"),
        "heavy_rows",
        heavy_rate.alias("heavy_high_rate"),
        "light_rows",
        light_rate.alias("light_high_rate"),
        F.try_divide(heavy_rate, light_rate).alias("lift"),
    )


def accuracy_by_segment(scored: DataFrame) -> DataFrame:
    """Held-out accuracy per country, age band and gender.

    ``scored`` carries ``country``, ``age``, ``gender``, ``label`` and
    ``prediction``. The three segmentations are unpivoted with ``stack`` in
    the scan stage, then aggregated in one shuffle.
    """
    correct = (F.col("prediction") == F.col("label").cast("double")).cast("int")
    narrow = scored.select(
        F.col("country").alias("s_country"),
        age_band("age").alias("s_band"),
        F.col("gender").alias("s_gender"),
        correct.alias("correct"),
    )
    long = narrow.selectExpr(
        "stack(3, 'country', s_country, 'age_band', s_band, 'gender', s_gender) AS (segment_type, segment_value)",
        "correct",
    )
    counts = long.groupBy("segment_type", "segment_value").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("correct").cast("bigint").alias("correct"),
    )
    return counts.withColumn("accuracy", F.col("correct") / F.col("rows"))


def risk_tier_drift(silver: DataFrame, high: float = 0.20, medium: float = 0.50) -> DataFrame:
    """How many users move between tiers from one activity month to the next.

    Each user's mean engagement score per month is ranked within the month
    (distributed grouped percent rank) and tiered with the usual cuts; the
    tiers of consecutive months are paired by a join on (user, month), which
    is one-to-one because both sides hold one row per user and month.
    """
    monthly = silver.where(F.col("user_id").isNotNull()).groupBy(
        "user_id", F.trunc("activity_date", "month").alias("month")
    ).agg(F.avg("user_engagement_score").alias("score"))
    ranked = grouped_percent_rank(monthly, ["month"], "score", "pct")
    tiers = ranked.select("user_id", "month", tier_from_percentile("pct", high, medium).alias("tier"))
    prev = tiers.select(
        "user_id", F.col("month").alias("from_month"), F.col("tier").alias("from_tier"),
        F.add_months("month", 1).alias("to_month"),
    )
    nxt = tiers.select("user_id", F.col("month").alias("to_month"), F.col("tier").alias("to_tier"))
    pairs = prev.join(nxt, ["user_id", "to_month"])
    return pairs.groupBy("from_month", "to_month", "from_tier", "to_tier").agg(F.count(F.lit(1)).alias("users"))


# Platform inside the device description: "SocialApp/<version> (<platform>[ <os version>]; model ...".
# Anything else, crash dumps included, is "unknown".
PLATFORM_PATTERN = r"^[^(]*\(([A-Za-z][A-Za-z]*)(?: [0-9][0-9.]*)?; model "


def device_platform(device_info: str = "device_info") -> F.Column:
    """Platform named in the whole device description, or 'unknown'."""
    found = F.regexp_extract(F.col(device_info), PLATFORM_PATTERN, 1)
    return F.when(F.col(device_info).isNull() | (found == ""), F.lit("unknown")).otherwise(found)


def device_platform_profile(silver: DataFrame, seg: DataFrame, risk_col: str = TIER_COLUMN) -> DataFrame:
    """Per device platform: lines, users, mean cleaned usage and users in the High tier.

    The platform is read from each line's full device text by a JVM regular
    expression. Lines are aggregated per platform (map-side partial sums);
    distinct (platform, user) pairs meet a one-row-per-user High flag in a
    join on the user id, so no user is counted twice on a platform.
    """
    lines = silver.withColumn("platform", device_platform())
    usage = lines.groupBy("platform").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("user_id").alias("users"),
        F.avg("daily_active_minutes").alias("avg_daily_minutes"),
        F.avg("time_on_reels_per_day").alias("avg_reels_time"),
        F.avg("user_engagement_score").alias("avg_engagement_score"),
    )
    high = seg.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max((F.col(risk_col) == "High").cast("int")).alias("high")
    )
    pairs = lines.where(F.col("user_id").isNotNull()).select("platform", "user_id").distinct()
    high_users = pairs.join(high, "user_id").groupBy("platform").agg(
        F.sum("high").cast("bigint").alias("high_risk_users")
    )
    out = usage.join(high_users, "platform", "left")
    return out.select(
        "platform", "lines", "users", "avg_daily_minutes", "avg_reels_time", "avg_engagement_score",
        F.coalesce("high_risk_users", F.lit(0)).cast("bigint").alias("high_risk_users"),
        F.try_divide(F.col("high_risk_users").cast("double"), F.col("users").cast("double")).alias("high_risk_share"),
    )


def prediction_dashboard(predictions: DataFrame, risk_col: str = "addiction_risk_label", threshold: float = 60.0) -> DataFrame:
    """All dashboard figures by section: everyone, country, age band and short-video time.

    Each row counts once in every section. One row per user and item comes
    first, so distinct users need no second shuffle of the rows.
    """
    section = lambda name, item: F.struct(F.lit(name).alias("section"), item.cast("string").alias("item"))
    reels = F.when(F.col("avg_reels_time") > threshold, f"over {threshold:g}").otherwise(f"up to {threshold:g}")
    sections = F.array(
        section("all", F.lit("all")), section("country", F.col("country")), section("age_band", age_band("age")), section("reels_time", reels)
    )
    high = F.coalesce(F.col(risk_col) == "High", F.lit(False))
    minutes = F.col("avg_daily_minutes")
    per_user = (
        predictions.select("user_id", minutes, high.alias("high"), F.inline(sections))
        .groupBy("section", "item", "user_id")
        .agg(
            F.count(F.lit(1)).alias("rows"), F.sum(minutes).alias("m_sum"), F.count(minutes).alias("m_n"),
            F.count_if("high").alias("high_rows"),
            F.sum(F.when(F.col("high"), minutes)).alias("h_sum"), F.count(F.when(F.col("high"), minutes)).alias("h_n"),
        )
    )
    out = per_user.groupBy("section", "item").agg(
        F.sum("rows").alias("rows"),
        F.count("user_id").alias("total_users"),
        F.try_divide(F.sum("m_sum"), F.sum("m_n").cast("double")).alias("avg_daily_minutes"),
        F.sum("high_rows").alias("high_risk_rows"),
        F.count_if(F.col("user_id").isNotNull() & (F.col("high_rows") > 0)).alias("high_risk_users"),
        F.try_divide(F.sum("h_sum"), F.sum("h_n").cast("double")).alias("high_risk_avg_minutes"),
    )
    # A section's rows add up to the whole input.
    all_high = F.sum("high_risk_rows").over(Window.partitionBy("section"))
    return out.select(
        "section", "item", "rows", "total_users", "avg_daily_minutes", "high_risk_rows", "high_risk_users",
        (F.col("high_risk_rows") / F.col("rows")).alias("high_risk_rate"),
        "high_risk_avg_minutes",
        F.try_divide(F.col("high_risk_rows").cast("double"), all_high.cast("double")).alias("share_of_high_risk"),
    )


def reliability_by_threshold(scored: DataFrame, goal: float = 0.80, thresholds: range = range(5, 100, 5)) -> DataFrame:
    """Precision and recall of class 1 when rows above each probability threshold (in percent) are flagged.

    One pass over the rows: each falls into the histogram cell between two
    thresholds, and a threshold's figures are the sums of the cells above it.
    """
    probability = F.element_at("probability", 2)
    cuts = F.array(*[F.lit(t / 100.0) for t in thresholds])
    cell = F.size(F.filter(cuts, lambda t: probability > t))
    cells = scored.groupBy(cell.alias("cell")).agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("high"))
    # At most one row per cell from here on; every row is also above "no threshold", position 0.
    above = cells.select(F.explode(F.sequence(F.lit(0), "cell")).alias("position"), "rows", "high")
    sums = above.groupBy("position").agg(F.sum("rows").alias("flagged"), F.sum("high").alias("correct"))
    listed = scored.sparkSession.createDataFrame([(k, t) for k, t in enumerate(thresholds, 1)], "position int, threshold_percent int")
    total = sums.where("position = 0").agg(F.coalesce(F.sum("correct"), F.lit(0)).alias("high_rows"))
    zero = lambda c: F.coalesce(c, F.lit(0))
    out = listed.join(sums, "position", "left").join(F.broadcast(total)).select(
        "threshold_percent", "high_rows", zero("flagged").alias("flagged_rows"), zero("correct").alias("correct_rows")
    )
    share = lambda of: F.try_divide(F.col("correct_rows").cast("double"), F.col(of).cast("double"))
    return out.withColumn("precision", share("flagged_rows")).withColumn("recall", share("high_rows")).withColumn(
        "meets_goal", F.coalesce(F.col("precision") >= goal, F.lit(False))
    )


def risk_by_feature_fifth(rows: DataFrame, features: list[str]) -> DataFrame:
    """High-risk rate in each fifth of the rows by value, for every feature.

    NULL values are left out, equal values share a fifth and NaN is the
    highest value. Rows are reduced to distinct (feature, value) counts before
    they are ranked, all features at once.
    """
    pairs = ", ".join(f"'{f}', CAST(`{f}` AS DOUBLE)" for f in features)
    long = rows.selectExpr("label", f"stack({len(features)}, {pairs}) AS (feature, score)").where("score IS NOT NULL")
    counts = long.groupBy("feature", "score").agg(F.count(F.lit(1)).alias("cnt"), F.count_if(F.col("label") == 1).alias("high"))
    ranked = grouped_rows_ahead(counts.checkpoint(eager=True), ["feature"])
    fifth = F.expr("CAST(1 + 5 * (n_group - rows_ahead - cnt) DIV n_group AS INT)")
    return (
        ranked.groupBy("feature", fifth.alias("fifth"))
        .agg(F.sum("cnt").alias("rows"), F.min("score").alias("min_value"), F.max("score").alias("max_value"), F.sum("high").alias("high_risk_rows"))
        .withColumn("high_risk_rate", F.col("high_risk_rows") / F.col("rows"))
    )
