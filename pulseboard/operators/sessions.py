"""Usage measures derived from the raw app session log.

Sessions arrive twice at times (identical copies), may never close, may end
before they start and may reach the collector days late. Deduplication is
a hash aggregate on ``session_id`` (a partial aggregate drops copies inside
each input partition before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulseboard.functions.timecols import minutes_between, utc_date, utc_hour_start

# Surfaces broken out in per-user reports; anything else counts as "other".
NAMED_SURFACES = ["reels", "feed", "stories", "explore", "messages"]
# A session received more than this long after it started is too late.
LATE_AFTER_SECONDS = 3 * 86400


def dedupe_sessions(sessions: DataFrame) -> DataFrame:
    """Keep one row per session_id; copies are identical, so any one will do."""
    return sessions.dropDuplicates(["session_id"])


def surface_norm(c: str = "surface") -> F.Column:
    """Surface trimmed of spaces and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(F.col(c)))


def is_late(started: str = "started_at", received: str = "received_at") -> F.Column:
    """True when the log line reached the collector more than 3 days after start."""
    return (F.unix_micros(F.col(received)) - F.unix_micros(F.col(started))) > F.lit(LATE_AFTER_SECONDS * 1_000_000)


def valid_sessions(sessions: DataFrame) -> DataFrame:
    """Closed, forward sessions of a known user, with date, surface and duration."""
    ok = (
        F.col("user_id").isNotNull()
        & F.col("started_at").isNotNull()
        & F.col("ended_at").isNotNull()
        & (F.col("ended_at") >= F.col("started_at"))
    )
    return sessions.where(ok).select(
        "session_id",
        "user_id",
        utc_date("started_at").alias("activity_date"),
        surface_norm().alias("surface"),
        minutes_between("started_at", "ended_at").alias("duration"),
    )


def _minutes_on(surface: str) -> F.Column:
    return F.sum(F.when(F.col("surface") == surface, F.col("duration")).otherwise(F.lit(0.0)))


def daily_usage(valid: DataFrame) -> DataFrame:
    """Per user and UTC day: sessions, total, reels and feed minutes, mean length."""
    agg = valid.groupBy("user_id", "activity_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("duration").alias("total_minutes"),
        _minutes_on("reels").alias("reels_minutes"),
        _minutes_on("feed").alias("feed_minutes"),
    )
    return agg.withColumn("avg_session_minutes", F.col("total_minutes") / F.col("sessions"))


def daily_usage_from_sessions(sessions: DataFrame) -> DataFrame:
    """Daily usage measures from the raw session log."""
    return daily_usage(valid_sessions(dedupe_sessions(sessions)))


def surface_time_by_user(sessions: DataFrame) -> DataFrame:
    """Per user: minutes on each named surface, other minutes, total and reels share."""
    valid = valid_sessions(dedupe_sessions(sessions))
    named = F.col("surface").isin(*NAMED_SURFACES)
    agg = valid.groupBy("user_id").agg(
        *[_minutes_on(s).alias(f"{s}_minutes") for s in NAMED_SURFACES],
        F.sum(F.when(named, F.lit(0.0)).otherwise(F.col("duration"))).alias("other_minutes"),
    )
    parts = [f"{s}_minutes" for s in NAMED_SURFACES] + ["other_minutes"]
    total = sum((F.col(c) for c in parts[1:]), F.col(parts[0]))
    agg = agg.withColumn("total_minutes", total)
    return agg.withColumn(
        "reels_share", F.when(F.col("total_minutes") != 0, F.col("reels_minutes") / F.col("total_minutes"))
    )


def session_quality_audit(sessions: DataFrame) -> DataFrame:
    """Per UTC start date: lines, repeats and problem counts over distinct sessions.

    One aggregate on session_id (copies share their start, so their date)
    followed by one on the date.
    """
    per_session = sessions.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("started_at").alias("started_at"),
        F.first("ended_at", ignorenulls=False).alias("ended_at"),
        F.first("user_id", ignorenulls=False).alias("user_id"),
        F.first("received_at").alias("received_at"),
    )
    agg = per_session.groupBy(utc_date("started_at").alias("session_date")).agg(
        F.sum("copies").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("distinct_sessions"),
        F.count_if(F.col("ended_at").isNull()).alias("unclosed"),
        F.count_if(F.col("ended_at") < F.col("started_at")).alias("backwards"),
        F.count_if(F.col("user_id").isNull()).alias("no_user"),
        F.count_if(is_late()).alias("late"),
    )
    return agg.select(
        "session_date",
        "lines",
        "distinct_sessions",
        (F.col("lines") - F.col("distinct_sessions")).alias("repeated_lines"),
        "unclosed",
        "backwards",
        "no_user",
        "late",
    )


def hourly_active_users(sessions: DataFrame) -> DataFrame:
    """Per UTC hour and normalised surface: distinct users and sessions."""
    known = dedupe_sessions(sessions).where(F.col("user_id").isNotNull())
    return known.groupBy(
        utc_hour_start("started_at").alias("window_start"), surface_norm().alias("surface")
    ).agg(
        F.count_distinct("user_id").alias("active_users"),
        # Rows are unique per session after deduplication.
        F.count(F.lit(1)).alias("sessions"),
    )


# Inactivity that ends a visit: a session starting more than this long after
# every earlier session of the same user and device has ended opens a new visit.
VISIT_GAP_MINUTES = 30


def visits_by_gap(sessions: DataFrame, gap_minutes: float = VISIT_GAP_MINUTES) -> DataFrame:
    """Rebuild visits from the session log by an inactivity gap, per user and device.

    Windows run per (user, device, UTC day), so an account that holds a large
    share of the log is spread over its days; the days are stitched together
    through a per-(user, device, day) summary (one row per day), whose prefix
    maximum of end times and prefix count of visit starts carry across
    midnight. The result is the same as one ordered pass per user and device.
    """
    keys = ["user_id", "device_id"]
    s = dedupe_sessions(sessions).where(
        F.col("user_id").isNotNull()
        & F.col("started_at").isNotNull()
        & F.col("ended_at").isNotNull()
        & (F.col("ended_at") >= F.col("started_at"))
    ).select(*keys, "session_id", "started_at", "ended_at", utc_date("started_at").alias("day"))
    order = [F.col("started_at"), F.col("session_id")]
    in_day = Window.partitionBy(*keys, "day").orderBy(*order)
    earlier_in_day = in_day.rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumn("prev_end_in_day", F.max("ended_at").over(earlier_in_day))

    null_safe = [F.col(k).eqNullSafe(F.col("__" + k)) for k in keys] + [F.col("day") == F.col("__day")]
    cond = null_safe[0]
    for c in null_safe[1:]:
        cond = cond & c

    def attach(df: DataFrame, summary: DataFrame, cols: list[str]) -> DataFrame:
        renamed = summary.select(*[F.col(k).alias("__" + k) for k in keys], F.col("day").alias("__day"), *cols)
        return df.join(renamed, cond, "left").drop(*["__" + k for k in keys], "__day")

    # One row per (user, device, day): the latest end of all earlier days.
    per_day = s.groupBy(*keys, "day").agg(F.max("ended_at").alias("day_end"))
    by_day = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_day.select(*keys, "day", F.max("day_end").over(by_day).alias("carry_end"))
    s = attach(s, carry, ["carry_end"])
    prev_end = F.greatest(F.col("prev_end_in_day"), F.col("carry_end"))
    gap = F.lit(gap_minutes * 60_000_000.0)
    starts = prev_end.isNull() | ((F.unix_micros("started_at") - F.unix_micros(prev_end)) > gap)
    s = s.withColumn("is_start", starts.cast("int"))

    # Visit numbers: starts in earlier days plus a running count inside the day.
    day_starts = s.groupBy(*keys, "day").agg(F.sum("is_start").alias("n_starts"))
    offsets = day_starts.select(
        *keys, "day", F.coalesce(F.sum("n_starts").over(by_day), F.lit(0)).alias("starts_before")
    )
    s = attach(s, offsets, ["starts_before"])
    s = s.withColumn(
        "visit_no",
        (F.col("starts_before") + F.sum("is_start").over(in_day.rowsBetween(Window.unboundedPreceding, 0))).cast("bigint"),
    )
    return s.groupBy(*keys, "visit_no").agg(
        F.min("started_at").alias("visit_start"),
        F.max("ended_at").alias("visit_end"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum(minutes_between("started_at", "ended_at")).alias("session_minutes"),
    )


def visits_by_tier(visits: DataFrame, seg: DataFrame, risk_col: str = "addiction_risk_level") -> DataFrame:
    """Per risk tier: users with visits, visits per user and mean visit length.

    A user's tier is the highest among their segmentation rows (High, then
    Medium, then Low), reduced to one row per user before the join, so the
    join on the user id never multiplies visits.
    """
    rank = F.when(F.col(risk_col) == "High", 3).when(F.col(risk_col) == "Medium", 2).when(F.col(risk_col) == "Low", 1)
    tiers = seg.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.max(rank).alias("t")).select(
        "user_id",
        F.when(F.col("t") == 3, "High").when(F.col("t") == 2, "Medium").when(F.col("t") == 1, "Low").alias(risk_col),
    )
    length = minutes_between("visit_start", "visit_end")
    per_user = visits.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("visits"), F.sum(length).alias("visit_minutes")
    )
    joined = per_user.join(tiers, "user_id", "left")
    out = joined.groupBy(risk_col).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("visits").cast("bigint").alias("visits"),
        F.sum("visit_minutes").alias("visit_minutes"),
    )
    return out.select(
        risk_col, "users", "visits",
        (F.col("visits") / F.col("users")).alias("visits_per_user"),
        (F.col("visit_minutes") / F.col("visits")).alias("avg_visit_minutes"),
    )
