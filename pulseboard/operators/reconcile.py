"""Reconciling the exported daily figures with the raw session log and manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.timecols import hours_between, utc_date
from pulseboard.operators.ingest import latest_per_key

# An export file delivered more than this many hours after its cut is late.
LATE_DELIVERY_HOURS = 24.0


def _week_start(day: F.Column) -> F.Column:
    """Monday of the day's week (dayofweek: Sunday 1 ... Saturday 7)."""
    return F.date_sub(day, ((F.dayofweek(day) + 5) % 7).cast("int"))


def session_usage_vs_export(silver: DataFrame, daily_sessions: DataFrame) -> DataFrame:
    """Per user-day: the current exported minutes beside the minutes in the session log.

    The export side keeps each user-day's latest line (by exported_at, then
    record_id; a partial ``max_by`` aggregate, so a heavily repeated user-day
    is reduced map-side). A full outer join on (user_id, activity_date) keeps
    days that only one source knows. ``minutes_gap`` = exported - logged.
    """
    exported = latest_per_key(
        silver.where(F.col("user_id").isNotNull()).select(
            "user_id", "activity_date", "exported_at", "record_id", "daily_active_minutes"
        )
    ).select("user_id", "activity_date", F.col("daily_active_minutes").alias("exported_minutes"),
             F.lit(True).alias("in_export"))
    logged = daily_sessions.select(
        "user_id", "activity_date", F.col("total_minutes").alias("session_minutes"), F.lit(True).alias("in_sessions")
    )
    joined = exported.join(logged, ["user_id", "activity_date"], "full_outer")
    return joined.select(
        "user_id",
        "activity_date",
        "exported_minutes",
        "session_minutes",
        (F.col("exported_minutes") - F.col("session_minutes")).alias("minutes_gap"),
        F.coalesce("in_export", F.lit(False)).alias("in_export"),
        F.coalesce("in_sessions", F.lit(False)).alias("in_sessions"),
    )


def export_delivery_sla(lines: DataFrame, exports: DataFrame) -> DataFrame:
    """Per producer and UTC week of the cut: files, late files, worst delay and lines carried.

    Lines are counted per export first (one row per file), then joined to
    the manifest, so only one row per file meets the join.
    """
    per_export = lines.groupBy("export_id").agg(F.count(F.lit(1)).alias("lines"))
    delay = hours_between("cut_at", "delivered_at")
    files = exports.select(
        "export_id",
        "source_system",
        _week_start(utc_date("cut_at")).alias("week_start"),
        delay.alias("delay_hours"),
    ).join(per_export, "export_id", "left")
    agg = files.groupBy("source_system", "week_start").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("delay_hours") > LATE_DELIVERY_HOURS).alias("late_files"),
        F.max("delay_hours").alias("max_delay_hours"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )
    return agg.withColumn("late_share", F.col("late_files") / F.col("files"))


def app_version_adoption(lines: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per UTC week and app version: active users in the usage lines and in the session log.

    Each source is reduced to distinct (week, version, user) triples and
    counted, shares are taken over the week's active users of that source,
    and the two sides meet in a full outer join on (week, version).
    """
    def adoption(df: DataFrame, day: F.Column, prefix: str) -> DataFrame:
        triples = df.where(F.col("user_id").isNotNull()).select(
            _week_start(day).alias("week_start"), "app_version", "user_id"
        ).distinct()
        per_version = triples.groupBy("week_start", "app_version").agg(F.count(F.lit(1)).alias(f"{prefix}_users"))
        per_week = triples.groupBy("week_start").agg(F.count_distinct("user_id").alias(f"{prefix}_week_users"))
        joined = per_version.join(per_week, "week_start")
        return joined.select(
            "week_start", "app_version", f"{prefix}_users",
            (F.col(f"{prefix}_users") / F.col(f"{prefix}_week_users")).alias(f"{prefix}_share"),
        )

    a = adoption(lines, F.col("activity_date"), "line")
    b = adoption(sessions.dropDuplicates(["session_id"]), utc_date("started_at"), "session")
    joined = a.join(
        b, [a.week_start.eqNullSafe(b.week_start), a.app_version.eqNullSafe(b.app_version)], "full_outer"
    )
    return joined.select(
        F.coalesce(a.week_start, b.week_start).alias("week_start"),
        F.when(a.week_start.isNotNull(), a.app_version).otherwise(b.app_version).alias("app_version"),
        F.coalesce(a.line_users, F.lit(0)).cast("bigint").alias("line_users"),
        a.line_share,
        F.coalesce(b.session_users, F.lit(0)).cast("bigint").alias("session_users"),
        b.session_share,
    )
