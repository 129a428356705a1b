"""Jobs over the raw app session log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseboard.operators import sessions as ses
from pulseboard.operators.reconcile import app_version_adoption as _adoption
from pulseboard.operators.reconcile import session_usage_vs_export as _vs_export
from pulseboard.plans.layers import segmentation, silver_lines
from pulseboard.sources.tables import read_sessions, read_usage_lines


def daily_usage_from_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and UTC day: sessions, total, reels and feed minutes, mean length."""
    return ses.daily_usage_from_sessions(read_sessions(spark, data_dir))


def surface_time_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: minutes on each app surface and the reels share."""
    return ses.surface_time_by_user(read_sessions(spark, data_dir))


def session_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start date: repeated deliveries, unclosed, backwards, userless and late sessions."""
    return ses.session_quality_audit(read_sessions(spark, data_dir))


def hourly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour and surface: distinct active users and sessions."""
    return ses.hourly_active_users(read_sessions(spark, data_dir))


def session_usage_vs_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported daily minutes against the minutes the session log shows, per user-day."""
    daily = ses.daily_usage_from_sessions(read_sessions(spark, data_dir))
    return _vs_export(silver_lines(spark, data_dir), daily)


def app_version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly share of active users per app version, in usage lines and session log."""
    return _adoption(read_usage_lines(spark, data_dir), read_sessions(spark, data_dir))


def visits_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits rebuilt from the session log by a 30-minute inactivity gap, per user and device."""
    return ses.visits_by_gap(read_sessions(spark, data_dir))


def visits_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per user and mean visit length for each risk tier."""
    return ses.visits_by_tier(ses.visits_by_gap(read_sessions(spark, data_dir)), segmentation(spark, data_dir))
