"""Gold-layer jobs: rollups, tiers, country reports and dashboard figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseboard.operators import audits, reports
from pulseboard.operators.approx import approx_distinct_users_by_country as _approx_distinct
from pulseboard.operators.approx import approx_minutes_quantiles as _approx_quantiles
from pulseboard.operators.audits import (
    duplicate_line_audit as _duplicates,
    export_manifest_audit as _manifest,
    late_arrival_profile as _late,
    top_users_by_lines as _top_users,
)
from pulseboard.operators.cleaning import (
    category_value_profile as _category_profile,
    cleaning_null_audit as _null_audit,
    range_profile,
)
from pulseboard.operators.joins import attach_risk
from pulseboard.operators.ranking import approx_risk_tiers as _approx_tiers
from pulseboard.operators.reconcile import export_delivery_sla as _sla
from pulseboard.operators.rollups import (
    country_engagement as _country,
    country_engagement_by_user as _country_by_user,
    daily_usage_trend as _daily_trend,
    rank_countries,
    score_summary,
    user_key_conflicts as _key_conflicts,
    weekly_retention_cohorts as _cohorts,
)
from pulseboard.plans.layers import (
    GOLD_COUNTRIES,
    GOLD_USERS,
    lake_for,
    segmentation,
    silver_lines,
    user_rows,
)
from pulseboard.sources.tables import read_exports, read_usage_lines


def user_engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold user table: average daily usage per user and demographic key."""
    lake = lake_for(spark, data_dir)
    return lake.overwrite(user_rows(spark, data_dir), GOLD_USERS)


def engagement_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and mean per-user engagement score."""
    return score_summary(user_rows(spark, data_dir))


def risk_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and rebuild the risk segmentation table from raw lines."""
    return segmentation(spark, data_dir, rebuild=True)


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """User rows per risk tier."""
    return reports.tier_distribution(segmentation(spark, data_dir))


def user_risk_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach tiers to the gold user table by user id, overwriting it in place."""
    lake = lake_for(spark, data_dir)
    lake.overwrite(user_rows(spark, data_dir), GOLD_USERS)
    users = lake.read(GOLD_USERS)
    enriched = attach_risk(users, segmentation(spark, data_dir))
    return lake.replace_from_itself(enriched, GOLD_USERS)


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return attach_risk(user_rows(spark, data_dir), segmentation(spark, data_dir))


def country_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-country rollup of the enriched (fanned-out) user rows, high-risk rows counted as rows."""
    lake = lake_for(spark, data_dir)
    return lake.overwrite(_country(_enriched(spark, data_dir)), GOLD_COUNTRIES)


def country_engagement_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-country rollup counted by distinct users, without join fan-out."""
    lake = lake_for(spark, data_dir)
    return lake.overwrite(_country_by_user(segmentation(spark, data_dir)), GOLD_COUNTRIES)


def country_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries ordered by their share of high-risk users, from raw lines."""
    return rank_countries(_country_by_user(segmentation(spark, data_dir)))


def user_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose lines disagree on country, age or gender."""
    return _key_conflicts(user_rows(spark, data_dir))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard headline: total users, high-risk users, mean daily minutes, high-risk share."""
    return reports.headline_kpis(segmentation(spark, data_dir))


def risk_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and percentage per risk tier."""
    return reports.risk_share(segmentation(spark, data_dir))


def behavior_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily, reels, feed and session time per risk tier."""
    return reports.behavior_by_risk(segmentation(spark, data_dir))


def country_risk_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: high-risk rate and its share of all high-risk rows."""
    return reports.country_risk_concentration(segmentation(spark, data_dir))


def risk_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-risk rate per age band."""
    return reports.risk_by_age_band(segmentation(spark, data_dir))


def reels_heavy_lift(spark: SparkSession, data_dir: str, threshold: float = 60.0) -> DataFrame:
    """High-risk rate above and at or below a reels-time threshold, and their ratio."""
    return reports.reels_heavy_lift(segmentation(spark, data_dir), threshold)


def approx_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk tiers from an approximate score distribution (no global sort)."""
    return _approx_tiers(user_rows(spark, data_dir))


def approx_distinct_users_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and estimated distinct users per country (sketch; exact for small countries)."""
    return _approx_distinct(read_usage_lines(spark, data_dir))


def approx_minutes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of cleaned daily minutes per country, from sketches."""
    return _approx_quantiles(silver_lines(spark, data_dir))


def silver_range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of cleaned age, sleep and body-mass index."""
    return range_profile(silver_lines(spark, data_dir))


def cleaning_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned column: values missing on arrival, values the rules nulled, values kept."""
    return _null_audit(read_usage_lines(spark, data_dir))


def category_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count of every cleaned category, flag and country value, to spot unmerged spellings."""
    return _category_profile(silver_lines(spark, data_dir))


def daily_usage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per activity day: lines, distinct active users and mean cleaned usage."""
    return _daily_trend(silver_lines(spark, data_dir))


def duplicate_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-days delivered as more than one line: re-deliveries versus conflicting versions."""
    return _duplicates(read_usage_lines(spark, data_dir))


def export_manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, repeats, days covered, delivery delay and late lines."""
    return _manifest(read_usage_lines(spark, data_dir), read_exports(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per activity day: lines on time and late (more than two days after the day)."""
    return _late(read_usage_lines(spark, data_dir))


def top_users_by_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 users with the most lines: shared or automated accounts that skew rollups."""
    return _top_users(read_usage_lines(spark, data_dir))


def device_platform_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage and High-tier users per device platform read from the device text."""
    return reports.device_platform_profile(silver_lines(spark, data_dir), segmentation(spark, data_dir))


def risk_tier_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users moving between risk tiers from one activity month to the next."""
    return reports.risk_tier_drift(silver_lines(spark, data_dir))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohorts by first activity week and their retention in later weeks."""
    return _cohorts(silver_lines(spark, data_dir))


def export_delivery_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per producer and week: export files, late deliveries and lines carried."""
    return _sla(read_usage_lines(spark, data_dir), read_exports(spark, data_dir))


def late_line_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many user-day figures change per activity day when late or corrected lines arrive."""
    return audits.late_line_impact(silver_lines(spark, data_dir))
