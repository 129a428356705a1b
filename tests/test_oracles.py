"""Each job against its reference SQL over the same input tables."""

import pytest

from pulseboard.plans import gold, ml, sessions_jobs

JOBS = {
    "user_engagement_rollup": gold.user_engagement_rollup,
    "engagement_score_summary": gold.engagement_score_summary,
    "risk_segmentation": gold.risk_segmentation,
    "tier_distribution": gold.tier_distribution,
    "user_risk_enrichment": gold.user_risk_enrichment,
    "country_engagement": gold.country_engagement,
    "country_engagement_by_user": gold.country_engagement_by_user,
    "user_key_conflicts": gold.user_key_conflicts,
    "headline_kpis": gold.headline_kpis,
    "risk_share": gold.risk_share,
    "behavior_by_risk": gold.behavior_by_risk,
    "country_risk_concentration": gold.country_risk_concentration,
    "risk_by_age_band": gold.risk_by_age_band,
    "reels_heavy_lift": gold.reels_heavy_lift,
    "silver_range_profile": gold.silver_range_profile,
    "cleaning_null_audit": gold.cleaning_null_audit,
    "category_value_profile": gold.category_value_profile,
    "daily_usage_trend": gold.daily_usage_trend,
    "duplicate_line_audit": gold.duplicate_line_audit,
    "export_manifest_audit": gold.export_manifest_audit,
    "late_arrival_profile": gold.late_arrival_profile,
    "top_users_by_lines": gold.top_users_by_lines,
    "high_risk_feature_table": ml.high_risk_feature_table,
    "tier_feature_table": ml.tier_feature_table,
    "ratio_feature_table": ml.ratio_feature_table,
    "tier_label_audit": ml.tier_label_audit,
    "gender_encoding_audit": ml.gender_encoding_audit,
    "binary_label_distribution": ml.binary_label_distribution,
    "keyed_split": ml.keyed_split,
    "split_summary": ml.split_summary,
    "incomplete_feature_rows": ml.incomplete_feature_rows,
    "assembled_features": ml.assembled_features,
    "daily_usage_from_sessions": sessions_jobs.daily_usage_from_sessions,
    "surface_time_by_user": sessions_jobs.surface_time_by_user,
    "session_quality_audit": sessions_jobs.session_quality_audit,
    "hourly_active_users": sessions_jobs.hourly_active_users,
    "session_usage_vs_export": sessions_jobs.session_usage_vs_export,
    "export_delivery_sla": gold.export_delivery_sla,
    "weekly_retention_cohorts": gold.weekly_retention_cohorts,
    "risk_tier_drift": gold.risk_tier_drift,
    "app_version_adoption": sessions_jobs.app_version_adoption,
    "device_platform_profile": gold.device_platform_profile,
    "visits_by_gap": sessions_jobs.visits_by_gap,
    "visits_by_tier": sessions_jobs.visits_by_tier,
}


def test_keyed_split_ignores_layout(spark, sf_mid):
    users = ml.ratio_feature_table(spark, sf_mid).select("user_id")
    from pulseboard.operators.features import with_split

    a = with_split(users.repartition(1)).distinct()
    b = with_split(users.repartition(13, "user_id")).distinct()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    per_user = a.groupBy("user_id").count().where("count > 1").count()
    assert per_user == 0
