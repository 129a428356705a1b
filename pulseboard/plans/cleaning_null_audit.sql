SELECT 'has_children' AS column_name,
  CAST(count(*) FILTER (WHERE has_children IS NULL) AS BIGINT) AS input_nulls,
  CAST(count(*) FILTER (WHERE has_children IS NOT NULL AND (CASE WHEN lower(trim(has_children)) IN ('yes', 'y', 'true', '1') THEN true WHEN lower(trim(has_children)) IN ('no', 'n', 'false', '0') THEN false END) IS NULL) AS BIGINT) AS nulled_by_cleaning,
  CAST(count(*) FILTER (WHERE (CASE WHEN lower(trim(has_children)) IN ('yes', 'y', 'true', '1') THEN true WHEN lower(trim(has_children)) IN ('no', 'n', 'false', '0') THEN false END) IS NOT NULL) AS BIGINT) AS kept_values
FROM usage_records
UNION ALL
SELECT 'smoking' AS column_name,
  CAST(count(*) FILTER (WHERE smoking IS NULL) AS BIGINT) AS input_nulls,
  CAST(count(*) FILTER (WHERE smoking IS NOT NULL AND (CASE WHEN lower(trim(smoking)) IN ('yes', 'y', 'true', '1') THEN true WHEN lower(trim(smoking)) IN ('no', 'n', 'false', '0') THEN false END) IS NULL) AS BIGINT) AS nulled_by_cleaning,
  CAST(count(*) FILTER (WHERE (CASE WHEN lower(trim(smoking)) IN ('yes', 'y', 'true', '1') THEN true WHEN lower(trim(smoking)) IN ('no', 'n', 'false', '0') THEN false END) IS NOT NULL) AS BIGINT) AS kept_values
FROM usage_records
UNION ALL
SELECT 'uses_premium_features' AS column_name,
  CAST(count(*) FILTER (WHERE uses_premium_features IS NULL) AS BIGINT) AS input_nulls,
  CAST(count(*) FILTER (WHERE uses_premium_features IS NOT NULL AND (CASE WHEN lower(trim(uses_premium_features)) IN ('yes', 'y', 'true', '1') THEN true WHEN lower(trim(uses_premium_features)) IN ('no', 'n', 'false', '0') THEN false END) IS NULL) AS BIGINT) AS nulled_by_cleaning,
  CAST(count(*) FILTER (WHERE (CASE WHEN lower(trim(uses_premium_features)) IN ('yes', 'y', 'true', '1') THEN true WHEN lower(trim(uses_premium_features)) IN ('no', 'n', 'false', '0') THEN false END) IS NOT NULL) AS BIGINT) AS kept_values
FROM usage_records
UNION ALL
SELECT 'two_factor_auth_enabled' AS column_name,
  CAST(count(*) FILTER (WHERE two_factor_auth_enabled IS NULL) AS BIGINT) AS input_nulls,
  CAST(count(*) FILTER (WHERE two_factor_auth_enabled IS NOT NULL AND (CASE WHEN lower(trim(two_factor_auth_enabled)) IN ('yes', 'y', 'true', '1') THEN true WHEN lower(trim(two_factor_auth_enabled)) IN ('no', 'n', 'false', '0') THEN false END) IS NULL) AS BIGINT) AS nulled_by_cleaning,
  CAST(count(*) FILTER (WHERE (CASE WHEN lower(trim(two_factor_auth_enabled)) IN ('yes', 'y', 'true', '1') THEN true WHEN lower(trim(two_factor_auth_enabled)) IN ('no', 'n', 'false', '0') THEN false END) IS NOT NULL) AS BIGINT) AS kept_values
FROM usage_records
UNION ALL
SELECT 'biometric_login_used' AS column_name,
  CAST(count(*) FILTER (WHERE biometric_login_used IS NULL) AS BIGINT) AS input_nulls,
  CAST(count(*) FILTER (WHERE biometric_login_used IS NOT NULL AND (CASE WHEN lower(trim(biometric_login_used)) IN ('yes', 'y', 'true', '1') THEN true WHEN lower(trim(biometric_login_used)) IN ('no', 'n', 'false', '0') THEN false END) IS NULL) AS BIGINT) AS nulled_by_cleaning,
  CAST(count(*) FILTER (WHERE (CASE WHEN lower(trim(biometric_login_used)) IN ('yes', 'y', 'true', '1') THEN true WHEN lower(trim(biometric_login_used)) IN ('no', 'n', 'false', '0') THEN false END) IS NOT NULL) AS BIGINT) AS kept_values
FROM usage_records
UNION ALL
SELECT 'age' AS column_name,
  CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) AS input_nulls,
  CAST(count(*) FILTER (WHERE age IS NOT NULL AND (CASE WHEN age >= 13 AND age <= 90 THEN age END) IS NULL) AS BIGINT) AS nulled_by_cleaning,
  CAST(count(*) FILTER (WHERE (CASE WHEN age >= 13 AND age <= 90 THEN age END) IS NOT NULL) AS BIGINT) AS kept_values
FROM usage_records
UNION ALL
SELECT 'body_mass_index' AS column_name,
  CAST(count(*) FILTER (WHERE body_mass_index IS NULL) AS BIGINT) AS input_nulls,
  CAST(count(*) FILTER (WHERE body_mass_index IS NOT NULL AND (CASE WHEN body_mass_index >= 10 AND body_mass_index <= 60 THEN body_mass_index END) IS NULL) AS BIGINT) AS nulled_by_cleaning,
  CAST(count(*) FILTER (WHERE (CASE WHEN body_mass_index >= 10 AND body_mass_index <= 60 THEN body_mass_index END) IS NOT NULL) AS BIGINT) AS kept_values
FROM usage_records
UNION ALL
SELECT 'sleep_hours_per_night' AS column_name,
  CAST(count(*) FILTER (WHERE sleep_hours_per_night IS NULL) AS BIGINT) AS input_nulls,
  CAST(count(*) FILTER (WHERE sleep_hours_per_night IS NOT NULL AND (CASE WHEN sleep_hours_per_night >= 0 AND sleep_hours_per_night <= 16 THEN sleep_hours_per_night END) IS NULL) AS BIGINT) AS nulled_by_cleaning,
  CAST(count(*) FILTER (WHERE (CASE WHEN sleep_hours_per_night >= 0 AND sleep_hours_per_night <= 16 THEN sleep_hours_per_night END) IS NOT NULL) AS BIGINT) AS kept_values
FROM usage_records
UNION ALL
SELECT 'exercise_hours_per_week' AS column_name,
  CAST(count(*) FILTER (WHERE exercise_hours_per_week IS NULL) AS BIGINT) AS input_nulls,
  CAST(count(*) FILTER (WHERE exercise_hours_per_week IS NOT NULL AND (CASE WHEN exercise_hours_per_week >= 0 AND exercise_hours_per_week <= 40 THEN exercise_hours_per_week END) IS NULL) AS BIGINT) AS nulled_by_cleaning,
  CAST(count(*) FILTER (WHERE (CASE WHEN exercise_hours_per_week >= 0 AND exercise_hours_per_week <= 40 THEN exercise_hours_per_week END) IS NOT NULL) AS BIGINT) AS kept_values
FROM usage_records
UNION ALL
SELECT 'daily_active_minutes' AS column_name,
  CAST(count(*) FILTER (WHERE daily_active_minutes IS NULL) AS BIGINT) AS input_nulls,
  CAST(count(*) FILTER (WHERE daily_active_minutes IS NOT NULL AND (CASE WHEN daily_active_minutes <= 1440 THEN daily_active_minutes END) IS NULL) AS BIGINT) AS nulled_by_cleaning,
  CAST(count(*) FILTER (WHERE (CASE WHEN daily_active_minutes <= 1440 THEN daily_active_minutes END) IS NOT NULL) AS BIGINT) AS kept_values
FROM usage_records
