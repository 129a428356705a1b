WITH silver AS (
  SELECT record_id, export_id, exported_at, user_id, activity_date, country,
    CASE WHEN age >= 13 AND age <= 90 THEN age END AS age,
    array_to_string(list_transform(string_split(trim(gender), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS gender,
    array_to_string(list_transform(string_split(trim(income_level), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS income_level,
    array_to_string(list_transform(string_split(trim(education_level), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS education_level,
    array_to_string(list_transform(string_split(trim(employment_status), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS employment_status,
    array_to_string(list_transform(string_split(trim(relationship_status), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS relationship_status,
    array_to_string(list_transform(string_split(trim(urban_rural), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS urban_rural,
    CASE WHEN lower(trim(has_children)) IN ('yes', 'y', 'true', '1') THEN true WHEN lower(trim(has_children)) IN ('no', 'n', 'false', '0') THEN false END AS has_children,
    CASE WHEN lower(trim(smoking)) IN ('yes', 'y', 'true', '1') THEN true WHEN lower(trim(smoking)) IN ('no', 'n', 'false', '0') THEN false END AS smoking,
    CASE WHEN lower(trim(uses_premium_features)) IN ('yes', 'y', 'true', '1') THEN true WHEN lower(trim(uses_premium_features)) IN ('no', 'n', 'false', '0') THEN false END AS uses_premium_features,
    CASE WHEN lower(trim(two_factor_auth_enabled)) IN ('yes', 'y', 'true', '1') THEN true WHEN lower(trim(two_factor_auth_enabled)) IN ('no', 'n', 'false', '0') THEN false END AS two_factor_auth_enabled,
    CASE WHEN lower(trim(biometric_login_used)) IN ('yes', 'y', 'true', '1') THEN true WHEN lower(trim(biometric_login_used)) IN ('no', 'n', 'false', '0') THEN false END AS biometric_login_used,
    CASE WHEN body_mass_index >= 10 AND body_mass_index <= 60 THEN body_mass_index END AS body_mass_index,
    CASE WHEN sleep_hours_per_night >= 0 AND sleep_hours_per_night <= 16 THEN sleep_hours_per_night END AS sleep_hours_per_night,
    CASE WHEN exercise_hours_per_week >= 0 AND exercise_hours_per_week <= 40 THEN exercise_hours_per_week END AS exercise_hours_per_week,
    CASE WHEN daily_active_minutes <= 1440 THEN daily_active_minutes END AS daily_active_minutes,
    sessions_per_day, time_on_reels_per_day, time_on_feed_per_day,
    average_session_length_minutes, user_engagement_score, app_version, device_info
  FROM usage_records
)
SELECT 'gender' AS column_name, CAST(gender AS VARCHAR) AS value, count(*) AS lines FROM silver GROUP BY 2
UNION ALL
SELECT 'income_level' AS column_name, CAST(income_level AS VARCHAR) AS value, count(*) AS lines FROM silver GROUP BY 2
UNION ALL
SELECT 'education_level' AS column_name, CAST(education_level AS VARCHAR) AS value, count(*) AS lines FROM silver GROUP BY 2
UNION ALL
SELECT 'employment_status' AS column_name, CAST(employment_status AS VARCHAR) AS value, count(*) AS lines FROM silver GROUP BY 2
UNION ALL
SELECT 'relationship_status' AS column_name, CAST(relationship_status AS VARCHAR) AS value, count(*) AS lines FROM silver GROUP BY 2
UNION ALL
SELECT 'urban_rural' AS column_name, CAST(urban_rural AS VARCHAR) AS value, count(*) AS lines FROM silver GROUP BY 2
UNION ALL
SELECT 'has_children' AS column_name, CAST(has_children AS VARCHAR) AS value, count(*) AS lines FROM silver GROUP BY 2
UNION ALL
SELECT 'smoking' AS column_name, CAST(smoking AS VARCHAR) AS value, count(*) AS lines FROM silver GROUP BY 2
UNION ALL
SELECT 'uses_premium_features' AS column_name, CAST(uses_premium_features AS VARCHAR) AS value, count(*) AS lines FROM silver GROUP BY 2
UNION ALL
SELECT 'two_factor_auth_enabled' AS column_name, CAST(two_factor_auth_enabled AS VARCHAR) AS value, count(*) AS lines FROM silver GROUP BY 2
UNION ALL
SELECT 'biometric_login_used' AS column_name, CAST(biometric_login_used AS VARCHAR) AS value, count(*) AS lines FROM silver GROUP BY 2
UNION ALL
SELECT 'country' AS column_name, CAST(country AS VARCHAR) AS value, count(*) AS lines FROM silver GROUP BY 2
