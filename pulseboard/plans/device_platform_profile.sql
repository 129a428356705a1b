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
),
users AS (
  SELECT user_id, country, age, gender,
    avg(daily_active_minutes) AS avg_daily_minutes,
    avg(sessions_per_day) AS avg_sessions_per_day,
    avg(time_on_reels_per_day) AS avg_reels_time,
    avg(time_on_feed_per_day) AS avg_feed_time,
    avg(average_session_length_minutes) AS avg_session_length,
    avg(user_engagement_score) AS engagement_score
  FROM silver
  GROUP BY user_id, country, age, gender
),
ranked AS (
  SELECT *, percent_rank() OVER (ORDER BY engagement_score DESC NULLS LAST) AS risk_percentile
  FROM users
),
segmentation AS (
  SELECT *, CASE WHEN risk_percentile <= 0.2 THEN 'High'
                 WHEN risk_percentile <= 0.5 THEN 'Medium'
                 ELSE 'Low' END AS addiction_risk_level
  FROM ranked
),
lines AS (
  SELECT *, CASE WHEN device_info IS NULL OR regexp_extract(device_info, '^[^(]*\(([A-Za-z][A-Za-z]*)(?: [0-9][0-9.]*)?; model ', 1) = ''
                 THEN 'unknown'
                 ELSE regexp_extract(device_info, '^[^(]*\(([A-Za-z][A-Za-z]*)(?: [0-9][0-9.]*)?; model ', 1) END AS platform
  FROM silver
),
usage AS (
  SELECT platform, count(*) AS lines, count(DISTINCT user_id) AS users, avg(daily_active_minutes) AS avg_daily_minutes,
    avg(time_on_reels_per_day) AS avg_reels_time, avg(user_engagement_score) AS avg_engagement_score
  FROM lines GROUP BY platform
),
high AS (
  SELECT user_id, max(CASE WHEN addiction_risk_level = 'High' THEN 1 ELSE 0 END) AS high
  FROM segmentation WHERE user_id IS NOT NULL GROUP BY user_id
),
high_users AS (
  SELECT p.platform, CAST(sum(h.high) AS BIGINT) AS high_risk_users
  FROM (SELECT DISTINCT platform, user_id FROM lines WHERE user_id IS NOT NULL) p JOIN high h ON p.user_id = h.user_id
  GROUP BY p.platform
)
SELECT u.platform, u.lines, u.users, u.avg_daily_minutes, u.avg_reels_time, u.avg_engagement_score,
  CAST(coalesce(h.high_risk_users, 0) AS BIGINT) AS high_risk_users,
  CASE WHEN u.users > 0 THEN h.high_risk_users / u.users END AS high_risk_share
FROM usage u LEFT JOIN high_users h ON u.platform = h.platform
