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
ratio AS (
  SELECT user_id, country, age, avg_daily_minutes, avg_sessions_per_day, avg_feed_time, avg_reels_time,
    avg_session_length,
    CASE WHEN avg_daily_minutes + 0.000001 <> 0 THEN avg_reels_time / (avg_daily_minutes + 0.000001) END AS reels_ratio,
    CASE WHEN avg_daily_minutes + 0.000001 <> 0 THEN avg_feed_time / (avg_daily_minutes + 0.000001) END AS feed_ratio,
    CASE WHEN avg_daily_minutes + 0.000001 <> 0 THEN avg_session_length / (avg_daily_minutes + 0.000001) END AS session_ratio,
    age / 100.0 AS age_scaled,
    CASE WHEN gender = 'Male' THEN 1 ELSE 0 END AS gender_encoded,
    CASE WHEN addiction_risk_level = 'High' THEN 1 ELSE 0 END AS label
  FROM segmentation
)
SELECT user_id, country,
  [CAST(avg_daily_minutes AS DOUBLE), CAST(avg_sessions_per_day AS DOUBLE), CAST(avg_feed_time AS DOUBLE), CAST(avg_reels_time AS DOUBLE),
   CAST(avg_session_length AS DOUBLE), CAST(reels_ratio AS DOUBLE), CAST(feed_ratio AS DOUBLE), CAST(session_ratio AS DOUBLE),
   CAST(age_scaled AS DOUBLE), CAST(gender_encoded AS DOUBLE)] AS features,
  label, CASE WHEN user_id IS NOT NULL AND CAST(('0x' || substr(md5('42:' || CAST(user_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 >= 80 THEN 'test' ELSE 'train' END AS split
FROM ratio WHERE avg_daily_minutes IS NOT NULL AND avg_sessions_per_day IS NOT NULL AND avg_feed_time IS NOT NULL AND avg_reels_time IS NOT NULL AND avg_session_length IS NOT NULL AND reels_ratio IS NOT NULL AND feed_ratio IS NOT NULL AND session_ratio IS NOT NULL AND age_scaled IS NOT NULL AND gender_encoded IS NOT NULL
