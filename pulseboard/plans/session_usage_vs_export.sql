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
exported AS (
  SELECT user_id, activity_date, daily_active_minutes AS exported_minutes
  FROM silver WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, activity_date ORDER BY exported_at DESC, record_id DESC) = 1
),
dedup AS (
  SELECT * FROM app_sessions QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at) = 1
),
valid AS (
  SELECT session_id, user_id, CAST(timezone('UTC', started_at) AS DATE) AS activity_date,
    lower(trim(surface)) AS surface,
    (epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0 AS duration
  FROM dedup
  WHERE user_id IS NOT NULL AND started_at IS NOT NULL AND ended_at IS NOT NULL AND ended_at >= started_at
),
logged AS (
  SELECT user_id, activity_date, sum(duration) AS session_minutes FROM valid GROUP BY user_id, activity_date
)
SELECT coalesce(e.user_id, l.user_id) AS user_id, coalesce(e.activity_date, l.activity_date) AS activity_date,
  e.exported_minutes, l.session_minutes, e.exported_minutes - l.session_minutes AS minutes_gap,
  e.user_id IS NOT NULL AS in_export, l.user_id IS NOT NULL AS in_sessions
FROM exported e FULL OUTER JOIN logged l ON e.user_id = l.user_id AND e.activity_date = l.activity_date
