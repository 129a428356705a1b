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
dedup AS (
  SELECT * FROM app_sessions QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at) = 1
),
valid AS (
  SELECT user_id, device_id, session_id, started_at, ended_at FROM dedup
  WHERE user_id IS NOT NULL AND started_at IS NOT NULL AND ended_at IS NOT NULL AND ended_at >= started_at
),
flagged AS (
  SELECT *, CASE WHEN max(ended_at) OVER w IS NULL
                   OR epoch_us(started_at) - epoch_us(max(ended_at) OVER w) > 1800000000 THEN 1 ELSE 0 END AS is_start
  FROM valid
  WINDOW w AS (PARTITION BY user_id, device_id ORDER BY started_at, session_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
numbered AS (
  SELECT *, CAST(sum(is_start) OVER (PARTITION BY user_id, device_id ORDER BY started_at, session_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS visit_no
  FROM flagged
),
visits AS (
SELECT user_id, device_id, visit_no, min(started_at) AS visit_start, max(ended_at) AS visit_end, count(*) AS sessions,
  sum((epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0) AS session_minutes
FROM numbered GROUP BY user_id, device_id, visit_no
),
tiers AS (
  SELECT user_id, CASE max(CASE addiction_risk_level WHEN 'High' THEN 3 WHEN 'Medium' THEN 2 WHEN 'Low' THEN 1 END)
           WHEN 3 THEN 'High' WHEN 2 THEN 'Medium' WHEN 1 THEN 'Low' END AS addiction_risk_level
  FROM segmentation WHERE user_id IS NOT NULL GROUP BY user_id
),
per_user AS (
  SELECT user_id, count(*) AS visits, sum((epoch_us(visit_end) - epoch_us(visit_start)) / 60000000.0) AS visit_minutes
  FROM visits GROUP BY user_id
)
SELECT t.addiction_risk_level, count(*) AS users, CAST(sum(p.visits) AS BIGINT) AS visits,
  sum(p.visits) / count(*) AS visits_per_user, sum(p.visit_minutes) / sum(p.visits) AS avg_visit_minutes
FROM per_user p LEFT JOIN tiers t ON p.user_id = t.user_id
GROUP BY t.addiction_risk_level
