WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', activity_date) AS DATE) AS week
  FROM usage_records WHERE user_id IS NOT NULL
),
first_week AS (
  SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id
),
counts AS (
  SELECT f.cohort_week, CAST((a.week - f.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS active_users
  FROM active a JOIN first_week f ON a.user_id = f.user_id
  GROUP BY 1, 2
)
SELECT cohort_week, week_offset,
  max(CASE WHEN week_offset = 0 THEN active_users END) OVER (PARTITION BY cohort_week) AS cohort_users,
  active_users,
  active_users / max(CASE WHEN week_offset = 0 THEN active_users END) OVER (PARTITION BY cohort_week) AS retention
FROM counts
