WITH line_triples AS (
  SELECT DISTINCT CAST(date_trunc('week', activity_date) AS DATE) AS week_start, app_version, user_id
  FROM usage_records WHERE user_id IS NOT NULL
),
dedup AS (
  SELECT * FROM app_sessions QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at) = 1
),
session_triples AS (
  SELECT DISTINCT CAST(date_trunc('week', CAST(timezone('UTC', started_at) AS DATE)) AS DATE) AS week_start, app_version, user_id
  FROM dedup WHERE user_id IS NOT NULL
),
line_weeks AS (
  SELECT week_start, count(DISTINCT user_id) AS n FROM line_triples GROUP BY 1
),
session_weeks AS (
  SELECT week_start, count(DISTINCT user_id) AS n FROM session_triples GROUP BY 1
),
a AS (
  SELECT t.week_start, t.app_version, count(*) AS line_users, count(*) / any_value(w.n) AS line_share
  FROM line_triples t JOIN line_weeks w ON t.week_start = w.week_start GROUP BY 1, 2
),
b AS (
  SELECT t.week_start, t.app_version, count(*) AS session_users, count(*) / any_value(w.n) AS session_share
  FROM session_triples t JOIN session_weeks w ON t.week_start = w.week_start GROUP BY 1, 2
)
SELECT coalesce(a.week_start, b.week_start) AS week_start,
  CASE WHEN a.week_start IS NOT NULL THEN a.app_version ELSE b.app_version END AS app_version,
  CAST(coalesce(a.line_users, 0) AS BIGINT) AS line_users, a.line_share,
  CAST(coalesce(b.session_users, 0) AS BIGINT) AS session_users, b.session_share
FROM a FULL OUTER JOIN b ON a.week_start IS NOT DISTINCT FROM b.week_start AND a.app_version IS NOT DISTINCT FROM b.app_version
