WITH dedup AS (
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
)
SELECT user_id, device_id, visit_no, min(started_at) AS visit_start, max(ended_at) AS visit_end, count(*) AS sessions,
  sum((epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0) AS session_minutes
FROM numbered GROUP BY user_id, device_id, visit_no
