WITH monthly AS (
  SELECT user_id, CAST(date_trunc('month', activity_date) AS DATE) AS month, avg(user_engagement_score) AS score
  FROM usage_records WHERE user_id IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT *, percent_rank() OVER (PARTITION BY month ORDER BY score DESC NULLS LAST) AS pct FROM monthly
),
tiers AS (
  SELECT user_id, month,
    CASE WHEN pct <= 0.2 THEN 'High' WHEN pct <= 0.5 THEN 'Medium' ELSE 'Low' END AS tier
  FROM ranked
)
SELECT a.month AS from_month, b.month AS to_month, a.tier AS from_tier, b.tier AS to_tier, count(*) AS users
FROM tiers a JOIN tiers b ON a.user_id = b.user_id AND b.month = CAST(a.month + INTERVAL 1 MONTH AS DATE)
GROUP BY 1, 2, 3, 4
