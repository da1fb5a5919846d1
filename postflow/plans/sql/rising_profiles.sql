WITH monthly AS (
  SELECT profile_id,
         date_trunc('month', timestamp AT TIME ZONE 'UTC')::DATE AS month,
         arg_max(followers, timestamp) AS followers
  FROM {{follower_readings}}
  GROUP BY ALL
), compared AS (
  SELECT monthly.*,
         earlier.followers AS previous_followers,
         monthly.followers - earlier.followers AS gain
  FROM monthly
  JOIN monthly AS earlier
    ON earlier.profile_id = monthly.profile_id AND earlier.month = monthly.month - INTERVAL 1 MONTH
)
SELECT month,
       row_number() OVER (PARTITION BY month ORDER BY gain DESC, profile_id)::INTEGER AS rank,
       * EXCLUDE (month),
       gain / nullif(previous_followers, 0) AS growth
FROM compared
WHERE gain > 0
QUALIFY rank <= 20
