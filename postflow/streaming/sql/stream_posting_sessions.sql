WITH posts AS (
  SELECT profile_id,
         timestamp,
         category,
         timestamp > lag(timestamp) OVER (PARTITION BY profile_id ORDER BY timestamp)
                     + INTERVAL 30 MINUTES AS after_pause
  FROM {{decoded_messages}}
  WHERE profile_id IS NOT NULL
), numbered AS (
  SELECT *,
         count(*) FILTER (after_pause) OVER (PARTITION BY profile_id ORDER BY timestamp) AS pauses
  FROM posts
)
SELECT profile_id,
       min(timestamp) AS session_start,
       max(timestamp) AS last_post_at,
       count(*) AS n_pins,
       count(DISTINCT category) AS n_categories
FROM numbered
GROUP BY profile_id, pauses
