-- A post counts unless its partition has delivered one from an hour or more after the post's day.
WITH posts AS (
  SELECT *,
         date_trunc('day', timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
         max(timestamp) OVER (PARTITION BY partition_id ORDER BY msg_offset) AS newest_so_far,
         max(timestamp) OVER () AS newest
  FROM {{decoded_messages}}
  WHERE profile_id IS NOT NULL
)
SELECT window_start, profile_id, count(*) AS n_pins, max({{scaled_count}}) AS max_followers
FROM posts
WHERE newest_so_far < window_start + INTERVAL 25 HOURS
  AND window_start + INTERVAL 25 HOURS <= newest
GROUP BY window_start, profile_id
