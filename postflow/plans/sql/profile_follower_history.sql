WITH marked AS (
  SELECT *,
         followers IS DISTINCT FROM
           lag(followers) OVER (PARTITION BY profile_id ORDER BY timestamp) AS changes
  FROM {{follower_readings}}
), placed AS (
  SELECT *,
         max(timestamp) FILTER (changes) OVER (PARTITION BY profile_id ORDER BY timestamp)
           AS valid_from
  FROM marked
)
SELECT profile_id,
       valid_from,
       lead(valid_from) OVER (PARTITION BY profile_id ORDER BY valid_from) AS valid_to,
       followers,
       count(*) AS n_readings
FROM placed
GROUP BY profile_id, valid_from, followers
