WITH posters AS (
  SELECT category, last(followers ORDER BY timestamp NULLS FIRST, event_id) AS followers
  FROM {{dated_events}}
  WHERE category IS NOT NULL AND profile_id IS NOT NULL AND followers IS NOT NULL
  GROUP BY category, profile_id
)
SELECT category,
       count(*) AS n_profiles,
       list_sort(list(followers))[ceil(n_profiles * 50 / 100)::BIGINT] AS p50,
       list_sort(list(followers))[ceil(n_profiles * 90 / 100)::BIGINT] AS p90,
       list_sort(list(followers))[ceil(n_profiles * 99 / 100)::BIGINT] AS p99,
       max(followers) AS max_followers,
       avg(followers) AS mean_followers
FROM posters
GROUP BY category
