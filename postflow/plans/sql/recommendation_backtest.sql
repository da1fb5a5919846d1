WITH recommended AS (
  SELECT day, profile_id
  FROM {{dated_events}}
  WHERE day IS NOT NULL AND profile_id IS NOT NULL
  GROUP BY day, profile_id
  QUALIFY row_number() OVER (
    PARTITION BY day ORDER BY max(followers) DESC NULLS LAST, count(*) DESC, profile_id) <= 10
), received AS (
  SELECT (occurred_at AT TIME ZONE 'UTC')::DATE - 1 AS day, profile_id, count(*) AS n
  FROM {{distinct_interactions}}
  WHERE engaged AND profile_id IS NOT NULL
  GROUP BY ALL
), captured AS (
  SELECT day, count(*) AS n_recommended, count(n) AS n_hits, coalesce(sum(n), 0)::BIGINT AS n_captured
  FROM recommended LEFT JOIN received USING (day, profile_id)
  GROUP BY day
)
SELECT day,
       n_recommended,
       n_hits,
       coalesce(list_sum(counts), 0)::BIGINT AS n_engagements,
       n_captured,
       coalesce(list_sum(counts[1:n_recommended]), 0)::BIGINT AS n_best,
       n_captured / nullif(n_best, 0) AS capture_rate
FROM captured
LEFT JOIN (SELECT day, list(n ORDER BY n DESC) AS counts FROM received GROUP BY day) USING (day)
