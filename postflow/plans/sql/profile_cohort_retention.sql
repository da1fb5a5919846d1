WITH posts AS (
  SELECT profile_id, month, min(month) OVER (PARTITION BY profile_id) AS cohort
  FROM {{dated_events}}
  WHERE profile_id IS NOT NULL AND timestamp IS NOT NULL
), sizes AS (
  SELECT cohort, count(DISTINCT profile_id) AS cohort_size FROM posts GROUP BY cohort
)
SELECT cohort,
       date_diff('month', cohort, month)::INTEGER AS months_since,
       count(DISTINCT profile_id) AS n_active,
       cohort_size,
       n_active / cohort_size AS retention
FROM posts JOIN sizes USING (cohort)
GROUP BY cohort, months_since, cohort_size
