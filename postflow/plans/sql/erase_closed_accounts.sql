WITH stored AS (
  SELECT unnest(['archive', 'serving']) AS store, timestamp, profile_id, NULL AS viewer_id
  FROM pin_events
  UNION ALL
  SELECT 'interactions', occurred_at, profile_id, viewer_id FROM pin_interactions
), marked AS (
  SELECT *,
         profile_id IS NOT NULL AND profile_id NOT IN (SELECT profile_id FROM user_profiles) AS gone,
         viewer_id IS NOT NULL AND viewer_id NOT IN (SELECT profile_id FROM user_profiles) AS hidden
  FROM stored
)
SELECT store,
       date_trunc('month', timestamp AT TIME ZONE 'UTC')::DATE AS month,
       count(*) FILTER (gone) AS n_deleted,
       count(*) FILTER (hidden AND NOT gone) AS n_anonymised,
       count(*) FILTER (NOT gone) AS n_left,
       len(list_distinct(flatten(list(if(gone, [], [profile_id, if(hidden, NULL, viewer_id)])))))
         AS n_ids_left
FROM marked
GROUP BY store, month
