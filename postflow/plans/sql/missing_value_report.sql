WITH cells AS (
  FROM (SELECT date_trunc('month', timestamp AT TIME ZONE 'UTC')::DATE AS month,
               COLUMNS(* EXCLUDE (event_id, timestamp, profile_id, archived_at))::VARCHAR
        FROM pin_events)
  UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (month))))
)
SELECT month,
       field,
       count(*) AS n_rows,
       count(*) FILTER (text IS NULL) AS n_null,
       count(*) FILTER (text = '') AS n_empty,
       count(*) FILTER (text = CASE field
         WHEN 'follower_count' THEN 'User Info Error'
         WHEN 'title' THEN 'No Title Data Available'
         WHEN 'description' THEN 'No description available Story format'
         WHEN 'image_src' THEN 'Image src error.' END) AS n_placeholder,
       (n_null + n_empty + n_placeholder) / n_rows AS missing_share
FROM cells
GROUP BY month, field
