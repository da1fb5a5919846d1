SELECT unique_id,
       count(*) AS n_rows,
       count(DISTINCT timestamp) AS n_times,
       count(DISTINCT [category, title, description, tag_list, image_src]) AS n_versions,
       min(timestamp) AS first_seen,
       max(timestamp) AS last_seen,
       CASE WHEN n_versions > 1 THEN 'edit' WHEN n_times > 1 THEN 'repost' ELSE 'retry' END AS kind
FROM pin_events
WHERE unique_id != ''
GROUP BY unique_id
HAVING n_rows > 1
