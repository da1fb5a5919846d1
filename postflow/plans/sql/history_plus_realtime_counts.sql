WITH copies AS (
  SELECT unique_id, timestamp, category, true AS archived, [event_id] AS place FROM pin_events
  UNION ALL
  SELECT unique_id, timestamp, category, false, [partition_id, msg_offset] FROM {{decoded_messages}}
), posts AS (
  SELECT *
  FROM copies
  WHERE unique_id != '' AND timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY unique_id, timestamp ORDER BY archived DESC, place) = 1
)
SELECT year(timestamp AT TIME ZONE 'UTC')::INTEGER AS year,
       category,
       count(*) AS n_pins,
       count(*) FILTER (archived) AS n_archived,
       count(*) FILTER (NOT archived) AS n_topic_only
FROM posts
GROUP BY ALL
