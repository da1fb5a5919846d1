WITH pins AS (
  SELECT min(month) AS month, last(category ORDER BY timestamp, event_id) AS category
  FROM {{dated_events}}
  WHERE unique_id != '' AND timestamp IS NOT NULL
  GROUP BY unique_id
)
SELECT month, category, count(*) AS n_pins FROM pins GROUP BY ALL
