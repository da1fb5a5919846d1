SELECT CASE WHEN archived_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 1
            WHEN archived_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 2
            ELSE 3 END AS run_no,
       month,
       count(*) AS n_rows,
       count(nullif(title, 'No Title Data Available')) AS n_titled,
       min(event_id) AS min_event_id,
       max(event_id) AS max_event_id
FROM {{dated_events}}
GROUP BY ALL
