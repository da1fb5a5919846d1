SELECT event_id,
       unique_id,
       timestamp,
       CASE WHEN day >= DATE '2024-01-01' AND day < DATE '2024-07-01' THEN followers
            ELSE {{textual_count}} END AS follower_count
FROM {{dated_events}}
