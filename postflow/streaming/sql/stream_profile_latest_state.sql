SELECT profile_id,
       handle,
       country,
       count(*) AS n_pins,
       min(timestamp) AS first_seen,
       max(timestamp) AS last_seen,
       last(reported ORDER BY timestamp, partition_id, msg_offset) FILTER (reported IS NOT NULL)
         AS followers
FROM (SELECT *, {{scaled_count}} AS reported FROM {{decoded_messages}})
LEFT JOIN user_profiles USING (profile_id)
WHERE profile_id IS NOT NULL
GROUP BY ALL
