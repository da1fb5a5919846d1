SELECT timestamp, profile_id, unique_id, category, title
FROM {{decoded_messages}}
GROUP BY timestamp, profile_id, value, unique_id, category, title
