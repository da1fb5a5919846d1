SELECT partition_id, msg_offset, timestamp, profile_id, unique_id, category
FROM {{decoded_messages}}
QUALIFY bool_or(timestamp >= TIMESTAMPTZ '2025-01-02 00:00:00+00')
        OVER (PARTITION BY partition_id ORDER BY msg_offset)
