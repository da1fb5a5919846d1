SELECT unique_id, timestamp, partition_id, msg_offset, profile_id, category, title
FROM {{decoded_messages}} ANTI JOIN pin_events USING (unique_id, timestamp)
WHERE unique_id != ''
QUALIFY row_number() OVER (PARTITION BY unique_id, timestamp ORDER BY partition_id, msg_offset) = 1
