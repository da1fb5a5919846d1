SELECT partition_id, msg_offset, timestamp, profile_id, unnest({{decoded_pin}})
FROM {{decoded_messages}}
