SELECT partition_id,
       msg_offset,
       (timestamp AT TIME ZONE 'UTC')::DATE AS dt,
       timestamp,
       profile_id,
       unnest({{decoded_pin}})
FROM {{decoded_messages}}
WHERE document IS NOT NULL
