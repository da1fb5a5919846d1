SELECT partition_id,
       msg_offset,
       timestamp,
       profile_id,
       max(timestamp) OVER (PARTITION BY partition_id ORDER BY msg_offset) AS newest_before,
       epoch_us(newest_before) - epoch_us(timestamp) AS late_by_us
FROM pin_messages
QUALIFY late_by_us > 3600000000
