SELECT partition_id,
       lag(msg_offset) OVER in_line + 1 AS first_missing,
       msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER in_line - 1 AS n_missing,
       lag(timestamp) OVER in_line AS time_before,
       timestamp AS time_after
FROM pin_messages
WINDOW in_line AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY n_missing > 0
