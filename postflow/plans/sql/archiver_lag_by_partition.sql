WITH sent AS (
  SELECT *,
         NOT EXISTS (FROM pin_events AS archived
                     WHERE archived.unique_id = messages.unique_id
                       AND archived.timestamp = messages.timestamp) AS waiting
  FROM {{decoded_messages}} AS messages
  WHERE unique_id != ''
)
SELECT partition_id,
       count(*) AS n_messages,
       count(*) FILTER (waiting) AS n_waiting,
       min(msg_offset) FILTER (waiting) AS replay_from,
       min(timestamp) FILTER (waiting) AS waiting_since
FROM sent
GROUP BY partition_id
