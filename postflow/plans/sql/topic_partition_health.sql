SELECT partition_id,
       min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       max(timestamp) AS newest_at,
       count(*) AS n_messages,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS n_bytes,
       count(*) FILTER (document IS NULL) AS n_undecodable,
       last_offset - first_offset + 1 - n_messages AS n_missing
FROM {{decoded_messages}}
GROUP BY partition_id
