WITH last_values AS (
  SELECT timestamp, unnest(entry)
  FROM {{decoded_messages}}, unnest(entries) WITH ORDINALITY AS listed(entry, place)
  QUALIFY row_number() OVER (PARTITION BY partition_id, msg_offset, entry.field ORDER BY place) = 1
)
SELECT field,
       json_type,
       count(*) AS n_messages,
       min(timestamp) AS first_seen,
       max(timestamp) AS last_seen,
       (json_type = 'integer' AND field IN ('index', 'downloaded'))
       OR (json_type = 'string' AND field IN (
         'category', 'unique_id', 'title', 'description', 'follower_count', 'tag_list',
         'is_image_or_video', 'image_src', 'save_location')) AS expected
FROM last_values
GROUP BY field, json_type
