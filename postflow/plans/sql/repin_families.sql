WITH RECURSIVE uses AS (
  SELECT DISTINCT 'pin ' || unique_id AS pin, 'image ' || image_src AS image
  FROM pin_events
  WHERE unique_id != '' AND starts_with(image_src, 'http')
), links AS (
  SELECT pin AS node, image AS neighbour FROM uses UNION ALL SELECT image, pin FROM uses
), labels(node, label) USING KEY (node) AS (
  SELECT 'pin ' || unique_id, min(event_id) FROM pin_events WHERE unique_id != '' GROUP BY unique_id
  UNION ALL
  SELECT neighbour, min(labels.label)
  FROM labels
  JOIN links USING (node)
  LEFT JOIN recurring.labels AS known ON known.node = neighbour
  WHERE known.label IS NULL OR labels.label < known.label
  GROUP BY neighbour
)
SELECT node[5:] AS unique_id, label AS family_id, count(*) OVER (PARTITION BY label) AS family_size
FROM labels
WHERE starts_with(node, 'pin ')
