WITH counts AS (
  SELECT follower_count,
         replace(replace(replace(follower_count, 'k', '000'), 'M', '000000'), 'B', '000000000')
           AS spelt_out,
         {{textual_count}}::VARCHAR AS number
  FROM pin_events
  WHERE follower_count != 'User Info Error'
)
SELECT 'null_sentinels' AS rule, 'follower_count' AS field, count(follower_count) AS n_values,
       0 AS n_altered, count(*) FILTER (follower_count = 'User Info Error') AS n_nulled
FROM pin_events
UNION ALL
SELECT 'null_sentinels', 'title', count(title),
       0, count(*) FILTER (title = 'No Title Data Available')
FROM pin_events
UNION ALL
SELECT 'null_sentinels', 'description', count(description),
       0, count(*) FILTER (description = 'No description available Story format')
FROM pin_events
UNION ALL
SELECT 'null_sentinels', 'image_src', count(image_src),
       0, count(*) FILTER (image_src = 'Image src error.')
FROM pin_events
UNION ALL
SELECT 'expand_count_suffix', 'follower_count', count(*),
       count(*) FILTER (spelt_out != follower_count), 0
FROM counts
UNION ALL
SELECT 'lenient_int', 'follower_count', count(*),
       count(*) FILTER (number != spelt_out), count(*) FILTER (number IS NULL)
FROM counts
UNION ALL
SELECT 'split_tags', 'tag_list', count(tag_list), count(*) FILTER (contains(tag_list, ',')), 0
FROM pin_events
UNION ALL
SELECT 'strip_location_label', 'save_location', count(save_location),
       count(*) FILTER (contains(save_location, 'Local save in ')), 0
FROM pin_events
