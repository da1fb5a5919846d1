SELECT ['both', 'category', 'media', 'all'][grouping(category, is_image_or_video) + 1] AS level,
       category,
       is_image_or_video,
       count(*) AS n_pins,
       count(DISTINCT nullif(unique_id, '')) AS n_distinct_pins,
       count(DISTINCT profile_id) AS n_profiles
FROM pin_events
GROUP BY CUBE (category, is_image_or_video)
