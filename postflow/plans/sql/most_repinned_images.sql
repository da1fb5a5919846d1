WITH images AS (
  SELECT image_src,
         count(DISTINCT profile_id) AS n_profiles,
         count(DISTINCT nullif(unique_id, '')) AS n_pins,
         min(timestamp) AS first_posted_at,
         first(profile_id ORDER BY timestamp NULLS LAST, event_id) AS first_profile_id
  FROM pin_events
  WHERE starts_with(image_src, 'http')
  GROUP BY image_src
)
SELECT row_number() OVER (ORDER BY n_profiles DESC, n_pins DESC, image_src)::INTEGER AS rank, *
FROM images
WHERE n_profiles >= 2
QUALIFY rank <= 100
