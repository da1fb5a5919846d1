-- Each profile's messages and largest follower number per UTC day.
SELECT date_trunc('day', timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       profile_id,
       count(*) AS n_pins,
       max({{scaled_count}}) AS max_followers
FROM {{decoded_messages}}
WHERE profile_id IS NOT NULL
GROUP BY window_start, profile_id
