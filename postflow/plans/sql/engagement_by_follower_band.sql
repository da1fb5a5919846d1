WITH interactions AS {{distinct_interactions}},
known AS (
  SELECT interaction_id, followers
  FROM interactions ASOF JOIN {{follower_readings}} AS readings
    ON readings.profile_id = interactions.profile_id AND occurred_at >= readings.timestamp
)
SELECT if(followers = 0, 0, ('1' || repeat('0', length(followers::VARCHAR) - 1))::BIGINT) AS band,
       count(*) AS n_interactions,
       count(*) FILTER (engaged) AS n_engagements,
       count(DISTINCT profile_id) AS n_profiles,
       n_engagements / n_interactions AS engagement_rate
FROM interactions LEFT JOIN known USING (interaction_id)
GROUP BY band
