-- The archive with the UTC calendar of each row and its true follower number.
SELECT *,
       (timestamp AT TIME ZONE 'UTC')::DATE AS day,
       date_trunc('month', timestamp AT TIME ZONE 'UTC')::DATE AS month,
       year(timestamp AT TIME ZONE 'UTC')::INTEGER AS year,
       {{scaled_count}} AS followers
FROM pin_events
