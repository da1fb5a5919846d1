-- What the last record of each profile and instant says about its followers.
SELECT profile_id, timestamp, arg_max(followers, event_id) AS followers
FROM {{dated_events}}
WHERE profile_id IS NOT NULL AND timestamp IS NOT NULL AND followers IS NOT NULL
GROUP BY profile_id, timestamp
