SELECT (timestamp AT TIME ZONE 'UTC')::DATE AS day,
       wait_minutes,
       count(*) AS n_messages,
       count(*) FILTER (
         arrived_at >= (date_trunc('day', timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')
                       + to_minutes(24 * 60 + wait_minutes)) AS n_missed,
       n_missed / n_messages AS missed_share
FROM (SELECT *, unnest([0, 15, 60, 360, 1440]) AS wait_minutes FROM pin_deliveries)
GROUP BY day, wait_minutes
