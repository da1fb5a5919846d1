WITH arrivals AS (
  SELECT arrived_at AS resumed_at, lag(arrived_at) OVER (ORDER BY arrived_at) AS stalled_from
  FROM pin_deliveries
)
SELECT stalled_from, resumed_at, count(*) AS n_held_up, min(timestamp) AS oldest_posted_at
FROM arrivals
JOIN pin_deliveries ON date_trunc('minute', arrived_at) = date_trunc('minute', resumed_at)
WHERE resumed_at > stalled_from + INTERVAL 1 HOUR AND arrived_at > timestamp + INTERVAL 1 HOUR
GROUP BY stalled_from, resumed_at
HAVING max(timestamp) > stalled_from
