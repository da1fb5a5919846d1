WITH hourly AS (
  SELECT date_trunc('hour', timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
         category,
         count(*) AS n_pins
  FROM {{decoded_messages}}
  GROUP BY ALL
), compared AS (
  SELECT *,
         (SELECT coalesce(sum(n_pins), 0)::BIGINT
          FROM hourly AS earlier
          WHERE earlier.category = hourly.category
            AND earlier.hour_start >= hourly.hour_start - INTERVAL 24 HOURS
            AND earlier.hour_start < hourly.hour_start) AS n_previous_24h
  FROM hourly
)
SELECT *
FROM compared
WHERE category IS NOT NULL
  AND n_pins >= 3
  AND 6 * n_pins > n_previous_24h
  AND hour_start >= (SELECT min(hour_start) FROM hourly) + INTERVAL 24 HOURS
