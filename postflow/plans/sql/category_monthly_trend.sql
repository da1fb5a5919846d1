WITH counts AS (
  SELECT category, month, count(*) AS n
  FROM {{dated_events}}
  WHERE timestamp IS NOT NULL AND category IS NOT NULL
  GROUP BY ALL
), grid AS (
  SELECT category,
         unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH)
                 FROM counts))::DATE AS month
  FROM (SELECT DISTINCT category FROM counts)
), filled AS (
  SELECT category, month, coalesce(n, 0) AS n_pins
  FROM grid LEFT JOIN counts USING (category, month)
)
SELECT *,
       n_pins / nullif(sum(n_pins) OVER (PARTITION BY month), 0) AS share,
       n_pins - lag(n_pins) OVER (PARTITION BY category ORDER BY month) AS change,
       sum(n_pins) OVER (PARTITION BY category, year(month) ORDER BY month)::BIGINT AS year_to_date
FROM filled
