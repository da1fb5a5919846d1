WITH weekly AS (
  SELECT date_trunc('week', day)::DATE AS week_start, tag, count(*) AS n_pins
  FROM (SELECT day, unnest({{distinct_tags}}) AS tag FROM {{dated_events}})
  WHERE day IS NOT NULL
  GROUP BY ALL
), compared AS (
  SELECT weekly.*, coalesce(earlier.n_pins, 0) AS n_previous, weekly.n_pins - n_previous AS gain
  FROM weekly
  LEFT JOIN weekly AS earlier
    ON earlier.tag = weekly.tag AND earlier.week_start = weekly.week_start - 7
)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, tag)::INTEGER AS rank,
       tag,
       n_pins,
       n_previous,
       gain
FROM compared
WHERE gain > 0
QUALIFY rank <= 10
