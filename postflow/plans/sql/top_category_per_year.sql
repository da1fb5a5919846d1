SELECT year,
       row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, category)::INTEGER AS rank,
       category,
       count(*) AS n_pins
FROM {{dated_events}}
WHERE timestamp IS NOT NULL AND category IS NOT NULL
GROUP BY year, category
QUALIFY rank = 1
