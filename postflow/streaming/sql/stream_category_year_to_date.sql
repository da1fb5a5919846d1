SELECT year,
       category,
       row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, category)::INTEGER AS rank,
       count(*) AS n_pins,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share,
       max(timestamp) AS last_seen
FROM (SELECT *, year(timestamp AT TIME ZONE 'UTC')::INTEGER AS year FROM {{decoded_messages}})
WHERE category IS NOT NULL
GROUP BY year, category
