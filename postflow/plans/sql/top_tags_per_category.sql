WITH pins AS (
  SELECT category, tag_list, count(*) OVER (PARTITION BY category) AS pins_of_category
  FROM pin_events
  WHERE category IS NOT NULL
)
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, tag)::INTEGER AS rank,
       tag,
       count(*) AS n_pins,
       count(*) / pins_of_category AS share
FROM (SELECT *, unnest({{distinct_tags}}) AS tag FROM pins)
GROUP BY category, tag, pins_of_category
QUALIFY rank <= 10
