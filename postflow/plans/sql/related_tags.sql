WITH uses AS (
  SELECT *, count(*) OVER (PARTITION BY tag) AS n_pins
  FROM (SELECT event_id, unnest({{distinct_tags}}) AS tag FROM pin_events)
)
SELECT one.tag,
       row_number() OVER (PARTITION BY one.tag ORDER BY count(*) DESC, other.tag)::INTEGER AS rank,
       other.tag AS related_tag,
       count(*) AS n_both,
       n_both / one.n_pins AS confidence,
       confidence / (other.n_pins / (SELECT count(DISTINCT event_id) FROM uses)) AS lift
FROM uses AS one JOIN uses AS other ON one.event_id = other.event_id AND one.tag != other.tag
GROUP BY one.tag, other.tag, one.n_pins, other.n_pins
HAVING n_both >= 3
QUALIFY rank <= 5
