SELECT year,
       category,
       row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, category)::INTEGER AS rank,
       count(*) AS n_pins,
       count(nullif(title, 'No Title Data Available')) AS n_titled,
       sum(len(string_split(tag_list, ',')))::BIGINT AS n_tag_items,
       sum({{textual_count}})::BIGINT AS sum_followers
FROM (SELECT *, year(received_at AT TIME ZONE 'UTC')::INTEGER AS year FROM {{validated_requests}})
WHERE len(errors) = 0
GROUP BY year, category
