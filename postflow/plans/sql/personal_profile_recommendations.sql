WITH posters AS (
  SELECT profile_id,
         first(category ORDER BY n_pins DESC, category) AS category,
         max(followers) AS max_followers
  FROM (SELECT *, count(*) OVER (PARTITION BY profile_id, category) AS n_pins FROM {{dated_events}})
  WHERE profile_id IS NOT NULL AND category IS NOT NULL
  GROUP BY profile_id
)
SELECT viewer_id,
       row_number() OVER (
         PARTITION BY viewer_id ORDER BY max_followers DESC, profile_id)::INTEGER AS rank,
       profile_id,
       category,
       max_followers
FROM (SELECT profile_id AS viewer_id, category FROM posters)
JOIN posters USING (category)
ANTI JOIN pin_interactions USING (viewer_id, profile_id)
WHERE profile_id != viewer_id AND max_followers IS NOT NULL
QUALIFY rank <= 5
