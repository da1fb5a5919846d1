SELECT year,
       category,
       row_number() OVER (
         PARTITION BY year, category
         ORDER BY max(followers) DESC NULLS LAST, count(*) DESC, profile_id)::INTEGER AS rank,
       profile_id,
       handle,
       count(*) AS n_pins,
       max(followers) AS max_followers
FROM {{dated_events}} LEFT JOIN user_profiles USING (profile_id)
WHERE timestamp IS NOT NULL AND category IS NOT NULL AND profile_id IS NOT NULL
GROUP BY year, category, profile_id, handle
QUALIFY rank <= 5
