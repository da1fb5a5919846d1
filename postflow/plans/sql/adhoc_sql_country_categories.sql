SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, category)::INTEGER AS rank,
       category,
       count(*) AS n_pins,
       count(DISTINCT profile_id) AS n_profiles,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM {{dated_events}} LEFT JOIN user_profiles USING (profile_id)
WHERE year = 2024 AND category IS NOT NULL
GROUP BY country, category
QUALIFY rank <= 3
