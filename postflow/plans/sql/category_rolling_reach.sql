WITH pins AS (
  SELECT category, day, profile_id FROM {{dated_events}} WHERE timestamp IS NOT NULL
)
SELECT days.category,
       days.day,
       count(*) FILTER (pins.day = days.day) AS n_pins,
       count(*) AS n_pins_28d,
       count(DISTINCT profile_id) AS n_profiles_28d
FROM (SELECT DISTINCT category, day FROM pins) AS days
JOIN pins ON pins.category = days.category AND pins.day BETWEEN days.day - 27 AND days.day
GROUP BY ALL
