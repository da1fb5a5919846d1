SELECT window_start,
       row_number() OVER (
         PARTITION BY window_start
         ORDER BY max_followers DESC NULLS LAST, n_pins DESC, profile_id)::INTEGER AS rank,
       * EXCLUDE (window_start)
FROM {{daily_profile_popularity}}
QUALIFY rank <= 10
