SELECT * FROM {{daily_profile_popularity}}
