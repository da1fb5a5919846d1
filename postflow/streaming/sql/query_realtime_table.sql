SELECT date_trunc('hour', timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       is_image_or_video,
       count(*) AS n_pins,
       count(DISTINCT nullif(unique_id, '')) AS n_distinct_pins,
       coalesce(sum(len(tag_list)), 0)::BIGINT AS n_tag_items,
       max(follower_count) AS max_followers
FROM {{realtime_rows}}
WHERE downloaded = 1
GROUP BY ALL
