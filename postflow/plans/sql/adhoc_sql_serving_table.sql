SELECT category,
       is_image_or_video,
       count(*) AS n_pins,
       count(title) AS n_titled,
       coalesce(sum(len(tag_list)), 0)::BIGINT AS n_tag_items,
       max(follower_count) AS max_followers
FROM {{serving_rows}}
WHERE follower_count >= 1000 AND year(timestamp AT TIME ZONE 'UTC') = 2024
GROUP BY ALL
