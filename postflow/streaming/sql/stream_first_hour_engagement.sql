SELECT partition_id,
       msg_offset,
       posts.unique_id,
       timestamp,
       count(interaction_id) AS n_interactions,
       count(*) FILTER (engaged) AS n_engagements,
       min(occurred_at) AS first_interaction_at
FROM {{decoded_messages}} AS posts
LEFT JOIN {{distinct_interactions}} AS interactions
  ON interactions.unique_id = posts.unique_id
 AND occurred_at >= timestamp
 AND occurred_at < timestamp + INTERVAL 1 HOUR
WHERE posts.unique_id != ''
GROUP BY ALL
