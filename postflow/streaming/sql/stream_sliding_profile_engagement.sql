SELECT to_timestamp((floor(epoch(occurred_at) / 900) - quarters_back) * 900) AS window_start,
       profile_id,
       count(*) AS n_interactions,
       count(*) FILTER (lower(kind) = 'view') AS n_views,
       count(*) FILTER (engaged) AS n_engagements
FROM (SELECT *, unnest(range(4)) AS quarters_back FROM {{distinct_interactions}})
WHERE profile_id IS NOT NULL AND occurred_at IS NOT NULL
GROUP BY ALL
