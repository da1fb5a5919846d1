SELECT date_trunc('month', occurred_at AT TIME ZONE 'UTC')::DATE AS month,
       category,
       count(*) AS n_interactions,
       count(*) FILTER (lower(kind) = 'view') AS n_views,
       count(*) FILTER (lower(kind) = 'click') AS n_clicks,
       count(*) FILTER (lower(kind) = 'save') AS n_saves,
       count(*) FILTER (lower(kind) = 'share') AS n_shares,
       count(DISTINCT viewer_id) AS n_viewers,
       n_clicks / nullif(n_views, 0) AS clicks_per_view
FROM {{distinct_interactions}} LEFT JOIN {{current_pins}} USING (unique_id)
WHERE occurred_at IS NOT NULL
GROUP BY month, category
