WITH RECURSIVE links AS (
  SELECT viewer_id, profile_id, count(*) / sum(count(*)) OVER (PARTITION BY viewer_id) AS share
  FROM {{distinct_interactions}}
  WHERE engaged AND viewer_id != profile_id
  GROUP BY viewer_id, profile_id
), nodes AS (
  SELECT node, count(*) OVER () AS n_nodes
  FROM (SELECT viewer_id AS node FROM links UNION SELECT profile_id FROM links)
), scores AS (
  SELECT 0 AS iteration, node, n_nodes, 1 / n_nodes AS score FROM nodes
  UNION ALL
  SELECT iteration + 1,
         node,
         n_nodes,
         0.15 / n_nodes + 0.85 * (coalesce(received, 0) + (
           SELECT coalesce(sum(score), 0)
           FROM scores WHERE node NOT IN (SELECT viewer_id FROM links)) / n_nodes)
  FROM scores
  LEFT JOIN (SELECT profile_id AS node, sum(score * share) AS received
             FROM scores JOIN links ON viewer_id = node
             GROUP BY profile_id) USING (node)
  WHERE iteration < 20
)
SELECT node AS profile_id,
       score,
       (SELECT count(*) FROM links WHERE links.profile_id = node) AS n_fans
FROM scores
WHERE iteration = 20
