WITH audiences AS (
  SELECT *, count(*) OVER (PARTITION BY profile_id) AS n_viewers
  FROM (SELECT DISTINCT profile_id, viewer_id FROM pin_interactions WHERE viewer_id != profile_id)
), pairs AS (
  SELECT one.profile_id,
         other.profile_id AS similar_profile_id,
         count(*) AS n_shared,
         n_shared / (one.n_viewers + other.n_viewers - n_shared) AS similarity
  FROM audiences AS one
  JOIN audiences AS other ON one.viewer_id = other.viewer_id AND one.profile_id != other.profile_id
  GROUP BY one.profile_id, other.profile_id, one.n_viewers, other.n_viewers
)
SELECT profile_id,
       row_number() OVER (
         PARTITION BY profile_id ORDER BY similarity DESC, similar_profile_id)::INTEGER AS rank,
       * EXCLUDE (profile_id)
FROM pairs
WHERE n_shared >= 2
QUALIFY rank <= 5
