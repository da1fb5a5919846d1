WITH texts AS (
  SELECT follower_count, {{textual_count}} AS shipped_value, {{scaled_count}} AS followers
  FROM pin_events
  WHERE follower_count IS NOT NULL
)
SELECT *,
       CASE WHEN shipped_value IS NULL AND followers IS NULL THEN 'unreadable'
            WHEN shipped_value IS NULL THEN 'lost'
            WHEN followers IS NULL THEN 'spurious'
            ELSE if(shipped_value = followers, 'same', 'wrong') END AS verdict,
       count(*) AS n_rows
FROM texts
GROUP BY ALL
