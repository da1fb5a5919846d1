WITH requests AS (
  SELECT (received_at AT TIME ZONE 'UTC')::DATE AS day,
         if(len(errors) = 0, ['accepted'], errors) AS outcomes,
         count(*) OVER (PARTITION BY day) AS requests_of_day
  FROM {{validated_requests}}
)
SELECT day, outcome, count(*) AS n_requests, count(*) / requests_of_day AS share
FROM (SELECT *, unnest(outcomes) AS outcome FROM requests)
GROUP BY day, outcome, requests_of_day
