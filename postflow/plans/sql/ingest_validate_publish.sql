SELECT * EXCLUDE (request_id, received_at, profile_id, body, errors),
       received_at AS timestamp,
       profile_id
FROM {{validated_requests}}
WHERE len(errors) = 0
