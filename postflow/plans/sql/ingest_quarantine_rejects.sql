SELECT request_id, received_at, profile_id, body, errors
FROM {{validated_requests}}
WHERE len(errors) > 0
