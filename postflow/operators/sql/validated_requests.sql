-- Every request with its errors and its pin fields. entries holds only the well-typed values.
WITH objects AS (
  SELECT *, {{strict_object}} AS document FROM (SELECT *, body AS raw_text FROM pin_requests)
), repeating AS (
  SELECT request_id
  FROM objects, json_tree(document) AS node
  GROUP BY request_id, node.parent, node.key
  HAVING count(*) > 1
), parsed AS (
  SELECT *,
         [e.field FOR e IN sent IF e.json_type != 'null'] AS given,
         [{'field': e.field, 'json_type': 'integer', 'text': e.text}
          FOR e IN sent
          IF CASE WHEN e.field IN ('index', 'downloaded')
                  THEN e.json_type = 'integer' OR regexp_full_match(e.text, '[0-9]+')
                  ELSE e.json_type = 'string' END] AS entries
  FROM (SELECT *, {{object_entries}} AS sent FROM objects)
)
SELECT request_id, received_at, profile_id, body, unnest(pin),
       CASE WHEN document IS NULL OR request_id IN (FROM repeating) THEN ['malformed']
            ELSE [if(list_contains(given, name), 'type:', 'missing:') || name
                  FOR name IN json_keys(to_json(pin))
                  IF json_extract_string(to_json(pin), name) IS NULL] END AS errors
FROM (SELECT *, {{decoded_pin}} AS pin FROM parsed)
