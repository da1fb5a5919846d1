-- Every old archive file with its raw pin fields. document is NULL if it is blank or broken.
WITH texts AS (
       SELECT *, regexp_replace(TRY(decode(content)), '^\x{FEFF}', '') AS raw_text FROM pin_files),
     objects AS (SELECT *, {{strict_object}} AS document FROM texts),
     parsed AS (SELECT *, {{object_entries}} AS entries FROM objects)
SELECT *, coalesce(regexp_full_match(raw_text, '\s*'), false) AS is_blank, unnest({{decoded_pin}})
FROM parsed
