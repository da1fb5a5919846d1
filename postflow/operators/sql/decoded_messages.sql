-- Every message with its raw pin fields. document is NULL if the message is undecodable.
WITH texts AS (SELECT *, TRY(decode(value)) AS raw_text FROM pin_messages),
     objects AS (SELECT *, {{strict_object}} AS document FROM texts),
     parsed AS (SELECT *, {{object_entries}} AS entries FROM objects)
SELECT *, unnest({{decoded_pin}}) FROM parsed
