-- The latest archive row of each pin.
SELECT *
FROM pin_events
WHERE unique_id != ''
QUALIFY row_number() OVER (
  PARTITION BY unique_id ORDER BY timestamp DESC NULLS LAST, event_id DESC) = 1
