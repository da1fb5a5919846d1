SELECT unique_id,
       event_id,
       timestamp,
       profile_id,
       category,
       nullif(title, 'No Title Data Available') AS title,
       {{scaled_count}} AS followers
FROM {{current_pins}}
