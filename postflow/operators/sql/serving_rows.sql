-- The archive as the batch job cleans it.
SELECT event_id,
       category,
       unique_id,
       nullif(title, 'No Title Data Available') AS title,
       nullif(description, 'No description available Story format') AS description,
       {{textual_count}} AS follower_count,
       string_split(tag_list, ',') AS tag_list,
       is_image_or_video,
       nullif(image_src, 'Image src error.') AS image_src,
       replace(save_location, 'Local save in ', '') AS save_location,
       timestamp,
       profile_id
FROM pin_events
