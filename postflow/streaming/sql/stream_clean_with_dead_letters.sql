SELECT partition_id,
       msg_offset,
       timestamp,
       profile_id,
       category,
       unique_id,
       nullif(title, 'No Title Data Available') AS title,
       nullif(description, 'No description available Story format') AS description,
       {{scaled_count}} AS followers,
       string_split(tag_list, ',') AS tag_list,
       is_image_or_video,
       nullif(image_src, 'Image src error.') AS image_src,
       replace(save_location, 'Local save in ', '') AS save_location
FROM {{decoded_messages}}
WHERE document IS NOT NULL
