SELECT category,
       nullif(description, 'No description available Story format') AS description,
       {{textual_count}} AS follower_count,
       nullif(image_src, 'Image src error.') AS image_src,
       is_image_or_video,
       replace(save_location, 'Local save in ', '') AS save_location,
       string_split(tag_list, ',') AS tag_list,
       nullif(title, 'No Title Data Available') AS title,
       unique_id
FROM {{decoded_files}}
WHERE NOT is_blank
