-- The topic as the streaming job cleans it.
SELECT category,
       TRY_CAST(index AS INTEGER) AS index,
       unique_id,
       title,
       description,
       {{textual_count}} AS follower_count,
       string_split(tag_list, ',') AS tag_list,
       is_image_or_video,
       image_src,
       TRY_CAST(downloaded AS INTEGER) AS downloaded,
       replace(save_location, 'Local save in ', '') AS save_location,
       timestamp
FROM {{decoded_messages}}
