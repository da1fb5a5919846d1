-- The pin fields among entries: text as it is, integers only if they were sent as such.
{
  'category': [e.text FOR e IN entries IF e.field = 'category'][1],
  'index': [CASE WHEN e.json_type = 'integer' THEN TRY_CAST(e.text AS BIGINT) END
            FOR e IN entries IF e.field = 'index'][1],
  'unique_id': [e.text FOR e IN entries IF e.field = 'unique_id'][1],
  'title': [e.text FOR e IN entries IF e.field = 'title'][1],
  'description': [e.text FOR e IN entries IF e.field = 'description'][1],
  'follower_count': [e.text FOR e IN entries IF e.field = 'follower_count'][1],
  'tag_list': [e.text FOR e IN entries IF e.field = 'tag_list'][1],
  'is_image_or_video': [e.text FOR e IN entries IF e.field = 'is_image_or_video'][1],
  'image_src': [e.text FOR e IN entries IF e.field = 'image_src'][1],
  'downloaded': [CASE WHEN e.json_type = 'integer' THEN TRY_CAST(e.text AS BIGINT) END
                 FOR e IN entries IF e.field = 'downloaded'][1],
  'save_location': [e.text FOR e IN entries IF e.field = 'save_location'][1]
}
