SELECT row_number() OVER (ORDER BY timestamp DESC NULLS LAST, event_id DESC)::INTEGER AS position,
       * EXCLUDE (profile_id)
FROM {{serving_rows}}
QUALIFY position <= 20
